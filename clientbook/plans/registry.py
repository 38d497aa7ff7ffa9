"""Queries that compare the bank's companies with the public company registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clientbook.jobs import registry as jobs
from clientbook.jobs.merge import initialize_table
from clientbook.jobs.tables import DIVERGENCES, REGISTRY_CACHE
from clientbook.layout import CLIENT_ID, CONSULTANT_ID, JOB_ID, SOURCE_FIELDS
from clientbook.operators import registry
from clientbook.operators.cleansing import clean_report, filter_client_rows
from clientbook.operators.merge import latest_per_client, latest_per_load
from clientbook.plans.shapes import AS_OF, LEADING_COLUMNS, with_source_cells
from clientbook.sources.folders import materialize
from clientbook.sources.store import Store
from clientbook.sources.tables import read_clients, read_reports, read_table


def _read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_cache")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_replies", spread_by=["reply_id"])


def stale_registry_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the reported companies that are due for a registry check, in batches of 300."""
    return registry.assign_batches(
        registry.find_due_companies(
            read_reports(spark, data_dir, [CLIENT_ID]),
            _read_cache(spark, data_dir),
            as_of,
        )
    )


def parse_registry_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw registry responses and parse each into 13 string fields."""
    return registry.parse_responses(
        read_table(spark, data_dir, "registry_replies").distinct()
    )


def refresh_registry(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert all ingested responses into the registry cache and return the updated cache."""
    store = store or Store.scratch(spark)
    initialize_table(store, REGISTRY_CACHE, _read_cache(spark, data_dir))
    return jobs.refresh_registry(store, _read_replies(spark, data_dir))


def verify_registry(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the registry check on all due companies, and return each one's outcome and registry columns."""
    store = store or Store.scratch(spark)
    initialize_table(store, REGISTRY_CACHE, _read_cache(spark, data_dir))
    return jobs.verify_companies(
        store, read_reports(spark, data_dir), _read_replies(spark, data_dir), as_of
    )


def list_divergences(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the registry check, and return all pages of its stored divergences, newest first."""
    store = store or Store.scratch(spark)
    verify_registry(spark, data_dir, store, as_of)
    return registry.paginate_divergences(store.read(DIVERGENCES))


def closed_company_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that have an open account but are listed as closed or suspended in the registry."""
    clients_df = latest_per_client(
        read_reports(
            spark,
            data_dir,
            (*LEADING_COLUMNS, "nome_cliente", CONSULTANT_ID, "status_cc"),
        )
    )
    cache_df = registry.refresh_cache(
        _read_cache(spark, data_dir),
        registry.parse_responses(_read_replies(spark, data_dir)),
    )
    return registry.closed_company_accounts(clients_df, cache_df)


def enrich_from_registry(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> DataFrame:
    """Enrich every stored client with the 11 registry columns."""
    clients_df = registry.with_registry_columns(
        read_clients(spark, data_dir), _read_cache(spark, data_dir)
    )
    return with_source_cells(clients_df, packed, after=tuple(registry.REGISTRY_COLUMNS))


def registry_divergences(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Record divergences between stored clients and the registry cache, and return the newly inserted rows."""
    divergences_df = registry.divergences(
        read_clients(spark, data_dir), _read_cache(spark, data_dir)
    )
    with (store or Store.scratch(spark)).batch() as batch:
        return batch.append_unseen(
            DIVERGENCES, divergences_df, divergences_df.columns
        ).select(*divergences_df.columns)


def divergence_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry divergence count and up to five examples for each load."""
    reports_df = filter_client_rows(
        read_reports(spark, data_dir, (*LEADING_COLUMNS, *registry.COMPARED_FIELDS))
    )
    clients_df = clean_report(latest_per_load(reports_df), SOURCE_FIELDS)
    return registry.digest(
        materialize(
            registry.divergences(
                clients_df, _read_cache(spark, data_dir), keep=[JOB_ID]
            )
        ),
        JOB_ID,
    )
