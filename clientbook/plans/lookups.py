"""Queries that resolve the client lookups in the `lookup_requests` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.jobs.serving import serve_clients, serve_matches
from clientbook.jobs.state import initialize_state
from clientbook.layout import CLIENT_ID, DERIVED_COLUMNS, REPORT_DATE
from clientbook.operators import lookup, timeline
from clientbook.operators.registry import REGISTRY_COLUMNS
from clientbook.plans.consolidation import consolidate_reports
from clientbook.plans.registry import refresh_registry
from clientbook.plans.shapes import AS_OF, LEADING_COLUMNS, with_source_cells
from clientbook.sources.store import Store
from clientbook.sources.tables import read_clients, read_reports, read_table


def _read_requests(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").filter(
        F.col("endpoint").isin(*endpoints)
    )


def _format_responses(
    responses_df: DataFrame,
    packed: bool,
    has_row: Column,
    leading_columns: tuple,
    trailing_columns: tuple = (),
) -> DataFrame:
    """Format responses using `with_source_cells`. If packed, `source_cells` is null where no stored row matches."""
    formatted_df = with_source_cells(
        responses_df, packed, leading_columns, trailing_columns
    )
    return (
        formatted_df.withColumn("source_cells", F.when(has_row, F.col("source_cells")))
        if packed
        else formatted_df
    )


def lookup_clients(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> DataFrame:
    """Return the current row for each request, ignoring punctuation in the requested and stored ids."""
    responses_df = lookup.lookup_clients(
        read_table(spark, data_dir, "client_state"),
        _read_requests(spark, data_dir, "current"),
    )
    return _format_responses(
        responses_df,
        packed,
        F.col("position") > 0,
        (*lookup.ANSWER_COLUMNS, *LEADING_COLUMNS),
    )


def lookup_stored_clients(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Initialize a store's client state and resolve each request by digits-only id, including derived columns."""
    store = store or Store.scratch(spark)
    initialize_state(store, read_clients(spark, data_dir))
    responses_df = serve_matches(store, _read_requests(spark, data_dir, "current"))
    return _format_responses(
        responses_df,
        packed,
        F.col("position") > 0,
        (*lookup.ANSWER_COLUMNS, *LEADING_COLUMNS),
        DERIVED_COLUMNS,
    )


def serve_client_view(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
    packed: bool = True,
) -> DataFrame:
    """Load all reports and registry responses into a store, then serve requests from its state or registry cache."""
    store = store or Store.scratch(spark)
    consolidate_reports(spark, data_dir, store)
    refresh_registry(spark, data_dir, store)
    responses_df = serve_clients(
        store, _read_requests(spark, data_dir, "current"), as_of
    )
    leading_columns = (
        "request_id",
        "documento_consultado",
        "outcome",
        CLIENT_ID,
        "nome_cliente",
        REPORT_DATE,
    )
    return _format_responses(
        responses_df,
        packed,
        F.col("outcome") == "CLIENT",
        leading_columns,
        (*DERIVED_COLUMNS, *REGISTRY_COLUMNS),
    )


def lookup_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored client for each request, falling back to the registry record for non-clients."""
    requests_df = _read_requests(spark, data_dir, "current", "registry")
    return lookup.lookup_with_registry(
        read_table(spark, data_dir, "client_state"),
        read_table(spark, data_dir, "registry_cache"),
        requests_df,
    )


def client_timeline(
    spark: SparkSession, data_dir: str, nested: bool = False
) -> DataFrame:
    """Return a page of client snapshots for each request, with the changed fields of each snapshot."""
    snapshots_df = timeline.ordered_snapshots(
        read_reports(spark, data_dir), _read_requests(spark, data_dir, "timeline")
    )
    return (
        timeline.nest_changes(snapshots_df)
        if nested
        else timeline.list_changes(snapshots_df)
    )


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of the client's change log for each request, with the source file of each change."""
    history_df = read_table(spark, data_dir, "change_history")
    catalog_df = read_table(spark, data_dir, "file_catalog")
    return lookup.lookup_change_log(
        history_df, catalog_df, _read_requests(spark, data_dir, "changes")
    )
