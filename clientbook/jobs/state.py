"""Initialize, upsert into and migrate the stored client state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.merge import (
    read_current_rows,
    repartition_like_table,
    get_latest_folder,
    upsert_rows,
    overwrite_table,
)
from clientbook.jobs.tables import SOURCE_STATE, STATE
from clientbook.layout import CLIENT_ID, SOURCE_SCHEMA
from clientbook.operators.columns import conform_to_schema
from clientbook.operators.enrichment import enrich, upgrade_layout
from clientbook.operators.merge import filter_accepted_rows, dedupe_by_tax_id
from clientbook.sources.folders import materialize_with_metrics
from clientbook.sources.store import Store


def _drop_null_ids(clients: DataFrame) -> DataFrame:
    return clients.filter(F.col(CLIENT_ID).isNotNull())


def initialize_state(store: Store, clients: DataFrame) -> None:
    """Initialize the state from existing client rows, adding the 28 derived columns. Does nothing if state exists."""
    with store.batch() as batch:
        if not get_latest_folder(batch, STATE):
            row_count = clients.count()
            # Enrich after the shuffle, as derived columns would double its size. The alias preserves output partitioning.
            repartitioned = repartition_like_table(
                batch,
                STATE,
                conform_to_schema(_drop_null_ids(clients), SOURCE_SCHEMA),
                row_count,
            )
            enriched = enrich(
                repartitioned.withColumn("_key", F.col(CLIENT_ID)), keep_extra=True
            )
            overwrite_table(
                batch, STATE, enriched.withColumn(CLIENT_ID, F.col("_key")), row_count
            )


def upgrade_state(store: Store, clients: DataFrame) -> DataFrame:
    """Overwrite the state with client rows in the legacy or current schema, without recomputing any values."""
    with store.batch() as batch:
        overwrite_table(
            batch, STATE, upgrade_layout(_drop_null_ids(clients)), clients.count()
        )
        return read_current_rows(batch, STATE)


def upsert_clients(store: Store, clients: DataFrame) -> DataFrame:
    """Upsert one cleaned row per client into `SOURCE_STATE`, unless the stored row is newer, and return the table."""
    with store.batch() as batch:
        row_count = clients.count()
        incoming = repartition_like_table(batch, SOURCE_STATE, clients, row_count)
        upsert_rows(
            batch,
            SOURCE_STATE,
            filter_accepted_rows(incoming, read_current_rows(batch, SOURCE_STATE)),
            row_count,
        )
        return read_current_rows(batch, SOURCE_STATE)


def dedupe_state(store: Store, clients: DataFrame) -> DataFrame:
    """Overwrite `SOURCE_STATE` with clients deduplicated by tax id, and return them with their source row lineage."""
    deduplicated, metrics = materialize_with_metrics(
        dedupe_by_tax_id(clients), rows=F.count("*")
    )
    with store.batch() as batch:
        overwrite_table(batch, SOURCE_STATE, deduplicated, metrics.rows)
    return deduplicated
