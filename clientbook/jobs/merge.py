"""Upserts into keyed tables (one row per key) that never shuffle the target table.

A keyed table is bucketed and sorted by its key, so only the incoming rows are repartitioned to match it. A large
merge rewrites the table bucket by bucket (copy-on-write). A smaller one only appends to a table of recent changes,
which is merged on read and cleared by the next rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.tables import KEYED_TABLES, KeyedTable
from clientbook.operators.columns import conform_to_schema
from clientbook.operators.merge import merge_latest
from clientbook.sources.buckets import bucket_count
from clientbook.sources.folders import Location
from clientbook.sources.store import Batch, Store, Table, Tables

# A table is rewritten once the changes since its last rewrite exceed this fraction of its size.
REWRITE_SHARE = 0.25

# Approximate row size on disk. Row counts are estimated from folder sizes, since each count would trigger a Spark job.
_BYTES_PER_ROW = 200


def _estimate_row_count(tables: Tables, table: Table) -> int:
    sizes = (
        Location(tables.spark, tables.path(table, folder)).size()
        for folder in tables.folders(table)
    )
    return sum(sizes) // _BYTES_PER_ROW


def _to_storage_schema(rows: DataFrame, table: KeyedTable) -> DataFrame:
    return conform_to_schema(rows, table.schema).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in table.search_keys.items())
    )


def repartition_like_table(
    tables: Tables, table: KeyedTable, rows: DataFrame, row_count: int = 0
) -> DataFrame:
    """Repartition rows to match the table's buckets, so joining the two needs no further shuffle. Assumes no key skew.

    If `row_count` needs more buckets than the table has, the larger bucket count is used.
    """
    num_buckets = max(
        tables.buckets(table.settled),
        bucket_count(tables.spark, row_count) if row_count else 0,
    )
    return rows.repartition(num_buckets, table.key) if num_buckets else rows


def _merge_with_stored(
    tables: Tables,
    table: KeyedTable,
    incoming: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    base_rows = tables.read(table.settled)
    change_folders = tables.folders(table.recent)
    if not change_folders and incoming is None:
        return base_rows
    changes = tables.scan(table.recent, change_folders)
    if incoming is not None:
        changes = changes.unionByName(incoming, allowMissingColumns=True)
    changes = repartition_like_table(tables, table, changes, row_count)
    newest_first = [F.desc_nulls_first("batch")]
    return merge_latest(
        changes,
        base_rows,
        table.key,
        None,
        newest_first,
        of_key=list(table.search_keys),
    )


def read_with_search_keys(tables: Tables, table: KeyedTable) -> DataFrame:
    """Read the current rows with their stored search keys. Filters on those or on the table key are pushed down."""
    return _merge_with_stored(tables.frozen(), table)


def read_current_rows(tables: Tables, table: KeyedTable) -> DataFrame:
    """Return the latest row for each key."""
    return read_with_search_keys(tables, table).selectExpr(*table.schema)


def lookup_rows_by_key(
    tables: Tables, table: KeyedTable, lookup_keys: DataFrame
) -> DataFrame:
    """Return the current rows whose key appears in `lookup_keys`."""
    distinct_keys = repartition_like_table(
        tables, table, lookup_keys.select(table.key).distinct()
    )
    return read_current_rows(tables, table).join(distinct_keys, table.key, "left_semi")


def get_latest_folder(tables: Tables, table: KeyedTable) -> str:
    """Return the name of the table's latest data folder, which starts with the id of the batch that wrote it."""
    return max(
        [*tables.folders(table.settled), *tables.folders(table.recent)], default=""
    )


def overwrite_table(
    batch: Batch, table: KeyedTable, rows: DataFrame, row_count: int
) -> None:
    """Overwrite the table with `rows`, which must have unique keys. `row_count` may be approximate."""
    batch.replace_bucketed(
        table.settled,
        _to_storage_schema(rows, table),
        bucket_count(batch.spark, row_count),
    )
    batch.release(table.recent, batch.folders(table.recent))


def initialize_table(store: Store, table: KeyedTable, rows: DataFrame) -> None:
    """Write a table's initial rows, which must have unique keys. Does nothing if the table was already written."""
    with store.batch() as batch:
        if not get_latest_folder(batch, table):
            overwrite_table(batch, table, rows, rows.count())


def _rewrite(
    batch: Batch, table: KeyedTable, incoming: DataFrame | None, row_count: int
) -> None:
    num_buckets = max(
        batch.buckets(table.settled), bucket_count(batch.spark, row_count)
    )
    batch.replace_bucketed(
        table.settled,
        _merge_with_stored(batch, table, incoming, row_count),
        num_buckets,
    )
    batch.release(table.recent, batch.folders(table.recent))


def upsert_rows(
    batch: Batch, table: KeyedTable, rows: DataFrame, row_count: int = 0
) -> None:
    """Upsert rows with unique keys, at a cost proportional to the number of incoming rows.

    Pass `row_count` for large inputs to avoid writing them twice, once now and again in the next merge.
    """
    base_count = _estimate_row_count(batch, table.settled)
    change_count = _estimate_row_count(batch, table.recent) + row_count
    if change_count > REWRITE_SHARE * base_count:
        _rewrite(
            batch, table, _to_storage_schema(rows, table), max(base_count, change_count)
        )
    else:
        batch.append(table.recent, _to_storage_schema(rows, table))


def compact_tables(store: Store, *tables: KeyedTable) -> None:
    """Compact recent changes into the given tables (default: all), so reads need no merge. The data is unchanged."""
    with store.batch() as batch:
        for table in tables or KEYED_TABLES:
            if batch.folders(table.recent):
                _rewrite(
                    batch,
                    table,
                    None,
                    max(
                        _estimate_row_count(batch, table.settled),
                        _estimate_row_count(batch, table.recent),
                    ),
                )
