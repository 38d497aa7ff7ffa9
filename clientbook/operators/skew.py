"""Skew-aware ranking and join helpers.

Keys can be heavily skewed: a retail chain reports under one tax ID, and a few clients account for most
requests. These helpers avoid sending all rows of a hot key to one task, without dropping any rows to do so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.session import shuffle_partitions
from clientbook.sources.folders import materialize

# Keys with more rows than this are treated as skewed and numbered across multiple tasks.
MAX_GROUP_ROWS = 50_000

# Maximum number of narrow rows, such as events, for one task to sort or group in memory.
MAX_TASK_ROWS = 1_000_000

# Only the largest keys need splitting: any other key holds less than 0.1% of the rows.
MAX_SPLIT_KEYS = 1_000

# Number of salt buckets per key in a salted join.
LANES = 256

# Maximum estimated size of a broadcast DataFrame.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

Order = Sequence[Column | str]


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows per key with their `position`. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Each task shuffles at most one row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with skewed keys, or None if there are none. Triggers a Spark job."""
    key_hash = F.xxhash64(F.lit(0), *keys)
    key_counts = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > MAX_GROUP_ROWS)
    )
    skewed_hashes = [
        row.key_hash for row in key_counts.orderBy(F.desc("count")).take(MAX_SPLIT_KEYS)
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def fits_one_task(row_count: int) -> bool:
    return row_count <= MAX_GROUP_ROWS


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `row_count` narrow rows by `keys` into enough partitions to sort each in memory."""
    num_partitions = row_count // MAX_TASK_ROWS + 1
    if num_partitions <= shuffle_partitions(rows.sparkSession):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    carry: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its key and the key's `total` row count.

    If `carry` is given, also add that column's lagged value as `previous`. If `keys` is empty,
    rows are numbered globally. `order_by` must not have ties.

    Skew detection runs first and triggers a Spark job. Non-skewed keys use a window function, while
    skewed keys are range-partitioned and numbered in parallel. For a materialized DataFrame, a known
    `row_count` skips detection if the data fits in one task, and otherwise determines the partition count.
    """
    if row_count is not None and fits_one_task(row_count):
        return _row_number_by_window(rows.coalesce(1), keys, order_by, carry)
    if row_count and len(keys) > 1 and detect_skewed_keys(rows, keys[:1]) is None:
        # Rows with the same leading key are similar and compress much better in the same shuffle partition.
        return _row_number_by_window(
            repartition_for_sort(rows, keys[:1], row_count), keys, order_by, carry
        )
    is_skewed = detect_skewed_keys(rows, keys)
    non_skewed_df = rows if is_skewed is None else rows.filter(~is_skewed)
    if keys and row_count:
        non_skewed_df = repartition_for_sort(non_skewed_df, keys, row_count)
    numbered_df = _row_number_by_window(non_skewed_df, keys, order_by, carry)
    if is_skewed is None:
        return numbered_df
    return numbered_df.unionByName(
        _row_number_by_slices(rows.filter(is_skewed), keys, order_by, carry)
    )


def with_global_row_number(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's global `position` and the `total` row count. Intended for large DataFrames."""
    return _row_number_by_slices(rows, [], order_by, carry=None)


def _row_number_by_window(
    rows: DataFrame, keys: Sequence[str], order_by: Order, carry: str | None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        "position": F.row_number().over(window).cast("bigint"),
        "total": F.count("*").over(full_window),
    }
    return rows.withColumns(
        new_columns | ({"previous": F.lag(carry).over(window)} if carry else {})
    )


def _row_number_by_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Order, carry: str | None
) -> DataFrame:
    # Range bounds are sampled, so materialize to ensure both reads below see the same partitions.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_key": F.struct(F.lit(0).alias("_all"), *keys),
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    key_window = Window.partitionBy("_key").orderBy("_slice")
    partition_offsets = (
        partitioned_df.groupBy("_key", "_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.min("_serial").alias("_first"),
            F.max_by(carry or "_serial", "_serial").alias("_last_value"),
        )
        .select(
            "_key",
            "_slice",
            "_first",
            (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_rows_before"),
            F.sum("_rows").over(Window.partitionBy("_key")).alias("total"),
            F.lag("_last_value").over(key_window).alias("_value_before"),
        )
    )
    # Safe to broadcast: ranges are contiguous, so there are at most MAX_SPLIT_KEYS offsets plus one per partition.
    numbered_df = partitioned_df.join(
        F.broadcast(partition_offsets), ["_key", "_slice"]
    ).withColumn(
        "position", F.col("_rows_before") + F.col("_serial") - F.col("_first") + 1
    )
    if carry:
        # Hash partitioning would assign several ranges to one task and leave others idle.
        numbered_df = numbered_df.repartitionById(
            shuffle_partitions(rows.sparkSession), "_slice"
        )
        local_lag = F.lag(carry).over(Window.partitionBy("_slice").orderBy("_serial"))
        is_first = F.col("_serial") == F.col("_first")
        numbered_df = numbered_df.withColumn(
            "previous", F.when(is_first, F.col("_value_before")).otherwise(local_lag)
        )
    return numbered_df.drop(
        "_key", "_slice", "_serial", "_first", "_rows_before", "_value_before"
    )


def with_running_total(
    rows: DataFrame, position: str, value: Column, name: str
) -> DataFrame:
    """Add the running total of `value` as `name`, ordered by the row number column `position`."""
    blocks = rows.withColumn("_block", F.expr(f"{position} div {MAX_GROUP_ROWS}"))
    sums = blocks.groupBy("_block").agg(F.sum(value).alias("_sum"))
    offsets = sums.select(
        "_block",
        (F.sum("_sum").over(Window.orderBy("_block")) - F.col("_sum")).alias("_before"),
    )
    local_sum = F.sum(value).over(Window.partitionBy("_block").orderBy(position))
    return (
        blocks.join(offsets, "_block")
        .withColumn(name, F.col("_before") + local_sum)
        .drop("_block", "_before")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner, left or semi join. `rows` may be skewed on the join keys, but `lookup` must not be.

    `rows` is salted by hashing `spread_by`, and each `lookup` row is replicated only to the salt
    buckets that its key uses. `rows` is read twice.
    """
    salted_df = rows.withColumn("_lane", F.pmod(F.xxhash64(spread_by), F.lit(LANES)))
    replicated_df = lookup.join(salted_df.select(*keys, "_lane").distinct(), list(keys))
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size of the given scalar columns, in bytes per row."""
    return F.octet_length(F.concat_ws("", *columns)) + 32 * len(columns)


def fits_broadcast_limit(size: int | None) -> bool:
    """Return whether `size`, a sum of `row_bytes`, is within the broadcast limit."""
    return (size or 0) <= MAX_BROADCAST_BYTES


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and total `row_bytes` of a DataFrame of scalar columns. Triggers a Spark job."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes(df.columns))).first()
    return row_count, size_bytes or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame of scalar columns is small enough to broadcast."""
    return fits_broadcast_limit(measure(df)[1])


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    few_bytes: int | None = None,
) -> DataFrame:
    """Broadcast join `lookup` if it fits, otherwise use `salted_join`. Its size, `few_bytes`, is measured if None."""
    if (
        is_broadcastable(lookup)
        if few_bytes is None
        else fits_broadcast_limit(few_bytes)
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)
