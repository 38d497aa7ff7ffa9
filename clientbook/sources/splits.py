"""Read dense (highly compressed) Parquet files in small input splits.

Report rows and their events are about 30 times larger in memory than on disk. Spark's default 128 MB split
therefore expands to gigabytes in any task that sorts it, as every ranking and partitioned write does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

# About 100,000 report rows.
SPLIT_BYTES = 8 * 1024 * 1024

# Parquet counts each column's last page uncompressed when sizing a row group. This many such pages fill a split.
_PAGES_PER_SPLIT = 32

# Matches Spark's default ratio of maxPartitionBytes to openCostInBytes.
_FILES_PER_SPLIT = 32


def dense_write_options(df: DataFrame) -> dict[str, str]:
    """Return write options for dense data: zstd, and row groups sized to fit a split, as they aren't splittable."""
    row_group_bytes = SPLIT_BYTES * (1 + len(df.columns) // _PAGES_PER_SPLIT)
    return {"compression": "zstd", "parquet.block.size": str(row_group_bytes)}


def read_with_small_splits(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    sizes: Iterable[int] | None = None,
) -> DataFrame:
    """Return the result of `read` as a DataFrame in `spark`, limiting each task to `SPLIT_BYTES` or one row group.

    A scan takes its split size from the session that created it, so a separate session is used to leave the caller's
    configuration unchanged. This is skipped if the file `sizes` total at most one split per core.
    """
    threshold_bytes = SPLIT_BYTES * spark.sparkContext.defaultParallelism
    if sizes is not None and all(
        total <= threshold_bytes for total in accumulate(sizes)
    ):
        return read(spark)
    session = spark.newSession()
    view = f"clientbook_{uuid.uuid4().hex}"
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    split_bytes = min(
        SPLIT_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes // _FILES_PER_SPLIT)
    read(session).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
