"""Bucketed, sorted Spark tables stored in plain directories.

A join on the bucket key shuffles only the other side. Spark reads bucketing metadata from its catalog, so a directory
is registered as an external table only while a plan over it is built. Registering and dropping it modifies no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clientbook.layout import Schema, to_ddl

# Use up to one bucket per core while each gets the minimum row count, and add more to stay within the maximum.
# A client row takes about 3 KB in memory, and a merge holds several sorted copies of a bucket.
MIN_BUCKET_ROWS = 400
MAX_BUCKET_ROWS = 125_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Return the bucket count for a row count. It is a power of two, so a growing table rarely needs rebucketing."""
    target = max(
        min(spark.sparkContext.defaultParallelism, rows // MIN_BUCKET_ROWS),
        rows // MAX_BUCKET_ROWS + 1,
    )
    return 1 << (target - 1).bit_length()


def max_rows_per_task(spark: SparkSession, rows: int) -> int:
    """Return the maximum number of wide rows per task, given the total row count."""
    return min(rows // spark.sparkContext.defaultParallelism + 1, MAX_BUCKET_ROWS)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"clientbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, options: Mapping[str, str]
) -> None:
    """Write one sorted file per bucket to a new directory. Input with matching partitioning isn't shuffled."""
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temp_table_name(rows.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path, **options)


def read_bucketed(
    spark: SparkSession, path: str, schema: Schema, key: str, buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed`, with one partition per bucket."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        # Drop the catalog table qualifier from the columns, or a later union would lose the bucketing.
        return spark.table(name).toDF(*schema)
