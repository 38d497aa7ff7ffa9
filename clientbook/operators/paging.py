"""Offset pagination, for a single table or a batch of page requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import digits_only
from clientbook.operators.bloom import apply_bloom_filter
from clientbook.operators.skew import (
    fits_broadcast_limit,
    measure,
    number_rows,
    salted_join,
    top_per_key,
)
from clientbook.sources.folders import materialize

MAX_PAGE_SIZE = 500
MAX_LIST_SIZE = 100
DEFAULT_LIST_SIZE = 20

# Spark applies a window group limit before the shuffle only for limits below this threshold.
_EARLY_LIMIT = 1000

# Up to this many requested ids are inlined in an IN predicate, which lets Parquet skip row groups.
_LISTED_IDS = 20


def parse_page_requests(requests_df: DataFrame, default_limit: int) -> DataFrame:
    """Parse each request into a digits-only `documento`, its `first` and `last` positions, and a `valid` flag."""
    limit = F.coalesce(F.col("page_limit"), F.lit(default_limit))
    offset = F.coalesce(F.col("page_offset"), F.lit(0)).cast("bigint")
    requested_id = digits_only(F.col("documento"))
    return requests_df.select(
        "request_id",
        requested_id.alias("documento"),
        (offset + 1).alias("first"),
        (offset + limit).alias("last"),
        (
            requested_id.isNotNull() & limit.between(1, MAX_PAGE_SIZE) & (offset >= 0)
        ).alias("valid"),
    )


def get_requested_ids(pages: DataFrame) -> DataFrame:
    """Return the distinct `documento` values of the valid requests."""
    return pages.filter("valid").select("documento").distinct()


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `documento` is in `ids`, a distinct set of any size. Very few non-matching rows are shuffled.

    Small sets become a predicate pushed down to the scan, and larger ones are broadcast. Above the broadcast limit,
    a Bloom filter prefilters the rows, and a semi join, salted to handle skewed clients, removes false positives.
    """
    id_count, ids_size = measure(ids)
    if not fits_broadcast_limit(ids_size):
        candidates_df = apply_bloom_filter(rows, ids, "documento", id_count).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
        return materialize(
            salted_join(
                materialize(candidates_df), ids, ["documento"], "_serial", "left_semi"
            ).drop("_serial")
        )
    if id_count <= _LISTED_IDS:
        return rows.filter(
            F.col("documento").isin([row.documento for row in ids.collect()])
        )
    return rows.join(F.broadcast(ids), "documento", "left_semi")


def filter_requested_clients(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the rows of clients that appear in a valid request."""
    return filter_by_ids(rows, get_requested_ids(pages))


def join_page_rows(pages: DataFrame, numbered_df: DataFrame) -> DataFrame:
    """Join each valid request to the rows of its `documento` whose `position` is within the requested page.

    Joining on the client alone would match every request for a hot key with all of that client's rows.
    A page spans at most two blocks of positions, so the block is part of the join key.
    """
    blocks = F.expr(f"sequence(first div {MAX_PAGE_SIZE}, last div {MAX_PAGE_SIZE})")
    request_blocks_df = pages.filter("valid").withColumn("_block", F.explode(blocks))
    row_blocks_df = numbered_df.withColumn(
        "_block", F.expr(f"position div {MAX_PAGE_SIZE}")
    )
    joined_df = salted_join(
        request_blocks_df,
        row_blocks_df,
        ["documento", "_block"],
        spread_by="request_id",
    )
    is_on_page = F.col("position").between(F.col("first"), F.col("last"))
    return joined_df.filter(is_on_page).drop("_block", "first", "last", "valid")


def list_recent(
    rows: DataFrame,
    timestamp_col: str,
    ties: Sequence[Column | str] = ("id",),
    per: str | None = None,
    limit: int = DEFAULT_LIST_SIZE,
    offset: int = 0,
    max_limit: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return one page in descending timestamp order, nulls first, with `position` and the unpaginated `total`.

    If `per` is set, each value of that column is paginated separately.
    """
    if not 1 <= limit <= max_limit or offset < 0:
        raise ValueError(
            f"limit must be from 1 to {max_limit}, and offset must not be negative"
        )
    order_by = [F.desc_nulls_first(timestamp_col), *ties]
    last_position = offset + limit
    if last_position >= _EARLY_LIMIT:
        numbered_df = number_rows(rows, [per] if per else [], order_by)
    elif per:
        rows = rows.withColumn("_group", F.struct(per))
        totals_df = rows.groupBy("_group").agg(F.count("*").alias("total"))
        numbered_df = (
            top_per_key(rows, [per], order_by, last_position)
            .join(totals_df, "_group")
            .drop("_group")
        )
    else:
        latest_df = top_per_key(
            rows.orderBy(*order_by).limit(last_position), [], order_by, last_position
        )
        numbered_df = latest_df.withColumn("total", rows.agg(F.count("*")).scalar())
    return numbered_df.filter(F.col("position").between(offset + 1, last_position))
