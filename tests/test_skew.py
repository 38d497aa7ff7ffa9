"""Tests for handling skewed keys and join inputs that are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientbook.operators import lookup, merge, paging, skew
from clientbook.operators.bloom import apply_bloom_filter
from clientbook.operators.paging import list_recent
from tests.builders import create_input_df, collect_sorted_rows


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower size thresholds so small inputs count as large, and disable AQE coalescing and auto-broadcast joins."""
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_SPLIT_KEYS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(merge, "LOADS_PER_ERA", 3)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    key_expr = "CASE WHEN id % 4 > 0 THEN 'hot' WHEN id % 8 = 0 THEN NULL ELSE CAST(id % 100 AS string) END AS key"
    return spark.range(4000).selectExpr("id", key_expr, "nullif(id * 7 % 5, 0) AS time")


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_row_numbering_matches_single_window_and_balances_partitions(
    request, lopsided, keys
):
    order_by = [F.desc_nulls_first("time"), "id"]
    expected = collect_sorted_rows(
        skew.number_rows(lopsided, keys, order_by, carry="id")
    )
    request.getfixturevalue("as_if_huge")
    numbered_df = skew.number_rows(lopsided, keys, order_by, carry="id")
    assert collect_sorted_rows(numbered_df) == expected
    assert (
        largest_partition_fraction(
            numbered_df.filter("previous IS NULL OR previous + position > 0")
        )
        < 0.25
    )


def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, as_if_huge, lopsided
):
    names_df = spark.createDataFrame(
        [("hot", "a"), ("4", "b"), ("unused", "c")], "key string, name string"
    )
    salted_df = skew.salted_join(
        lopsided, names_df, ["key"], spread_by="id", how="left"
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(names_df, "key", "left")
    )
    assert (
        largest_partition_fraction(salted_df.filter("name IS NULL OR name <> 'z'"))
        < 0.3
    )


def test_running_total_accumulates_across_blocks(spark, as_if_huge):
    totals_df = skew.with_running_total(
        spark.range(1, 8), "id", F.col("id") * 10, "total"
    )
    assert [total for _, total in collect_sorted_rows(totals_df)] == [
        10,
        30,
        60,
        100,
        150,
        210,
        280,
    ]


@pytest.mark.parametrize(("stated_count", "most_wrong"), [(20_000, 0.01), (10, 0.5)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, stated_count, most_wrong
):
    df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), "key", stated_count)
    (_, false_positives), (_, true_positives) = collect_sorted_rows(
        filtered_df.groupBy(F.col("id") % 10 == 0).count()
    )
    assert true_positives == 20_000 and false_positives < most_wrong * 180_000


def test_only_requested_clients_are_numbered_when_ids_cannot_be_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    events = [{"id": i, "documento": str(i % 500 if i % 3 else 7)} for i in range(3000)]
    requests = [
        {"request_id": key, "documento": f"{key}-", "page_limit": 3}
        for key in (7, 8, 9999)
    ]
    input_counts = {}

    def spy_on_input_count(module, name: str) -> None:
        def wrapper(df, *args, original=getattr(module, name), **kwargs):
            input_counts.setdefault(name, df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)

    spy_on_input_count(paging, "salted_join")
    spy_on_input_count(lookup, "number_rows")
    tables = {"change_history": events, "file_catalog": [], "lookup_requests": requests}
    result_df = lookup.lookup_change_log(
        *(create_input_df(spark, name, rows) for name, rows in tables.items())
    )
    assert collect_sorted_rows(result_df, "request_id", "total_eventos", "id") == [
        (7, 1004, 0),
        (7, 1004, 3),
        (7, 1004, 6),
        (8, 4, 8),
        (8, 4, 508),
        (8, 4, 1508),
    ]
    assert input_counts["number_rows"] == 1008 <= input_counts["salted_join"] < 1050


def test_few_rows_exceeding_byte_limit_are_not_broadcastable(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    short_text_df, long_text_df = (
        spark.range(2).select(F.repeat(F.lit("x"), length).alias("text"))
        for length in (10, 600)
    )
    assert skew.is_broadcastable(short_text_df) and not skew.is_broadcastable(
        long_text_df
    )


def test_deep_pagination_is_consistent_with_shallow_pagination(as_if_huge, lopsided):
    for group_col in (None, "key"):
        shallow_df, deep_df = (
            list_recent(lopsided, "time", per=group_col, limit=limit, offset=990)
            for limit in (9, 100)
        )
        columns = ("id", "position", "total")
        assert (
            collect_sorted_rows(deep_df.filter("position < 1000"), *columns)
            == collect_sorted_rows(shallow_df, *columns)
            != []
        )
    with pytest.raises(ValueError, match="limit"):
        list_recent(lopsided, "time", limit=101)
