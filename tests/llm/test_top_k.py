"""Tests for histogram-based top-k selection against a brute-force sort of all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clientbook.llm import queries, top_k
from clientbook.llm.queries_sql import TOP_K_SEARCH
from clientbook.llm.top_k import quantize, top_k_by_inner_product
from tests.builders import collect_sorted_rows
from tests.llm.corpus import fetch_sql_rows, table


def search(
    spark, query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    input_dfs = (
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
        for rows in (query_rows, candidate_rows)
    )
    return collect_sorted_rows(
        top_k_by_inner_product(
            *(df.withColumn("score", F.lit("mine")) for df in input_dfs), k
        )
    )


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(result)


def test_top_k_search_query_matches_reference_sql(spark, small_dir):
    assert collect_sorted_rows(
        queries.top_k_search(spark, small_dir)
    ) == fetch_sql_rows(TOP_K_SEARCH, small_dir)


def test_multi_block_search_handles_ties_duplicates_and_mixed_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 10)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 80)
    monkeypatch.setattr(top_k, "_SCORES_PER_PRODUCT", 200)
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.randint(-9, 9) for _ in range(rng.randint(2, 4))])
        for vec_id in range(-20, 180)
    ]
    rows += [
        *((vec_id, [9, 9, 9]) for vec_id in range(200, 290)),
        (300, [0, 0]),
        (310, []),
        *[(7, [-9, 9])] * 3,
    ]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [9, 9]), (400, None), (410, [9, None])]
    assert search(
        spark, query_rows * 2 + invalid_rows, rows + invalid_rows, 7
    ) == brute_force_top_k(query_rows, rows, 7)


def test_large_scores_are_exact_and_k_may_exceed_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BITS_PER_PASS", 16)
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), -1])]
    assert search(spark, rows[:1], rows, 5) == brute_force_top_k(rows[:1], rows, 5)


def test_score_overflow_raises(spark):
    with pytest.raises(PythonException, match="62 bits"):
        search(spark, [(0, [2**40])], [(1, [2**40])], 1)


def test_query_without_candidates_returns_no_rows(spark):
    assert (
        search(spark, [(0, [1])], [(0, [1])], 3)
        == search(spark, [(0, [1])], [], 3)
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings = spark.createDataFrame(table("embeddings", enumerate(vectors)))
    quantized = collect_sorted_rows(embeddings, "vec_id", quantize("embedding", 64))
    assert [vector for _, vector in quantized] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
