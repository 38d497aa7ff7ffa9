"""Test tiled matrix ranking against reference implementations in pure Python and SQL."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clientbook.llm import lexical_search, queries
from clientbook.llm.lexical_search import rank_documents
from clientbook.llm.queries_sql import LEXICAL_SEARCH
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    fetch_sql_rows,
    table,
)

DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((doc_id, generate_prose(doc_id, 10 + doc_id)) for doc_id in range(20, 80)),
    *((doc_id, "the very same ta re mi") for doc_id in range(140, 100, -1)),
    *[(90, "two ONE two_words"), (None, "one ta"), (-5, "the very same ta re mi")] * 2,
]
ITEMS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((i, generate_prose(i, 12)) for i in range(20, 30)),
    (40, "SAME same"),
    (41, "unheard"),
]


def reference_ranking(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_terms = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freq = Counter(t for _, tf in doc_terms for t in tf)

    def score_doc(query_terms: Counter, tf: Counter) -> int:
        length_norm = 50 + 50 * tf.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in query_terms
        )

    rows = []
    for item_id, text in set(items):
        query_terms = count_terms(text)
        top_k = sorted(
            (-score_doc(query_terms, tf), doc_id)
            for doc_id, tf in doc_terms
            if doc_id is not None
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(rows)


def run_ranking(spark, items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    conflicting_cols_df = documents(spark, docs).withColumns(
        dict.fromkeys(["id", "score", "item_id", "terms"], F.lit("mine"))
    )
    return collect_sorted_rows(
        rank_documents(
            spark.createDataFrame(table("benchmark", items)), conflicting_cols_df, k
        )
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert collect_sorted_rows(
        queries.lexical_search(spark, medium_dir)
    ) == fetch_sql_rows(LEXICAL_SEARCH, medium_dir)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_handles_edge_case_texts_ties_and_duplicate_rows(spark, k):
    assert run_ranking(spark, ITEMS * 2, DOCS, k) == reference_ranking(ITEMS, DOCS, k)


def test_ranking_is_independent_of_tile_and_pass_sizes(
    spark, monkeypatch, small_batches
):
    sizes = {
        "ITEM_BYTES_PER_PASS": 100_000,
        "ITEMS_PER_TILE": 3,
        "DOCS_PER_TILE": 4,
        "TERMS_PER_TILE": 5,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    assert run_ranking(spark, ITEMS, DOCS, 7) == reference_ranking(ITEMS, DOCS, 7)


def test_score_matches_manual_calculation(spark):
    # N = 2 and L = 4, so w = floor(1000 ln 2), m = 50 + 300 div 4, and the impact is 2e9 div 4500.
    assert run_ranking(
        spark, [(1, "a a")], [(7, "A, a b"), (8, "b"), (9, "...")], 5
    ) == [(1, 1, 7, 693 * 444_444)]


def test_scores_remain_exact_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_WEIGHT_UNITS", 10**9 + 2)
    text = " ".join(map(str, range(999)))
    ((*_, score),) = run_ranking(spark, [(1, text)], [(1, text), (2, "x " * 999)], 1)
    assert (
        score
        == 999 * math.floor((10**9 + 2) * math.log(2)) * 333_333
        != int(float(score))
    )
