"""Tests for raking against target marginals and reference iterative proportional fitting (IPF), and for sampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.llm import mixing, queries
from clientbook.llm.mixing import (
    MarginalTarget,
    allocate_budget,
    fit_mixture,
    fit_and_sample,
    rake,
    with_keep_probability,
)
from clientbook.llm.topics import (
    fit_topics,
    term_vector,
    predict_topic,
    predict_topic_from_text,
)
from clientbook.operators import skew
from clientbook.sources.folders import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose

MARGINS = [
    MarginalTarget("source", {"web": 2, "books": 1, "code": 1}),
    MarginalTarget("lang", {"en": 1, "pt": 1}),
    MarginalTarget("topic", exponent=0),
]


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "CASE WHEN id % 10 < 5 THEN 'web' WHEN id % 10 < 7 THEN 'books' WHEN id % 10 < 9 THEN 'code' END AS source",
        "IF(id % 7 < IF(id % 10 < 5, 5, 4), 'en', 'pt') AS lang",
        "least(id % 11 div 3, 2) AS topic",
        "10 + id % 13 AS tokens",
    )


def shares(df: DataFrame, group_col: str, amount_expr: str) -> dict:
    totals = dict(
        collect_sorted_rows(df.groupBy(group_col).agg(F.sum(F.expr(amount_expr))))
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def get_keep_probabilities(
    docs: DataFrame, mixture: mixing.Mixture, key_col: str
) -> dict:
    return dict(
        collect_sorted_rows(
            with_keep_probability(docs, mixture), key_col, "keep_probability"
        )
    )


def test_rake_matches_reference_ipf():
    tokens = np.array([[40.0, 30, 20], [35, 50, 100]])
    row_targets = np.array([1.0, 1])
    col_targets = np.array([2.0, 1, 1])
    expected = tokens.copy()
    for _ in range(200):
        expected *= (27.5 * row_targets / row_targets.sum() / expected.sum(axis=1))[
            :, None
        ]
        expected *= 27.5 * col_targets / col_targets.sum() / expected.sum(axis=0)
    (row_log_factors, col_log_factors), error = rake(
        list(np.indices((2, 3)).reshape(2, -1)),
        tokens.ravel(),
        [row_targets, col_targets],
        0.1,
    )
    assert tokens * np.exp(row_log_factors[:, None] + col_log_factors) == pytest.approx(
        expected, rel=1e-5
    )
    assert error < 1e-6


def test_allocate_budget_redistributes_shortfall():
    assert allocate_budget(
        np.array([1.0, 1, 2, 0]), np.array([10.0, 500, 500, 500]), 100
    ) == pytest.approx([10, 30, 60, 0])


def test_expected_token_shares_match_all_marginal_targets(corpus):
    mixture = fit_mixture(corpus, MARGINS, "tokens", 0.3)
    weighted_df = with_keep_probability(corpus, mixture).withColumnRenamed(
        "keep_probability", "p"
    )
    expected_source_shares = {None: 0, "web": 0.5, "books": 0.25, "code": 0.25}
    assert shares(weighted_df, "source", "p * tokens") == pytest.approx(
        expected_source_shares, abs=1e-6
    )
    assert shares(weighted_df, "lang", "p * tokens") == pytest.approx(
        {"en": 0.5, "pt": 0.5}, abs=1e-6
    )
    assert shares(weighted_df, "topic", "p * tokens") == pytest.approx(
        dict.fromkeys(range(3), 1 / 3), abs=1e-6
    )
    assert weighted_df.selectExpr("sum(p * tokens) / sum(tokens)").first()[
        0
    ] == pytest.approx(0.3)


def test_sample_meets_targets_and_is_independent_of_partitioning(corpus):
    sample_df = fit_and_sample(corpus, MARGINS, "tokens", 0.3)
    assert sample_df.columns == corpus.columns
    assert shares(sample_df, "lang", "tokens") == pytest.approx(
        {"en": 0.5, "pt": 0.5}, abs=0.015
    )
    assert collect_sorted_rows(
        fit_and_sample(corpus.repartition(7), MARGINS, "tokens", 0.3), "doc_id"
    ) == collect_sorted_rows(sample_df, "doc_id")


def test_first_marginal_target_takes_precedence_on_conflict(spark):
    docs = spark.createDataFrame(
        [("a", "x", 100), ("b", "y", 100)], "source string, lang string, tokens int"
    )
    margins = [
        MarginalTarget("source", {"a": 3, "b": 1}),
        MarginalTarget("lang", {"x": 1, "y": 3}),
    ]
    mixture = fit_mixture(docs, margins, "tokens", 0.5)
    assert get_keep_probabilities(docs, mixture, "source") == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert mixture.error == pytest.approx(0.5)


def test_small_null_and_empty_categories_get_separate_factors(spark):
    rows = [
        ("big", 650),
        ("small", 100),
        (None, 50),
        ("", 200),
        ("none", None),
        ("negative", -5),
    ]
    docs = spark.createDataFrame(rows, "source string, tokens int")
    mixture = fit_mixture(docs, [MarginalTarget("source", exponent=0)], "tokens", 0.16)
    expected = {
        "big": 40 / 650,
        "small": 0.4,
        None: 0.8,
        "": 0.2,
        "none": 0.16,
        "negative": 0.16,
    }
    assert get_keep_probabilities(docs, mixture, "source") == pytest.approx(expected)
    assert get_keep_probabilities(
        spark.sql("SELECT 'unseen' AS source"), mixture, "source"
    ) == {"unseen": 0}


def test_high_cardinality_column_meets_every_target(spark):
    docs = spark.range(5_000).selectExpr("id AS source", "1000 + id AS tokens")
    actual = get_keep_probabilities(
        docs,
        fit_mixture(docs, [MarginalTarget("source", exponent=0)], "tokens", 0.2),
        "source",
    )
    assert actual == pytest.approx(
        {source: 0.2 * 3499.5 / (1000 + source) for source in range(5_000)}
    )


def test_distributed_raking_matches_in_memory_raking(corpus, monkeypatch):
    docs = corpus.where("doc_id < 770").withColumns(
        {"row": F.create_map("lang", "topic"), "probability": F.lit("x")}
    )
    # "books" has too few tokens to reach its target; "code" and the null source are excluded.
    margins = [
        MarginalTarget("source", {"web": 1, "books": 3, "code": 0}),
        MarginalTarget("topic", exponent=0.5),
    ]
    in_memory = fit_mixture(docs, margins, "tokens", 0.4, max_sweeps=2)
    expected = get_keep_probabilities(docs, in_memory, "doc_id")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.delattr(mixing, "rake")
    distributed = fit_mixture(docs, margins, "tokens", 0.4, max_sweeps=2)
    assert get_keep_probabilities(docs, distributed, "doc_id") == pytest.approx(
        expected
    )
    assert distributed.error == pytest.approx(in_memory.error)


def test_texts_without_tokens_are_sampled_at_overall_rate(spark):
    docs = documents(spark, [(1, None), (2, "")])
    mixture = fit_mixture(
        docs, [MarginalTarget("source"), MarginalTarget("lang")], F.length("text"), 0.25
    )
    assert get_keep_probabilities(docs, mixture, "doc_id") == pytest.approx(
        {1: 0.25, 2: 0.25}
    )


def test_topics_cluster_by_vocabulary_and_are_stable_under_truncation(spark):
    # Each synthetic topic mixes its own vocabulary with many words shared by all topics.
    topic_syllables = ["ba ko", "fi zu", "we ly", "gu sha"]
    halves = [
        f"{generate_prose(seed, 20)} {generate_prose(seed, 20, topic_syllables[seed % 4])}"
        for seed in range(400)
    ]
    texts = map(" ".join, zip(halves[:200], halves[200:]))
    docs = materialize(
        documents(spark, enumerate(texts)).withColumn("terms", term_vector("text"))
    )
    centroids = fit_topics(docs, "terms", topics=4)
    first_half = F.expr("left(text, length(text) div 2)")
    assignments = set(
        collect_sorted_rows(
            docs,
            F.col("doc_id") % 4,
            predict_topic("terms", centroids),
            predict_topic_from_text(first_half, centroids),
        )
    )
    assert len(assignments) == 4 and sorted(
        (full_topic, half_topic) for _, full_topic, half_topic in assignments
    ) == [(n, n) for n in range(4)]


def test_texts_without_terms_share_one_topic(spark):
    docs = documents(spark, enumerate([None, "", "a b c", "some words"])).withColumn(
        "terms", term_vector("text")
    )
    topics = [
        topic
        for _, topic in collect_sorted_rows(
            docs, "doc_id", predict_topic("terms", fit_topics(docs, "terms", topics=8))
        )
    ]
    assert topics in ([0, 0, 0, 1], [1, 1, 1, 0])


def test_source_mixing_query_matches_reference_raking_of_token_counts(
    spark, medium_dir
):
    result = queries.source_mixing(spark, medium_dir).toPandas().sort_values("doc_id")
    tokens = result.n_tokens
    budget = result.n_tokens.sum() / 2
    assert list(zip(result.doc_id, tokens)) == collect_sorted_rows(
        queries.token_counts(spark, medium_dir), "doc_id", "n_tokens"
    )

    weights = {
        "topic": (tokens * tokens.groupby(result.lang).transform("sum") ** -0.3)
        .groupby(result.topic)
        .sum(),
        "lang": tokens.groupby(result.lang).sum() ** 0.7,
        "source": tokens.groupby(result.source).sum() ** 0.5,
    }
    targets = {
        column: budget * weight / weight.sum() for column, weight in weights.items()
    }
    factors = np.full(len(result), 0.5)
    for _ in range(200):
        for column, target in targets.items():
            factors *= (
                result[column]
                .map(
                    target
                    / (tokens * factors.clip(max=1)).groupby(result[column]).sum()
                )
                .to_numpy()
            )
    assert result.keep_probability.to_numpy() == pytest.approx(
        factors.clip(max=1), abs=1e-4
    )
    for column, target in targets.items():
        assert dict(
            (tokens * result.keep_probability).groupby(result[column]).sum()
        ) == pytest.approx(dict(target), 1e-4)
    assert tokens[result.sampled].sum() / tokens.sum() == pytest.approx(0.5, abs=0.08)
