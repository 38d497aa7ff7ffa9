"""Tests for the quality rules against a Python reference and known labels, and for the classifier on held-out data."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientbook.llm import quality_classifier, queries
from clientbook.llm.quality_classifier import (
    FtrlSettings,
    features,
    fit_quality_model,
    update_ftrl_state,
    score_quality,
)
from clientbook.llm.quality_rules import (
    RULES,
    fit_label_model,
    apply_quality_rules,
    text_counts,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
    table,
    write_corpus,
)


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def generate_spam(seed: int) -> str:
    """Generate synthetic, symbol-heavy spam text."""
    return generate_prose(seed, 60).replace(" ", "### ")


def quality_labels(data_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }


def test_edge_case_text_counts_match_reference(spark):
    repeated_phrase = "a b c d e x a b c d e "
    samples = [
        *EDGE_CASE_TEXTS,
        *("w " * count for count in (4, 5, 6, 9, 10)),
        repeated_phrase + generate_prose(1, 39),
        repeated_phrase + generate_prose(1, 38),
        "a b c d e f\na b c\td e f g b c d e f g",
        "same\nsame\n same\n\n\n \n \nsame\r\n<a> & #|*$%",
    ]
    rows = [*enumerate(samples), (3, samples[3])]
    result = collect_sorted_rows(apply_quality_rules(documents(spark, rows)))
    assert [row[:7] for row in result] == sorted(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept, _, _ in result)


def test_rules_keep_clean_documents_and_drop_low_quality_ones(spark, medium_dir):
    result = collect_sorted_rows(queries.quality_rules(spark, medium_dir))
    labels = quality_labels(medium_dir)
    expected = [
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_stored_rows(medium_dir, "documents")
    ]
    assert [row[:7] for row in result] == sorted(expected)
    confusion_matrix = Counter(
        (labels[doc_id], kept)
        for doc_id, *_, failed, kept, _, _ in result
        if doc_id in labels and not failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_keep_decision_matches_bayes_rule_over_votes(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    votes = np.array(
        collect_sorted_rows(
            text_counts(docs, ["doc_id"]),
            "row.doc_id",
            *(rule.vote() for rule in RULES),
        )
    )[:, 1:]
    model = fit_label_model(votes, np.ones(len(votes)))

    def likelihood(
        doc_votes: np.ndarray, true_label: int, accuracies: np.ndarray
    ) -> float:
        return math.prod(
            accuracy if vote == true_label else 1 - accuracy
            for vote, accuracy in zip(doc_votes, accuracies)
            if vote
        )

    for doc_votes, (_, failed, kept) in zip(
        votes,
        collect_sorted_rows(apply_quality_rules(docs), "doc_id", "base_failed", "kept"),
    ):
        joint_prob_good = model.good_share * likelihood(
            doc_votes, 1, model.accuracy_on_good
        )
        assert kept == (
            not failed
            and joint_prob_good
            >= (1 - model.good_share) * likelihood(doc_votes, -1, model.accuracy_on_bad)
        )


def test_single_negative_vote_does_not_drop_document(spark):
    rows = [
        *((doc_id, generate_prose(doc_id, 80)) for doc_id in range(60)),
        (60, generate_prose(60, 80).upper()),
        (61, generate_spam(61)),
    ]
    result = apply_quality_rules(documents(spark, rows))
    assert collect_sorted_rows(result.filter("NOT kept"), "doc_id") == [(61,)]
    assert collect_sorted_rows(result.filter("doc_id = 60"), "bad_votes") == [
        ("capitals",)
    ]


def test_passthrough_columns_allow_nulls_and_name_collisions(spark):
    docs = documents(spark, [(None, generate_prose(1, 30))]).withColumns(
        dict.fromkeys(["row", "votes", "kept"], F.lit("mine"))
    )
    result = apply_quality_rules(docs, carry=["doc_id", "row", "votes", "kept"])
    assert collect_sorted_rows(result, "doc_id", "row", "votes", "kept") == [
        (None, "mine", "mine", True)
    ]


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark, capsys):
    text_counts(spark.range(1).selectExpr("id", "string(id) AS text"), ["id"]).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_expectation_maximization_recovers_accuracies_without_labels():
    rng = np.random.default_rng(5)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.55])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_ftrl_update_matches_published_per_coordinate_algorithm():
    settings = FtrlSettings(bits=5)
    examples = [
        (
            features(
                generate_spam(seed) if seed % 2 else generate_prose(seed, 9), settings
            ),
            1 - seed % 2,
        )
        for seed in range(20)
    ]
    z, n = [0.0] * 33, [0.0] * 33
    for (indices, values), label in examples:
        inverse_rates = {
            i: (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
            for i in indices
        }
        w = {
            i: (
                0
                if abs(z[i]) <= settings.l1
                else (math.copysign(settings.l1, z[i]) - z[i]) / inverse_rates[i]
            )
            for i in indices
        }
        error = (
            1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(indices, values)))) - label
        )
        for i, x in zip(indices, values):
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / settings.alpha
                * w[i]
            )
            n[i] += (error * x) ** 2
    state = np.zeros((2, 33))
    update_ftrl_state(state, examples, settings)
    assert state == pytest.approx(np.array([z, n]))


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    result = collect_sorted_rows(queries.quality_classifier(spark, medium_dir))
    labels = quality_labels(medium_dir)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in result
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.2 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows = [
        (doc_id, generate_spam(doc_id) if doc_id % 2 else generate_prose(doc_id, 60))
        for doc_id in range(60)
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in rows}

    def run_classifier(flip_held_out: bool) -> list[tuple]:
        labels = [
            (doc_id, (doc_id + 1 + (flip_held_out and held_out[doc_id])) % 2)
            for doc_id in held_out
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labelled"), documents=rows, labels=labels
        )
        return collect_sorted_rows(queries.quality_classifier(spark, data_dir))

    assert (result := run_classifier(False)) == run_classifier(True)
    assert [row[:2] for row in result] == list(held_out.items())


def test_sharded_training_and_scoring_handle_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 15)
    monkeypatch.setattr(quality_classifier, "_MIN_UPDATES", 200)
    rows = [
        *(
            (
                doc_id,
                generate_spam(doc_id) if doc_id % 2 else generate_prose(doc_id, 60),
            )
            for doc_id in range(80)
        ),
        (0, None),
        (None, "no id"),
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(60)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows),
        spark.createDataFrame(table("labels", labels)),
        max_examples=40,
    )

    unseen_docs = documents(
        spark, [*rows[60:80], *enumerate(EDGE_CASE_TEXTS)]
    ).withColumn("score", F.lit("stale"))
    scores = dict(
        collect_sorted_rows(score_quality(unseen_docs, model), "doc_id", "score")
    )
    assert [scores[doc_id] > 0.5 for doc_id in range(60, 80)] == [True, False] * 10
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert np.count_nonzero(model.weights) < len(model.weights) / 10


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, spark.createDataFrame(table("labels", [])))
    assert collect_sorted_rows(score_quality(docs, model), "score") == [(0.5,)]
