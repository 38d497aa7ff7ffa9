"""Test the string kernel against its definition, and language predictions on held-out and edge-case texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientbook.llm import language_id, queries
from clientbook.llm.language_id import fit_language_model, identify_languages, spectrum
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
)

# Syllables for two synthetic test languages.
SYLLABLES = {"north": "sk ør bj ul fj ng yk", "south": "ca ño ri ta zo pe mi"}


def labelled(num_docs: int) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (i, generate_prose(i, 50, SYLLABLES[languages[i % 2]]), languages[i % 2])
        for i in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "north"),
        (90, "123", "digits"),
        (91, "no label", None),
        *labelled(2) * 30,
    ]
    return fit_language_model(
        documents(spark, labelled(80) + edge_case_rows), sample_size=60, landmarks=16
    )


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(padded_text: str) -> set[bytes]:
        encoded = padded_text.encode()
        return {
            encoded[start : start + n]
            for n in range(1, 5)
            for start in range(len(encoded) - n + 1)
        }

    left = extract_ngrams(" año banana ")
    right = extract_ngrams(" bandana años ")
    assert len(spectrum("AÑO 12, banana!")) == len(left)
    assert len(
        np.intersect1d(spectrum("AÑO 12, banana!"), spectrum("bandana\naños"))
    ) == len(left & right)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir, "documents")
    }
    result = collect_sorted_rows(queries.language_id(spark, medium_dir))
    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == prediction
                for doc_id, held_out, prediction, _ in result
                if held_out
            ]
        )
        > 0.99
    )


def test_duplicate_training_texts_do_not_change_model(spark):
    error_pages_df = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "'page not found' AS text", "'south' AS lang"
    )
    unique_df = documents(spark, labelled(80)).select(*error_pages_df.columns)
    base_model, dup_model = (
        fit_language_model(unique_df.union(copies_df), sample_size=60, landmarks=16)
        for copies_df in (error_pages_df.limit(1), error_pages_df)
    )
    assert np.array_equal(base_model.grams, dup_model.grams) and np.array_equal(
        base_model.weights, dup_model.weights
    )
    predictions, scores = dup_model.predict(
        [generate_prose(seed, 50, SYLLABLES["south"]) for seed in range(100, 120)]
    )
    assert set(predictions) == {"south"} and scores.min() > 0.8


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "_EXCERPT_CHARS", ())
    rows = [(doc_id, text[:200], label) for doc_id, text, label in labelled(12)]
    mixed_texts = [
        f"{generate_prose(n, n, SYLLABLES['north'])} {generate_prose(n, 20 - n, SYLLABLES['south'])}"
        for n in range(21)
    ]

    def kernel(texts: list[str]) -> np.ndarray:
        left, right = (
            [set(spectrum(text)) for text in batch]
            for batch in (texts, [text for _, text, _ in rows])
        )
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    targets = np.array(
        [[label == language for language in SYLLABLES] for *_, label in rows], float
    )
    dual_coef = np.linalg.solve(
        kernel([text for _, text, _ in rows]) + language_id.RIDGE * np.eye(len(rows)),
        targets,
    )
    outputs = (kernel(mixed_texts) @ dual_coef).clip(0, 1)
    result_df = identify_languages(
        documents(spark, enumerate(mixed_texts)),
        fit_language_model(documents(spark, rows)),
    )
    _, predictions, scores = zip(
        *collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    )
    assert list(predictions) == [
        list(SYLLABLES)[class_idx] for class_idx in outputs.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        outputs.max(axis=1) / np.maximum(1, outputs.sum(axis=1)), abs=1e-4
    )


def test_returns_valid_prediction_for_every_edge_case_row(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15", "👍"]),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"score": F.lit("stale"), "lang_pred": F.lit(0)}
    )
    result = collect_sorted_rows(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert len(result) == len(rows)
    for text, prediction, score in result:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (prediction, score) == ("und", 0)
        )


def test_long_text_is_not_truncated_and_unknown_script_scores_low(model):
    long_text = "skør " * 20_000 + generate_prose(99, 200, SYLLABLES["south"])
    predictions, scores = model.predict(
        [
            long_text,
            generate_prose(98, 30, SYLLABLES["north"]),
            "Привет, как твои дела сегодня",
        ]
    )
    assert predictions[:2] == ["south", "north"]
    assert scores[1] > 0.8 and scores[2] < 0.2


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0)]


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert model.predict(["same text"])[0] == ["a"]
