"""Tests for GNAT nearest-neighbor search against brute force, and product quantization against a Python reference."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientbook.llm import queries
from clientbook.llm.gnat import Gnat
from clientbook.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks
from tests.builders import collect_sorted_rows
from tests.llm.corpus import read_stored_rows, write_corpus


def reference_codes(rows: list[dict]) -> list[tuple]:
    def is_valid(vector: list | None) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    valid_rows = sorted(
        (row for row in rows if is_valid(row["embedding"])),
        key=lambda row: row["vec_id"],
    )
    subvector_dim = len(valid_rows[0]["embedding"]) // 8
    codebook_values = []
    subspace_matches = []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            [
                math.floor(4096 * x)
                for x in row["embedding"][start : start + subvector_dim]
            ]
            for row in valid_rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebook_values += [value for centroid in codebook for value in centroid]
        subspace_matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    codes = [
        "".join(f"{index:02x}" for _, index in row_matches)
        for row_matches in zip(*subspace_matches)
    ]
    errors = [
        sum(error for error, _ in row_matches) for row_matches in zip(*subspace_matches)
    ]
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row["label"]] += error
    checksum = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (row["vec_id"], *code_and_error, error_by_label[row["label"]], checksum)
        for row, *code_and_error in zip(valid_rows, codes, errors)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 5, 1000, 10**9]),
    st.integers(1, 70),
    st.integers(1, 5),
)
def test_gnat_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    seed, upper_bound, entry_count, split_points
):
    rng = np.random.default_rng(seed)
    entries = rng.integers(0, upper_bound, (entry_count, 3))
    points = rng.integers(0, upper_bound, (200, 3))
    squared_distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    result = Gnat(entries, split_points).nearest(points)
    assert result.entry.tolist() == squared_distances.argmin(axis=1).tolist()
    assert result.squared_distance.tolist() == squared_distances.min(axis=1).tolist()


def test_gnat_compares_distances_exactly_beyond_double_precision():
    large_value = 2**30
    assert Gnat(
        np.array([[large_value, 1], [-large_value, 0], [0, large_value]])
    ).nearest(np.array([[0, 0]])).entry.tolist() == [1]


def test_gnat_prunes_most_subtrees():
    rng = np.random.default_rng(0)
    result = Gnat(rng.integers(0, 10_000, (256, 2))).nearest(
        rng.integers(0, 10_000, (1000, 2))
    )
    assert result.comparisons < 256 * 1000 / 5


def test_vector_compression_query_matches_reference(spark, medium_dir):
    assert collect_sorted_rows(
        queries.vector_compression(spark, medium_dir)
    ) == reference_codes(read_stored_rows(medium_dir, "embeddings"))


@pytest.mark.parametrize("count", [5, 120])
def test_compression_handles_duplicates_ties_null_labels_and_invalid_vectors(
    spark, tmp_path, small_batches, count
):
    vectors = (np.random.default_rng(count).integers(-2, 2, (count, 8)) / 4096).tolist()
    invalid_vectors = [None, [None] * 8, [math.nan] * 8, [-math.inf] * 8]
    rows = [
        (index - 9, vector, [None, 0, 1][index % 3])
        for index, vector in enumerate([*invalid_vectors, *vectors, *vectors[:3]])
    ]
    data_dir = write_corpus(
        tmp_path, ["code", "error", "vector"], embeddings=reversed(rows)
    )
    assert collect_sorted_rows(
        queries.vector_compression(spark, data_dir)
    ) == reference_codes(read_stored_rows(data_dir, "embeddings"))


def test_reconstruction_error_matches_reported_error_and_short_vectors_are_padded(
    spark,
):
    vectors = [
        *np.random.default_rng(3).integers(-99, 99, (40, 5)).tolist(),
        [7],
        [],
        None,
    ]
    vectors_df = spark.createDataFrame(
        [(None, vector, "stale") for vector in vectors],
        "id int, v array<int>, code string",
    )
    codebooks = fit_codebooks(vectors_df, "id", "v", parts=2, entries=4, rounds=2)
    result = collect_sorted_rows(
        encode_vectors(vectors_df, codebooks, "v"),
        "v",
        decode_vector("code", codebooks),
        "error",
    )
    assert codebooks.entries.shape == (2, 4, 3) and len(result) == len(vectors) - 1
    for vector, decoded, error in result:
        assert error == sum((a - b) ** 2 for a, b in zip(vector + [0] * 6, decoded))


def test_fit_codebooks_raises_on_squared_error_overflow(spark):
    vectors_df = spark.range(2).select(
        F.col("id").alias("vec_id"), F.array(F.col("id") * 2**40).alias("vector")
    )
    with pytest.raises(Exception, match="smaller scale"):
        fit_codebooks(vectors_df)
