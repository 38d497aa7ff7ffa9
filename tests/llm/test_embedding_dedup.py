"""Test the pivot-permutation index against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from clientbook.llm import embedding_dedup, queries
from clientbook.llm.embedding_dedup import (
    IndexSettings,
    group_similar_embeddings,
    measure_recall,
    merge_similar_pivots,
)
from clientbook.llm.queries_sql import EMBEDDING_DEDUP
from tests.builders import collect_sorted_rows
from tests.llm.corpus import fetch_sql_rows, table, write_corpus


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    return spark.createDataFrame(table("embeddings", enumerate(vectors.tolist())))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components, previous = np.arange(len(vectors)), None
    while not np.array_equal(components, previous):
        previous, components = components, np.where(
            adjacency, components, len(vectors)
        ).min(axis=1)
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(components)
    ]


@pytest.fixture(scope="module")
def mixed() -> np.ndarray:
    """Singletons, pairs on both sides of the threshold, a chain, duplicates, and a dense cluster in a sparse one."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(300, 64)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    neighbors = [
        rotate_to_cosine(base[10:60], 0.97, rng),
        rotate_to_cosine(base[60:90], 0.9499, rng),
        base[[3] * 40],
        2.5 * base[4:6],
    ]
    clusters = [
        rotate_to_cosine(base[[1] * 200], 0.995, rng),
        rotate_to_cosine(base[[1] * 60], 0.96, rng),
    ]
    return rng.permutation(np.concatenate([base, *chain[1:], *neighbors, *clusters]))


def test_neighbor_counts_and_components_match_brute_force_and_sql(
    spark, mixed, tmp_path
):
    data_dir = write_corpus(tmp_path, embeddings=enumerate(mixed.tolist()))
    assert (
        collect_sorted_rows(queries.embedding_dedup(spark, data_dir))
        == brute_force_dedup(mixed)
        == fetch_sql_rows(EMBEDDING_DEDUP, data_dir)
    )


def test_splits_long_posting_lists_into_blocks_and_skips_intra_core_pairs(
    spark, mixed, monkeypatch, small_batches
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 30)
    monkeypatch.setattr(embedding_dedup, "_PAIRS_PER_STEP", 100)
    tile_dfs = []

    def capture_tiles(*args, original=embedding_dedup._in_tiles) -> DataFrame:
        tile_dfs.append(original(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_in_tiles", capture_tiles)
    assert collect_sorted_rows(
        group_similar_embeddings(embeddings(spark, mixed))
    ) == brute_force_dedup(mixed)
    tile_sizes_df = tile_dfs[0].groupBy("list", "low", "high").count()
    assert tile_sizes_df.filter("count > 110").isEmpty()
    # The large cluster's posting lists have about ten blocks, seven from its core, giving 27 tiles instead of 55.
    assert (
        20
        < max(
            count
            for _, count in collect_sorted_rows(tile_sizes_df.groupBy("list").count())
        )
        < 50
    )


@pytest.mark.parametrize("common_direction", [0, 2])
def test_recall_is_high_just_above_similarity_threshold(spark, common_direction):
    rng = np.random.default_rng(2)
    base = l2_normalize(
        l2_normalize(rng.normal(size=(2000, 64)))
        + common_direction * l2_normalize(np.ones(64))
    )
    vectors = np.concatenate([base, rotate_to_cosine(base, 0.9505, rng)])
    df = embeddings(spark, vectors)
    groups_df = group_similar_embeddings(df)
    actual, expected = (
        np.array([row[1] for row in result])
        for result in (collect_sorted_rows(groups_df), brute_force_dedup(vectors))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum()
    assert measure_recall(df, groups_df, probes=len(vectors)) == pytest.approx(
        actual.sum() / expected.sum()
    )


def test_requiring_more_shared_pivots_lowers_recall(spark, mixed):
    df = embeddings(spark, mixed)
    assert (
        measure_recall(
            df, group_similar_embeddings(df, settings=IndexSettings(min_shared=16))
        )
        < 0.9
    )


def test_merges_near_duplicate_pivots():
    pivots = merge_similar_pivots(
        l2_normalize(np.array([[1, 0.1], [0, 1], [1, -0.1]])), spacing=0.9
    )
    assert pivots == pytest.approx(np.eye(2))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0]),
        (11, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (None, [0.0, 1e300]),
        (12, [0.0, 1e-300]),
        *[(13, [0.0, 0.0, 1.0])] * 2,
        (None, [-1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "1 AS key", "2 AS kept"
    )
    assert collect_sorted_rows(group_similar_embeddings(df)) == [
        (None, 0, None, False),
        (None, 1, 12, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        *[(13, 1, 13, True)] * 2,
    ]
