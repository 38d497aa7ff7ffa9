"""Topic clustering for unlabeled corpora, using k-means on hashed term vectors.

Vectors and centroids hold small integers, so topic assignment is deterministic across runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from clientbook.llm.texts import map_texts, extract_terms

DIMENSIONS = 256
DEFAULT_ITERATIONS = 3

# Shorter terms are mostly stop words, which carry no topic information.
MIN_TERM_BYTES = 4

# Centroids are initialized from the best of several k-means trials on at most this many distinct vectors.
INIT_SAMPLE_SIZE = 1_000
_TRIALS, _TRIAL_ROUNDS = 8, 10

# The L2 norm of a term vector, and the fixed-point scale factor that gives centroids extra precision.
_UNIT, _CENTRE_STEPS = 127, 16


def term_vectors(texts: Sequence[str]) -> list[list[bytes]]:
    """Compute hashed term vectors for a batch of texts. `term_vector` passes this to `map_texts`."""
    terms, doc_indices = extract_terms(pa.array(texts, pa.string()))
    is_long = pc.binary_length(terms).to_numpy() >= MIN_TERM_BYTES
    dict_encoded = terms.filter(is_long).dictionary_encode()
    pairs, counts = np.unique(
        doc_indices[is_long] << 32 | dict_encoded.indices.to_numpy(), return_counts=True
    )
    hashes = np.fromiter(
        map(xxh32_intdigest, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    buckets, signs = np.divmod(hashes[pairs & 0xFFFFFFFF] % (2 * DIMENSIONS), 2)
    flat_indices = (pairs >> 32) * DIMENSIONS + buckets
    weights = (2 * signs - 1) * (1 + np.log(counts))
    vectors = np.bincount(flat_indices, weights, len(texts) * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )
    scaled = (
        _UNIT
        * vectors
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    )
    return [[vector.tobytes() for vector in scaled.round().astype(np.int8)]]


def term_vector(text: Column | str) -> Column:
    """Encode each full text's log term counts as bytes by signed feature hashing. No terms gives a zero vector."""
    return map_texts(text, term_vectors, vector=pa.binary())["vector"]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int8).reshape(
        -1, DIMENSIONS
    ) * float(_CENTRE_STEPS)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _cluster_sums_and_counts(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned points, followed by their count."""
    membership = (
        _squared_distances(points, centroids).argmin(axis=1)
        == np.arange(len(centroids))[:, None]
    )
    return membership @ np.pad(points, ((0, 0), (0, 1)), constant_values=1)


def _compute_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    counts = totals[:, -1:]
    return np.where(
        counts > 0, (totals[:, :-1] / np.maximum(counts, 1)).round(), centroids
    )


def _run_kmeans_trial(points: np.ndarray, topics: int, seed: int) -> np.ndarray:
    """Run k-means on distinct points with k-means++ initialization and return the centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < min(topics, len(points)):
        min_sq_distances = _squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(_TRIAL_ROUNDS):
        centroids = _compute_centroids(
            _cluster_sums_and_counts(points, centroids), centroids
        )
    return centroids


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _cluster_sums_and_counts(
                _to_scaled_matrix(batch["vector"]), centroids
            ).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(totals)), "total": totals.astype(np.int64)}
            )

    sums = (
        vectors.mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
        .sort_by("cell")
    )
    return _compute_centroids(sums[1].to_numpy().reshape(len(centroids), -1), centroids)


def fit_topics(
    df: DataFrame, vector_col: str, topics: int, iterations: int = DEFAULT_ITERATIONS
) -> np.ndarray:
    """Fit up to `topics` centroids on all materialized `term_vector` values without shuffling them.

    Every duplicate row counts. There are never more topics than distinct vectors, except that empty input gives one.
    """
    vectors = df.select(F.col(vector_col).alias("vector"))
    vector_hash = F.xxhash64("vector")
    (num_distinct,) = vectors.agg(F.approx_count_distinct(vector_hash)).first()
    sampled = vectors.filter(
        F.pmod(vector_hash, F.lit(num_distinct // INIT_SAMPLE_SIZE + 1)) == 0
    ).distinct()
    sample_points = _to_scaled_matrix(
        sampled.orderBy(vector_hash).limit(INIT_SAMPLE_SIZE).toArrow()["vector"]
    )
    if not len(sample_points):
        return np.zeros((1, DIMENSIONS))
    trials = (_run_kmeans_trial(sample_points, topics, seed) for seed in range(_TRIALS))
    centroids = min(
        trials,
        key=lambda centroids: _squared_distances(sample_points, centroids)
        .min(axis=1)
        .sum(),
    )
    for _ in range(iterations):
        centroids = _update_centroids(vectors, centroids)
    return centroids


def predict_topic(vector: Column | str, centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each `term_vector`. Ties go to the lowest index."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(_to_scaled_matrix(vectors), centroids).argmin(axis=1),
            pa.int32(),
        )

    return F.arrow_udf(predict_batch, "int")(vector)


def predict_topic_from_text(text: Column | str, centroids: np.ndarray) -> Column:
    """Combine `term_vector` and `predict_topic` in a single UDF, using one Python worker instead of two."""

    def predict_batch(texts: list[str]) -> list[np.ndarray]:
        return [
            _squared_distances(
                _to_scaled_matrix(pa.array(*term_vectors(texts))), centroids
            ).argmin(axis=1)
        ]

    return map_texts(text, predict_batch, topic=pa.int32())["topic"]
