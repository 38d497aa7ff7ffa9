"""Exact top-k inner product search using score histograms instead of a full sort.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored by matrix
multiplication in one task. Scores are never stored. Each pass aggregates a per-query histogram over all blocks and
narrows the range containing the k-th score to one bin. At bin width 1 that score is known exactly, and a final
pass keeps the candidates at or above it. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.operators.skew import top_per_key
from clientbook.sources.folders import materialize

QUERIES_PER_BLOCK = 8_192
CANDIDATES_PER_BLOCK = 16_384

# Number of bits of the k-th score resolved by each pass.
BITS_PER_PASS = 8

# Maximum number of scores a task holds in memory at a time.
_SCORES_PER_PRODUCT = 1 << 20

# Doubles represent integers exactly up to the first limit. The second keeps score differences within 64 bits.
_EXACT_IN_DOUBLES = 2**53
_LARGEST_SCORE = 2**62 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _ScoreBlock:
    """Scores for a batch of queries (rows) against a block of candidates (columns, sorted by ascending id)."""

    queries: np.ndarray
    floors: np.ndarray
    candidate_ids: np.ndarray
    values: np.ndarray
    in_reach: np.ndarray


def _iter_score_blocks(
    queries: pa.Table, candidates: pa.Table, width: int, score_bound: int
) -> Iterator[_ScoreBlock]:
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    right = _to_matrix(candidates["vector"], width).T
    right_doubles = right.astype(np.float64)
    batch_size = max(1, _SCORES_PER_PRODUCT // max(1, len(ids)))
    for start in range(0, max(1, len(queries)), batch_size):
        batch = queries.slice(start, batch_size)
        left = _to_matrix(batch["vector"], width)
        lower_bounds = batch["floor"].to_numpy()[:, None]
        not_self = batch["id"].to_numpy()[:, None] != ids
        scores = left.astype(np.float64) @ right_doubles
        if score_bound >= _EXACT_IN_DOUBLES:
            if (np.abs(scores[not_self]) >= _LARGEST_SCORE).any():
                raise OverflowError(
                    "an inner product exceeds 62 bits: quantize the vectors with a smaller scale"
                )
            scores = left @ right
        scores = scores.astype(np.int64)
        yield _ScoreBlock(
            batch["query"].to_numpy(),
            lower_bounds,
            ids,
            scores,
            not_self & (scores >= lower_bounds),
        )


def _score_histogram(scores: _ScoreBlock, shift: int, k: int) -> pa.Table:
    """Count scores in bins of width 2**shift, starting at each query's lower bound. The last bin is open-ended.

    Bins below a query's top k in this block cannot contain the global k-th score, so they are omitted.
    """
    num_bins = 1 << BITS_PER_PASS
    bins = np.minimum((scores.values - scores.floors) >> shift, num_bins - 1)
    bins += np.arange(len(bins))[:, None] * num_bins
    counts = np.bincount(bins[scores.in_reach], minlength=len(bins) * num_bins).reshape(
        -1, num_bins
    )
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, columns = np.nonzero((counts > 0) & (count_above < k))
    lower_bounds = scores.floors[rows, 0] + (columns << shift)
    return pa.table(
        {
            "query": scores.queries[rows],
            "floor": lower_bounds,
            "n": counts[rows, columns],
        }
    )


def _select_top_k_candidates(scores: _ScoreBlock, k: int) -> pa.Table:
    """Select all candidates above the k-th score, plus up to k tied with it, preferring smaller ids."""
    tied = scores.in_reach & (scores.values == scores.floors)
    rows, columns = np.nonzero(
        scores.in_reach & ~(tied & (tied.cumsum(axis=1, dtype=np.int32) > k))
    )
    matches = {"query": scores.queries[rows], "match": scores.candidate_ids[columns]}
    return pa.table(matches | {"score": scores.values[rows, columns]})


@dataclass(frozen=True)
class _MaterializedVectors:
    """Materialized query or candidate vectors with their row count, maximum dimension and maximum norm."""

    vectors: DataFrame
    count: int
    width: int
    norm: float


def _materialize_vectors(vectors: DataFrame, row_id_col: str) -> _MaterializedVectors:
    # Materialize the generated row ids so that block assignment is stable across passes and retries.
    materialized = materialize(
        vectors.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    count, width, max_norm = materialized.agg(
        F.count("*"), F.max(F.array_size("vector")), F.max(norm)
    ).first()
    return _MaterializedVectors(materialized, count, width or 0, max_norm or 0.0)


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _in_tiles(
    rows: DataFrame,
    row_id_col: str,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> DataFrame:
    """Hash each row to one block on `hash_axis` and replicate it to every block on `replica_axis`."""
    assigned = rows.withColumn(
        hash_axis[0], F.pmod(F.xxhash64(row_id_col), F.lit(hash_axis[1])).cast("int")
    )
    return assigned.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), the candidate id and `score`.

    Both inputs must have integer ids and integer vectors (see `quantize`). Ties are broken by ascending id, and
    candidates with the query's id are excluded. A query returns fewer than `k` rows if there are too few candidates.

    Rows with a null id, vector or component are ignored. Short and empty vectors are zero-padded. Duplicate
    candidates are ranked separately; queries are deduplicated, and an id with several vectors gets one ranking per
    vector. If either input is empty, so is the result. Other columns are not read. Scores must fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_side = _materialize_vectors(
        _select_valid_vectors(queries, id_col, vector_col).distinct(), "query"
    )
    candidate_side = _materialize_vectors(
        _select_valid_vectors(candidates, id_col, vector_col), "candidate"
    )
    width = max(query_side.width, candidate_side.width)
    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The margin allows for rounding error.
    score_bound = min(
        math.ceil(query_side.norm * candidate_side.norm * 1.001), _LARGEST_SCORE
    )

    num_query_blocks = query_side.count // QUERIES_PER_BLOCK + 1
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    query_axis = ("query_block", num_query_blocks)
    candidate_axis = (
        "candidate_block",
        max(candidate_side.count // CANDIDATES_PER_BLOCK + 1, min_candidate_blocks),
    )
    candidate_tiles = _in_tiles(
        candidate_side.vectors, "candidate", candidate_axis, query_axis
    ).groupBy(query_axis[0], candidate_axis[0])

    def scan_tiles(
        bounded_queries: DataFrame,
        summarize: Callable[[_ScoreBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return pa.concat_tables(
                map(summarize, _iter_score_blocks(left, right, width, score_bound))
            )

        query_tiles = _in_tiles(
            bounded_queries, "query", query_axis, candidate_axis
        ).groupBy(query_axis[0], candidate_axis[0])
        return query_tiles.cogroup(candidate_tiles).applyInArrow(score_tile, schema)

    def refine_lower_bounds(bounded_queries: DataFrame, shift: int) -> DataFrame:
        counts = scan_tiles(
            bounded_queries,
            lambda scores: _score_histogram(scores, shift, k),
            "query long, floor long, n long",
        )
        count_above = F.sum("n").over(
            Window.partitionBy("query").orderBy(F.desc("floor"))
        ) - F.col("n")
        totals = (
            counts.groupBy("query", "floor")
            .agg(F.sum("n").alias("n"))
            .withColumn("above", count_above)
        )
        lower_bounds = (
            totals.filter(F.col("above") < k)
            .groupBy("query")
            .agg(F.min("floor").alias("floor"))
        )
        return materialize(query_side.vectors.join(lower_bounds, "query"))

    refined_queries = query_side.vectors.withColumn(
        "floor", F.lit(-score_bound).cast("bigint")
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), BITS_PER_PASS)):
        refined_queries = refine_lower_bounds(refined_queries, shift)

    matches = scan_tiles(
        refined_queries,
        lambda scores: _select_top_k_candidates(scores, k),
        "query long, match long, score long",
    )
    ranked = top_per_key(matches, ["query"], [F.desc("score"), "match"], k)
    return ranked.join(query_side.vectors.select("query", "id"), "query").select(
        F.col("id").alias("query_id"),
        F.col("position").alias("rank"),
        F.col("match").alias(id_col),
        "score",
    )
