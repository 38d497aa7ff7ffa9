"""Group near-duplicate embeddings using a pivot-permutation index (Amato and Savino, "MI-File", 2008).

A vector's signature is the ordered list of its nearest reference points, or pivots. The vector is added to the
inverted lists of the first few. Within a list, two vectors are a candidate pair if their signatures share enough
pivots, and only candidates are verified by cosine similarity. The index can produce false negatives but no false
positives; `measure_recall` estimates its recall.

Tasks never emit the matching pairs, only each vector's link count and one edge to the root of its component.
Skew from large groups is handled in three ways. Identical vectors are deduplicated before the search. Vectors within
half the threshold angle of a pivot (its core) are all linked by the triangle inequality, so they are counted instead
of compared. Long inverted lists are split into blocks, and each pair of blocks (a tile) is processed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.llm.vectors import as_lists, as_matrix
from clientbook.operators.groups import connected_components
from clientbook.operators.skew import lookup_join
from clientbook.session import shuffle_partitions
from clientbook.sources.folders import materialize, materialize_with_metrics

MIN_COSINE = 0.95

VECTORS_PER_BLOCK = 8_192

# The pivots are sent to every task, so cap the size of the pivot matrix as well as the number of pivots.
_MAX_PIVOT_COMPONENTS = 1 << 22

# Maximum number of pairs a task evaluates per batch.
_PAIRS_PER_STEP = 1 << 20

_NO_CORE = -1


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters: signature length (`described_by`), lists per vector (`posted_to`) and overlap (`min_shared`).

    About 4 * sqrt(n) pivots are sampled from the n distinct vectors, capped at `max_pivots`.
    """

    described_by: int = 16
    posted_to: int = 6
    min_shared: int = 4
    max_pivots: int = 32_768


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaling each by a power of two to avoid overflow when squaring."""
    matrix = as_matrix(vectors, width, np.float64)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, width)
    return matrix / norms[:, None]


def _iter_row_slices(rows: int, columns: int) -> Iterator[slice]:
    step = max(1, _PAIRS_PER_STEP // max(1, columns))
    return (slice(start, start + step) for start in range(0, rows, step))


def merge_similar_pivots(sample: np.ndarray, spacing: float) -> np.ndarray:
    """Return unit-length pivots, merging sampled vectors with cosine similarity of at least `spacing` into their mean.

    Otherwise, noise would determine the ranking of near-duplicate pivots.
    """
    pivots = []
    is_unassigned = np.ones(len(sample), bool)
    for row_slice in _iter_row_slices(len(sample), len(sample)):
        for idx, is_similar in enumerate(
            sample[row_slice] @ sample.T >= spacing, row_slice.start
        ):
            if is_unassigned[idx]:
                is_similar[idx] = True
                pivots.append(sample[is_similar & is_unassigned].sum(axis=0))
                is_unassigned &= ~is_similar
    sums = np.array(pivots).reshape(len(pivots), sample.shape[1])
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _with_nearest_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, min_cosine: float, count: int
) -> DataFrame:
    """Add `nearest` (the top `count` pivots in order) and `core` (the nearest pivot, if the vector is in its core)."""
    count, half_angle_cosine = (
        min(count, len(pivots)),
        math.sqrt((1 + min_cosine) / 2) + 1e-9,
    )

    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for row_slice in _iter_row_slices(len(vectors), len(pivots)):
                distances = -(
                    _normalize_vectors(vectors[row_slice], pivots.shape[1]) @ pivots.T
                )
                nearest = np.sort(
                    np.argpartition(distances, count - 1, axis=1)[:, :count]
                ).astype(np.int32)
                nearest_distances = np.take_along_axis(distances, nearest, axis=1)
                nearest = np.take_along_axis(
                    nearest, nearest_distances.argsort(axis=1, kind="stable"), axis=1
                )
                core = np.where(
                    -nearest_distances.min(axis=1) >= half_angle_cosine,
                    nearest[:, 0],
                    _NO_CORE,
                )
                yield pa.StructArray.from_arrays(
                    [as_lists(nearest), pa.array(core)], names=["nearest", "core"]
                )

    signature = F.arrow_udf(find_nearest_pivots, "nearest array<int>, core int")(
        "vector"
    )
    return distinct_df.withColumns(
        {"nearest": signature["nearest"], "core": signature["core"]}
    )


def _in_tiles(described: DataFrame, posted_to: int) -> DataFrame:
    """Replicate each vector once per inverted list and block pair (`low`, `high`) that includes its `block`.

    If a list's largest core exceeds one block, it gets dedicated trailing blocks that are not compared with each other.
    """
    postings = described.withColumn("list", F.explode(F.slice("nearest", 1, posted_to)))
    size = F.col("count")
    core_size = F.when(F.col("core") != _NO_CORE, size).otherwise(0)
    large_core_size = F.when(
        F.max(core_size) > VECTORS_PER_BLOCK, F.max(core_size)
    ).otherwise(0)
    list_stats = (
        postings.groupBy("list", "core")
        .count()
        .groupBy("list")
        .agg(
            F.when(
                large_core_size > 0, F.max(F.struct(core_size, "core"))["core"]
            ).alias("large_core"),
            F.ceil(large_core_size / VECTORS_PER_BLOCK).alias("core_blocks"),
            F.ceil((F.sum(size) - large_core_size) / VECTORS_PER_BLOCK).alias(
                "other_blocks"
            ),
        )
    )
    in_core = F.col("core").eqNullSafe(F.col("large_core"))
    key_hash = F.xxhash64("key")
    n_core = F.col("core_blocks")
    n_other = F.col("other_blocks")
    block = F.col("block")
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_other).otherwise(n_other + n_core) - 1
    )
    # There is one list per pivot, which bounds the broadcast size.
    return (
        postings.join(F.broadcast(list_stats.filter(n_other > 0)), "list")
        .withColumn(
            "block",
            F.when(in_core, n_other + F.pmod(key_hash, n_core)).otherwise(
                F.pmod(key_hash, n_other)
            ),
        )
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("list", "low", "high", "block", *described.columns)
    )


def _build_inverted_lists(pivots: np.ndarray, pivot_count: int) -> np.ndarray:
    """Build an indicator matrix of which pivots (rows) are referenced by which vectors (columns)."""
    inverted_lists = np.zeros((pivot_count, len(pivots)), np.uint8)
    inverted_lists[pivots, np.arange(len(pivots))[:, None]] = 1
    return inverted_lists


def _iter_candidate_pairs(
    nearest: np.ndarray,
    list_id: int,
    left: np.ndarray,
    right: np.ndarray,
    settings: IndexSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of `left` and `right` row indices, with a mask of the candidate pairs to verify in this list.

    A pair that appears in several inverted lists is verified only in the one with the lowest id.
    """
    pivot_ids, signatures = np.unique(nearest, return_inverse=True)
    signatures = signatures.reshape(nearest.shape)
    postings = signatures[:, : settings.posted_to]
    for right_batch in (
        right[rows] for rows in _iter_row_slices(len(right), len(pivot_ids) // 8)
    ):
        signature_lists = _build_inverted_lists(signatures[right_batch], len(pivot_ids))
        lower_lists = _build_inverted_lists(postings[right_batch], len(pivot_ids))
        lower_lists[pivot_ids >= list_id] = 0
        eligible_left = left[left < right_batch[-1]]
        for left_batch in (
            eligible_left[rows]
            for rows in _iter_row_slices(len(eligible_left), len(right_batch))
        ):
            shared_pivots = sum(
                signature_lists[column] for column in signatures[left_batch].T
            )
            shared_lower_lists = sum(
                lower_lists[column] for column in postings[left_batch].T
            )
            has_overlap = shared_pivots >= min(settings.min_shared, nearest.shape[1])
            yield left_batch, right_batch, has_overlap & (shared_lower_lists == 0) & (
                left_batch[:, None] < right_batch
            )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each pair in place. On entry and exit, a row's root is its component's lowest row."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _search_tile(
    tile: pa.Table, width: int, min_cosine: float, settings: IndexSettings
) -> pa.Table:
    """Return each linked vector in a tile with its link count and the root (`leader`) of its local component."""
    tile = tile.sort_by([("block", "ascending"), ("key", "ascending")])
    blocks, cores, copies = (
        tile[name].to_numpy() for name in ("block", "core", "copies")
    )
    list_id, low, high = (tile[name][0].as_py() for name in ("list", "low", "high"))
    nearest = as_matrix(tile["nearest"], len(tile["nearest"][0]), np.int32)
    vectors, norms = _scale_vectors(tile["vector"], width)
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    sides = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    for left, right, candidate_mask in _iter_candidate_pairs(
        nearest, list_id, *sides, settings
    ):
        candidate_mask &= (cores[left, None] != cores[right]) | (
            cores[right] == _NO_CORE
        )
        rows, columns = np.nonzero(candidate_mask)
        src, dst = left[rows], right[columns]
        # With many candidates, one matrix multiplication is cheaper than gathering the vectors for each pair.
        if len(src) * width > 2 * candidate_mask.size:
            dot_products = (vectors[left] @ vectors[right].T)[candidate_mask]
        else:
            dot_products = np.einsum("ij,ij->i", vectors[src], vectors[dst])
        is_linked = dot_products / (norms[src] * norms[dst]) >= min_cosine
        src, dst = src[is_linked], dst[is_linked]
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        _union_components(roots, src, dst)
    return pa.table(
        {"key": tile["key"], "links": links, "leader": tile["key"].take(roots)}
    ).filter(links > 0)


def _with_vector_key(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id`, `vector` and a 128-bit hash `key`, which is null unless the vector is finite and nonzero."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    key = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), vector)) for seed in range(2))
    )
    vectors_df = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors_df.withColumn(
        "key", F.when(is_finite & F.exists(vector, lambda x: x != 0), key)
    )


def _find_vector_components(
    keyed_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return `key`, `n_links` and `component_id` for each vector with at least one link."""
    distinct_df = keyed_df.groupBy(
        "key", F.when(F.col("key").isNotNull(), F.col("vector")).alias("vector")
    ).agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    distinct_df, stats = materialize_with_metrics(
        distinct_df, count=F.count("key"), width=F.max(F.array_size("vector"))
    )
    distinct_df = distinct_df.filter(F.col("key").isNotNull())
    width = stats.width or 1
    n_pivots = min(
        4 * math.isqrt(stats.count),
        settings.max_pivots,
        _MAX_PIVOT_COMPONENTS // width + 1,
    )
    # Prefilter by hash, with some oversampling, so that each task does not have to send a full sample.
    sample_df = distinct_df.filter(
        F.pmod(F.xxhash64("key"), F.lit(stats.count + 1)) <= 2 * n_pivots + 64
    )
    pivots = merge_similar_pivots(
        _normalize_vectors(
            sample_df.orderBy("key").limit(n_pivots).toArrow()["vector"], width
        ),
        min_cosine**2,
    )
    signatures = materialize(
        _with_nearest_pivots(distinct_df, pivots, min_cosine, settings.described_by)
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, width, min_cosine, settings)

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    tile_key = ["list", "low", "high"]
    n_partitions = shuffle_partitions(keyed_df.sparkSession)
    tiles = (
        _in_tiles(signatures, settings.posted_to)
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    verified_links = tiles.applyInArrow(search, "key string, links long, leader string")

    core_members = signatures.filter(F.col("core") != _NO_CORE)
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("members"), F.min("key").alias("leader")
    )
    # There is at most one core per pivot, which bounds the broadcast size.
    inferred_links = signatures.join(F.broadcast(cores), "core", "left").select(
        "key",
        (F.coalesce("members", "copies") - 1).alias("links"),
        F.coalesce("leader", "key").alias("leader"),
    )
    links = materialize(
        verified_links.unionByName(inferred_links.filter(F.col("links") > 0))
    )

    roots = connected_components(links.selectExpr("key AS a", "leader AS b").distinct())
    degrees = (
        links.groupBy("key")
        .agg(F.sum("links").alias("n_links"))
        .join(signatures.select("key", "first_id"), "key")
    )
    labelled_df = degrees.join(roots.withColumnRenamed("node", "key"), "key", "left")
    members = materialize(labelled_df.withColumn("leader", F.coalesce("leader", "key")))
    components = materialize(
        members.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(members, components, ["leader"], spread_by="key").select(
        "key", "n_links", "component_id"
    )


def group_similar_embeddings(
    rows: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each row's integer id, `n_links`, `component_id` and a `kept` flag for the component's representative.

    Two rows are linked if they are a candidate pair and their double-precision cosine similarity is at least
    `min_cosine`. `component_id` is the smallest id in the connected component. The default settings suit thresholds
    of about 0.93 and above; for lower ones, check `measure_recall` and increase `settings.posted_to` if needed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Short vectors are
    zero-padded. Duplicate rows link to each other and share the same `kept` value. A row with a null id still links
    to others but is never kept; its `component_id` is null only if every id in its component is null. Empty input
    produces empty output. Other columns are not read.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    keyed_df = _with_vector_key(rows, id_col, vector_col)
    components = materialize(_find_vector_components(keyed_df, min_cosine, settings))
    # Duplicates may also share an id, so only a materialized unique row id reliably spreads them across partitions.
    members = materialize(
        keyed_df.select("id", "key", F.monotonically_increasing_id().alias("serial"))
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        members, components, ["key"], spread_by="serial", how="left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def measure_recall(
    rows: DataFrame,
    groups: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probes: int = 2_000,
) -> float:
    """Estimate the fraction of true links found by `group_similar_embeddings`, or return 1 if there are none.

    Samples up to `probes` vectors by hash and compares them with all rows in one brute-force scan. Assumes unique ids.
    """
    valid_df = _with_vector_key(rows, id_col, vector_col).filter(
        F.col("key").isNotNull()
    )
    width = valid_df.agg(F.max(F.array_size("vector"))).first()[0] or 1
    sample_df = valid_df.orderBy(F.xxhash64("id")).limit(probes)
    sample = sample_df.join(
        groups.select(F.col(id_col).alias("id"), "n_links"), "id"
    ).toArrow()
    query_vectors, query_norms = _scale_vectors(sample["vector"], width)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_row_slices(len(batch), len(query_vectors)):
                vectors, norms = _scale_vectors(batch["vector"][row_slice], width)
                matches = (
                    vectors @ query_vectors.T / np.outer(norms, query_norms)
                    >= min_cosine
                )
                yield pa.record_batch({"matches": [int(matches.sum())]})

    (matches,) = (
        valid_df.select("vector")
        .mapInArrow(count_matches, "matches long")
        .agg(F.sum("matches"))
        .first()
    )
    true_links = (matches or 0) - len(sample)
    return sum(sample["n_links"].to_pylist()) / true_links if true_links > 0 else 1.0
