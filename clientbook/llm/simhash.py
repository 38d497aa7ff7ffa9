"""Near-duplicate detection using SimHash fingerprints and a matrix of distances to fixed pivots.

By the triangle inequality, two fingerprints that differ in at most r bits have Hamming distances to any pivot
that differ by at most r. A pair is therefore pruned if its largest difference over the 64 pivots exceeds r, and
the exact Hamming distance is computed only for the remaining candidates.

The same distances are used for blocking. The pivots form 32 pairs, each differing in two bits unique to that pair,
so flipping one bit of a fingerprint changes the *delta* between its two distances for exactly one pair. Near
duplicates therefore differ in at most r deltas. The pivot pairs are split into r + 2 bands, and a fingerprint is
assigned to one *cell* per combination of two bands, keyed by its deltas in those bands, so near duplicates share
at least one cell. Oversized cells are split the same way on the pairs not yet in their key, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clientbook.llm.texts import map_texts, row_key
from clientbook.operators.groups import connected_components
from clientbook.operators.skew import first_per_key, is_broadcastable, lookup_join
from clientbook.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Cells with more fingerprints than this are split further.
CELL_SIZE = 256

_NUM_PIVOT_PAIRS = 32
_BASE_PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", pair_idx) for pair_idx in range(_NUM_PIVOT_PAIRS)],
    np.uint64,
)
_PAIRED_PIVOTS = _BASE_PIVOTS ^ np.array(
    [0b11 << 2 * pair_idx for pair_idx in range(_NUM_PIVOT_PAIRS)], np.uint64
)
PIVOTS = np.concatenate([_BASE_PIVOTS, _PAIRED_PIVOTS])


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of each full text: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words`
    words forms a single shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    return map_texts(
        text,
        lambda texts: [[_simhash(doc, shingle_words) for doc in texts]],
        bits=pa.int64(),
    )["bits"]


def pivot_distance_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (rows) to each pivot (columns)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )


def _hamming_distance_to(pivot: np.uint64) -> Column:
    return F.expr(f"bit_count(bits ^ {_to_signed_int64(int(pivot))}L)")


def _pack_distance_deltas() -> Column:
    """Pack all 32 distance deltas into one integer, encoding -2, 0 and 2 as 0, 1 and 2 in two bits each."""
    deltas = (
        _hamming_distance_to(base) - _hamming_distance_to(paired)
        for base, paired in zip(_BASE_PIVOTS, _PAIRED_PIVOTS)
    )
    digits = (F.shiftright(delta + 2, 1).cast("bigint") for delta in deltas)
    return reduce(
        add, (F.shiftleft(digit, 2 * pair_idx) for pair_idx, digit in enumerate(digits))
    )


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return each extension of `mask` by all but `max_distance` bands of unmasked deltas, or [] if too few remain."""
    unmasked = [
        _to_signed_int64(0b11 << 2 * pair_idx)
        for pair_idx in range(_NUM_PIVOT_PAIRS)
        if not mask >> 2 * pair_idx & 1
    ]
    num_bands = min(len(unmasked), max_distance + 2)
    if num_bands <= max_distance:
        return []
    bands = [sum(unmasked[band::num_bands]) for band in range(num_bands)]
    return [
        mask + sum(selected)
        for selected in combinations(bands, num_bands - max_distance)
    ]


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign distinct fingerprints (`bits`) to cells so that any two within `max_distance` share a `cell`."""
    pending = materialize(
        fingerprints.select(
            "bits",
            _pack_distance_deltas().alias("gaps"),
            F.lit(0).cast("bigint").alias("fixed"),
        )
    )
    child_masks, finalized = {0: _refine_masks(0, max_distance)}, []
    while True:
        map_entries = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, masks))}L)"
            for mask, masks in child_masks.items()
        )
        assigned = pending.withColumn(
            "fixed", F.explode(F.expr(f"map({map_entries})[fixed]"))
        )
        # Deduplicate after the first level, where two oversized cells can produce the same child cell.
        assigned = (assigned.distinct() if finalized else assigned).withColumn(
            "cell", F.expr("xxhash64(fixed, gaps & fixed)")
        )
        child_masks = {
            mask: _refine_masks(mask, max_distance)
            for masks in child_masks.values()
            for mask in masks
        }
        splittable = assigned.filter(
            F.col("fixed").isin([mask for mask, masks in child_masks.items() if masks])
        )
        oversized = materialize(
            splittable.groupBy("fixed", "cell")
            .count()
            .filter(F.col("count") > cell_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, [*finalized, assigned]).select(
                "cell", "bits"
            )
        child_masks = {
            row.fixed: child_masks[row.fixed]
            for row in oversized.select("fixed").distinct().collect()
        }
        with_counts = materialize(
            lookup_join(
                assigned, oversized, ["fixed", "cell"], spread_by="bits", how="left"
            )
        )
        finalized.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        pending = with_counts.filter(F.col("count").isNotNull()).drop("count", "cell")


def _find_near_pairs(
    cells: np.ndarray, bits: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return near-duplicate index pairs as a (2, n) array. Input must be sorted by cell and first-pivot distance."""
    distances = pivot_distance_matrix(bits)
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(bits))
    for step in range(1, len(bits)):
        left = left[left + step < len(bits)]
        left = left[
            (cells[left + step] == cells[left])
            & (distances[left + step, 0] - distances[left, 0] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left + step] - distances[left]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                (bits[candidates] ^ bits[candidates + step]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + step]))
    return np.concatenate(pairs, axis=1)


def _spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest (at most one edge per row) of the near-duplicate pairs in a batch of complete cells."""
    bits = batch["bits"].to_numpy()
    roots = np.arange(len(batch))
    pairs = _find_near_pairs(batch["cell"].to_numpy(), bits, max_distance)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    has_parent = roots != np.arange(len(batch))
    return pa.record_batch({"a": bits[has_parent], "b": bits[roots[has_parent]]})


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs of `bits` within `max_distance`."""
    if not 0 <= max_distance < _NUM_PIVOT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_PIVOT_PAIRS - 1}")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffered, batch])
            cells = rows["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cells, cells[-1]))
            yield _spanning_edges(rows[:last_cell_start], max_distance)
            buffered = [rows[last_cell_start:]]
        for rows in buffered:
            yield _spanning_edges(rows, max_distance)

    cells = _assign_cells(
        fingerprints.select("bits").distinct(), max_distance, cell_size
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", _hamming_distance_to(PIVOTS[0])
    )
    return sorted_cells.mapInArrow(find_partition_edges, "a bigint, b bigint")


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`doc`), fingerprint (`bits`) and `group`. Only distinct fingerprints are searched."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = materialize(
        docs.select(
            row_key(id_col, text_col).alias("doc"),
            fingerprint(text_col, shingle_words).alias("bits"),
        )
    )
    edges = find_near_duplicate_edges(fingerprints, max_distance).selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    components = connected_components(edges).selectExpr(
        "bigint(node) AS bits", "bigint(leader) AS leader"
    )
    joined = lookup_join(
        fingerprints, components, ["bits"], spread_by="doc", how="left"
    )
    return joined.select("doc", "bits", F.coalesce("leader", "bits").alias("group"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, hex `fingerprint` and `component_id` (the smallest id in its connected component).

    Texts match when their fingerprints differ in at most `max_distance` bits, and grouping is transitive. Null and
    empty texts have a fingerprint of zero and are matched normally; long texts are not truncated. Duplicate rows are
    preserved, and a shared id alone is not a match. Rows with a null id can still connect others, and `component_id`
    is null only if every id in the component is null. Empty input gives an empty result. Other columns are not read.
    """
    members = materialize(
        _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    )
    groups = members.groupBy("group").agg(
        F.min("doc.id").alias("first_id"), F.count("*").alias("rows")
    )
    duplicate_groups = materialize(groups.filter(F.col("rows") > 1).drop("rows"))
    return lookup_join(
        members, duplicate_groups, ["group"], spread_by="doc", how="left"
    ).select(
        F.col("doc.id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("first_id", "doc.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by content, so the result does not depend
    on row order. If the keys of the dropped rows are small enough to broadcast, only rows with duplicate keys are
    shuffled; otherwise all rows are shuffled once.
    """
    members = materialize(
        _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    )
    canonical = first_per_key(
        members, ["group"], [F.asc_nulls_last("doc.id"), "doc.text_hash"]
    )
    keep_flags = (
        members.groupBy("doc")
        .count()
        .join(canonical.select("doc", F.lit(True).alias("stays")), "doc", "left")
    )
    # A string join key needs no cast, so the ranking and the join can share one shuffle of the documents.
    duplicate_keys = materialize(
        keep_flags.filter("count > 1 OR stays IS NULL").select(
            F.to_json("doc").alias("key"), "stays"
        )
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.to_json(row_key(id_col, text_col)).alias("key")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, ["key"], [F.to_json(F.col("row").dropFields(text_col))]
        )

    if not is_broadcastable(duplicate_keys):
        return (
            deduplicate(keyed)
            .join(duplicate_keys.filter("stays IS NULL"), "key", "left_anti")
            .select("row.*")
        )
    canonical_copies = keyed.join(
        F.broadcast(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    return (
        keyed.join(F.broadcast(duplicate_keys), "key", "left_anti")
        .unionByName(deduplicate(canonical_copies))
        .select("row.*")
    )
