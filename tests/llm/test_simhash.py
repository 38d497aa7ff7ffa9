"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force Python reference."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clientbook.llm import queries
from clientbook.llm.simhash import (
    pivot_distance_matrix,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from clientbook.operators import skew
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fingerprint for _, fingerprint in fingerprints}, 2)

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == sorted(
        reference_simhash_dedup(rows)
    )


def test_edge_case_texts_and_ids_match_brute_force(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another text"),
        (None, "TWO\nwords"),
        (None, "alone"),
        (-7, "One"),
    ]
    result = near_duplicate_groups(
        documents(spark, rows).withColumn("fingerprint", F.lit(0))
    )
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(
        reference_simhash_dedup(rows), key=repr
    )


def test_pivot_distances_give_lower_bound_on_hamming_distance():
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63, 2000)
    perturbed = (
        fingerprints
        ^ (1 << rng.integers(0, 63, 2000))
        ^ (1 << rng.integers(0, 63, 2000))
    )
    assert (
        np.abs(
            pivot_distance_matrix(fingerprints) - pivot_distance_matrix(perturbed)
        ).max()
        == 2
    )
    assert (
        np.abs(
            pivot_distance_matrix(fingerprints)
            - pivot_distance_matrix(np.roll(fingerprints, 1))
        )
        .max(axis=1)
        .min()
        > 2
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 3), (3, 100), (0, 1)])
def test_edges_preserve_connectivity_in_dense_cells_and_chains(
    spark, small_batches, distance, cell_size
):
    rng = random.Random(distance)
    cluster_center = rng.getrandbits(64)
    random_walk = rng.getrandbits(64)
    fingerprints = {0, 1 << 63, 2**64 - 1}
    noisy_bits = rng.sample(range(64), 18)
    for _ in range(250):
        fingerprints.add(
            cluster_center ^ sum(1 << bit for bit in rng.sample(noisy_bits, 5))
        )
        random_walk ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
        )
        fingerprints.add(random_walk)
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame([(bits,) for bits in signed_fingerprints], "bits bigint"),
        distance,
        cell_size,
    )
    assert find_connected_components(
        signed_fingerprints, collect_sorted_rows(edges_df)
    ) == reference_groups(signed_fingerprints, distance)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 3000)
    rows = [
        (5, text),
        (2, text + " end", "x"),
        (2, text + " end", "y"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    rows += [(None, "alone")] * 2
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "doc", "_place", "a.b"], F.lit("mine"))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "lang", "doc") == [
        (None, None, "mine"),
        (2, "x", "mine"),
        (7, None, "mine"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_dedup_keeps_one_row_per_group_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, generate_prose(1, 50), "b"),
        (1, generate_prose(1, 50), "a"),
        *[(2, generate_prose(1, 50), "c")] * 2,
        (None, generate_prose(2, 50), "d"),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "lang"
    ) == [(None, "d"), (1, "a")]
