"""Group related clients using connected components over shared owner phone numbers and email addresses."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import digits_only
from clientbook.layout import CLIENT_ID
from clientbook.operators.products import VOLUME
from clientbook.operators.rules import apply_rules
from clientbook.operators.skew import salted_join
from clientbook.sources.folders import materialize

MIN_PHONE_DIGITS = 10

# Maximum number of edges that a task merges in memory at a time.
EDGES_PER_MERGE = 500_000


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a representative (`leader`): the lowest-ranked node reachable within any one chunk of edges.

    Ranks are hashes that vary with `seed`, so the ordering of node ids can't slow down graph contraction.
    """

    def union_find_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: tuple[int, str]) -> tuple[int, str]:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for chunk in batched(rows, EDGES_PER_MERGE):
            parent.clear()
            for rank_a, a, rank_b, b in chunk:
                low_root, high_root = sorted(
                    (find_root((rank_a, a)), find_root((rank_b, b)))
                )
                parent[high_root] = low_root
            ranks, roots = zip(*map(find_root, parent))
            yield pa.record_batch(
                {"node": [node for _, node in parent], "rank": ranks, "leader": roots}
            )

    ranked_edges = edges.select(
        F.xxhash64("a", F.lit(seed)), "a", F.xxhash64("b", F.lit(seed)), "b"
    )
    candidates = ranked_edges.mapInArrow(
        union_find_per_chunk, "node string, rank bigint, leader string"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _propagate_representatives(
    mapping: DataFrame, next_mapping: DataFrame
) -> DataFrame:
    """Replace each representative with its own representative from the next iteration, if it has one."""
    lookup = next_mapping.selectExpr("node AS leader", "leader AS next_leader")
    joined = salted_join(mapping, lookup, ["leader"], spread_by="node", how="left")
    return joined.select("node", F.coalesce("next_leader", "leader").alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's representative (`leader`), given edges as string columns `a` and `b`.

    Each iteration contracts nodes into their representatives, and the edges between those form the next,
    smaller graph. Components shrink by a constant factor on average, so even a long chain converges in a
    logarithmic number of iterations. Each iteration is materialized to truncate the lineage.
    """
    mappings = []
    edges = materialize(edges.filter(F.col("a") != F.col("b")))
    while (edge_count := edges.count()) or not mappings:
        # Full chunks contract the graph more than many half-empty ones, and a single chunk resolves all edges.
        num_chunks = edge_count // EDGES_PER_MERGE + 1
        mappings.append(
            materialize(
                _assign_representatives(edges.coalesce(num_chunks), seed=len(mappings))
            )
        )
        if num_chunks == 1:
            break
        endpoints = edges.select(
            F.struct("a", "b").alias("edge"), F.explode(F.array("a", "b")).alias("node")
        )
        grouped_by_edge = salted_join(
            endpoints, mappings[-1], ["node"], spread_by="edge"
        ).groupBy("edge")
        contracted_edges = grouped_by_edge.agg(
            F.min("leader").alias("a"), F.max("leader").alias("b")
        )
        edges = materialize(
            contracted_edges.filter(F.col("a") != F.col("b"))
            .select("a", "b")
            .distinct()
        )
    components = mappings.pop()
    while mappings:
        components = materialize(_propagate_representatives(mappings.pop(), components))
    return components


def group_linked_clients(clients: DataFrame) -> DataFrame:
    """Return each client's group id (the smallest client id in the group), group size and group payment volume.

    Expects cleaned client rows. A client with no links forms a group of one.
    """
    phone = digits_only(F.col("telefone_master"))
    email = F.lower("email")
    contacts = F.array(
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
        F.when(email.contains("@"), email),
    )
    nodes = materialize(
        apply_rules(clients, VOLUME).select(
            F.col(CLIENT_ID).alias("node"),
            "total_tpv",
            F.array_compact(contacts).alias("contacts"),
        )
    )

    # Link all clients that share a contact to one anchor client, avoiding a quadratic number of edges.
    node_contacts = nodes.select("node", F.explode("contacts").alias("contact"))
    anchors = node_contacts.groupBy("contact").agg(
        F.min("node").alias("anchor"), F.count("*").alias("holders")
    )
    edges = salted_join(
        node_contacts,
        anchors.filter(F.col("holders") > 1),
        ["contact"],
        spread_by="node",
    )
    components = connected_components(edges.selectExpr("node AS a", "anchor AS b"))

    labelled_nodes = nodes.join(components, "node", "left").select(
        "node", "total_tpv", F.coalesce("leader", "node").alias("leader")
    )
    group_stats = labelled_nodes.groupBy("leader").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("total_tpv").alias("group_tpv"),
    )
    joined = salted_join(labelled_nodes, group_stats, ["leader"], spread_by="node")
    return joined.select(
        F.col("node").alias(CLIENT_ID), "group_id", "group_size", "group_tpv"
    )
