"""Rank documents for search items (queries) with BM25, using tiled dense matrix multiplication.

A score is the sum, over an item's terms, of the term's IDF weight times its impact in the document. Scoring many items
against many documents is therefore one matrix product: (items x terms) @ (terms x documents). Each item tile has
columns only for its own terms, which keeps the matrices compact.

Documents are never shuffled, so a term that appears in all of them causes no skew. The first pass materializes each
document's frequencies for the items' terms. The second multiplies, and each task emits only its top k documents per
item. All values are integers, and terms per tile are capped so that sums stay below 2^53, where doubles are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.llm.texts import chunk_ranges, extract_terms, text_or_empty
from clientbook.operators.skew import LANES, top_per_key
from clientbook.sources.folders import materialize, materialize_with_metrics

# Bytes of item text per search pass. This also bounds the size of the vocabulary sent to tasks.
ITEM_BYTES_PER_PASS = 8 * 1024 * 1024

ITEMS_PER_TILE = 256
DOCS_PER_TILE = 512
TERMS_PER_TILE = 4_096

_EXACT_IN_DOUBLES = 2**53

# Fixed-point scales: weights are stored in thousandths, and impacts, which stay below 1, in millionths.
_WEIGHT_UNITS, _IMPACT_UNITS = 1_000, 1_000_000


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, doc_count: int) -> np.ndarray:
        """Compute fixed-point IDF weights from document frequencies."""
        ratios = (
            (2 * doc_count + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(_WEIGHT_UNITS * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_percents(
        self, lengths: np.ndarray, doc_count: int, total_length: int
    ) -> np.ndarray:
        """Compute length normalisation factors in percent, where an average-length document gets 100.

        The multiplication uses Python integers to avoid overflow.
        """
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * doc_count) // total_length
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, length_percents: np.ndarray) -> np.ndarray:
        return (
            _IMPACT_UNITS
            * 1000
            * counts
            // (1000 * counts + self.k1_tenths * length_percents)
        )


def _build_postings(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each document's token count (`length`), vocabulary term ids (`terms`) and term frequencies (`counts`)."""
    terms, doc_indices = extract_terms(batch["text"])
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    doc_term_keys, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(doc_term_keys, np.arange(len(batch) + 1) << 32).astype(
        np.int32
    )
    columns = {
        "id": batch["id"],
        "length": np.bincount(doc_indices, minlength=len(batch)),
        "terms": pa.ListArray.from_arrays(offsets, doc_term_keys.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }
    return pa.record_batch(columns)


@dataclass(frozen=True)
class _ImpactTile:
    """A tile of document `ids` with their term impacts in sparse COO format (`docs`, `terms`, `values`)."""

    ids: np.ndarray
    docs: np.ndarray
    terms: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _ItemTile:
    """A tile of items with their terms in sparse COO format. `rows` indexes `items` and `columns` indexes `terms`."""

    items: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def scores(self, impacts: _ImpactTile, weights: np.ndarray) -> np.ndarray:
        """Compute the exact scores of these items (rows) against a tile of documents (columns)."""
        step = min(
            TERMS_PER_TILE,
            _EXACT_IN_DOUBLES // (max(1, int(weights.max())) * _IMPACT_UNITS),
        )
        term_to_col = np.full(len(weights), -1)
        term_to_col[self.terms] = np.arange(len(self.terms))
        doc_cols = term_to_col[impacts.terms]
        scores = np.zeros((len(self.items), len(impacts.ids)), np.int64)
        for start in range(0, len(self.terms), step):
            end = min(start + step, len(self.terms))
            item_matrix = np.zeros((len(self.items), end - start))
            doc_matrix = np.zeros((len(impacts.ids), end - start))
            item_mask = (start <= self.columns) & (self.columns < end)
            doc_mask = (start <= doc_cols) & (doc_cols < end)
            item_matrix[self.rows[item_mask], self.columns[item_mask] - start] = (
                weights[self.terms[self.columns[item_mask]]]
            )
            doc_matrix[impacts.docs[doc_mask], doc_cols[doc_mask] - start] = (
                impacts.values[doc_mask]
            )
            scores += (item_matrix @ doc_matrix.T).astype(np.int64)
        return scores


def _build_item_tiles(items: pa.Table) -> tuple[pa.Array, list[_ItemTile]]:
    """Return the items' vocabulary and a list of item tiles that reference it by term id."""
    terms, item_indices = extract_terms(items["text"].combine_chunks())
    encoded_terms = terms.dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    item_keys = items["item"].to_numpy()
    tiles = []
    for start in range(0, len(items), ITEMS_PER_TILE):
        tile_slice = slice(
            *np.searchsorted(item_indices, [start, start + ITEMS_PER_TILE])
        )
        tile_terms, columns = np.unique(term_ids[tile_slice], return_inverse=True)
        rows = (item_indices[tile_slice] - start).astype(np.int32)
        tiles.append(
            _ItemTile(
                item_keys[start : start + ITEMS_PER_TILE],
                tile_terms,
                rows,
                columns.astype(np.int32),
            )
        )
    return encoded_terms.dictionary, tiles


class _TopKAccumulator:
    """The running top `k` documents for each item in a tile, by descending score. Empty slots have score 0."""

    def __init__(self, num_items: int, k: int):
        self.scores = np.zeros((num_items, k), np.int64)
        self.ids = np.zeros((num_items, k), np.int64)

    def challenge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        # Keep all candidates tied with the k-th score so that ties are broken only by document id.
        merged = np.hstack([self.scores, scores])
        rows, columns = np.nonzero(
            merged >= np.maximum(1, np.partition(merged, -k, axis=1)[:, -k, None])
        )
        candidate_scores = merged[rows, columns]
        doc_ids = np.where(
            columns < k,
            self.ids[rows, np.minimum(columns, k - 1)],
            ids[np.maximum(columns - k, 0)],
        )
        order = np.lexsort((doc_ids, -candidate_scores, rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        slots = (rows[ranks < k], ranks[ranks < k])
        top_k_indices = order[ranks < k]
        self.scores[slots], self.ids[slots] = (
            candidate_scores[top_k_indices],
            doc_ids[top_k_indices],
        )


def _search(items: pa.Table, docs: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    """Return each partition's top `k` documents per item for one batch of items."""
    vocabulary, tiles = _build_item_tiles(items)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_postings(batch[chunk], vocabulary)
                for chunk in chunk_ranges(batch["text"])
            )

    postings_df, corpus_stats = materialize_with_metrics(
        docs.mapInArrow(
            index_partition, "id long, length long, terms array<int>, counts array<int>"
        ),
        docs=F.count_if(F.col("length") > 0),
        length=F.sum("length"),
    )
    # This collects at most one row per vocabulary term to the driver.
    doc_freq_table = (
        postings_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    weights = bm25.weights(doc_freqs, corpus_stats.docs)

    def build_impact_tile(tile: pa.RecordBatch) -> _ImpactTile:
        rows = tile["terms"].value_parent_indices().to_numpy()
        length_percents = bm25.length_percents(
            tile["length"].to_numpy(), corpus_stats.docs, corpus_stats.length
        )
        values = bm25.impacts(
            tile["counts"].flatten().to_numpy().astype(np.int64), length_percents[rows]
        )
        return _ImpactTile(
            tile["id"].to_numpy(), rows, tile["terms"].flatten().to_numpy(), values
        )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [(tile, _TopKAccumulator(len(tile.items), k)) for tile in tiles]
        for batch in batches:
            for start in range(0, len(batch), DOCS_PER_TILE):
                impacts = build_impact_tile(batch.slice(start, DOCS_PER_TILE))
                for tile, top_k in accumulators:
                    top_k.challenge(tile.scores(impacts, weights), impacts.ids)
        for tile, top_k in accumulators:
            filled = np.nonzero(top_k.scores)
            hits = {
                "item": tile.items[filled[0]],
                "match": top_k.ids[filled],
                "score": top_k.scores[filled],
            }
            yield pa.record_batch(hits)

    matching_df = postings_df.filter(
        F.col("id").isNotNull() & (F.array_size("terms") > 0)
    )
    return matching_df.mapInArrow(rank_partition, "item long, match long, score long")


def _iter_item_batches(items: DataFrame, text_bytes: int) -> Iterator[pa.Table]:
    """Collect the materialized items one batch at a time, as Arrow tables of about `ITEM_BYTES_PER_PASS` bytes."""
    num_batches = text_bytes // ITEM_BYTES_PER_PASS + 1
    for batch_idx in range(num_batches):
        yield items.filter(
            F.pmod(F.xxhash64("item"), F.lit(num_batches)) == batch_idx
        ).select("item", "text").toArrow()


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    item_col: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top `k` documents per item as item id, `rank` (1-based), integer document id and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Texts are never truncated,
    and an item's terms are deduplicated. Only positive scores are returned, and ties go to the smaller document id.

    Null or empty text has no terms: such items produce no rows, and such documents are excluded from the corpus
    statistics. Documents with a null id count towards the statistics but are never returned. Duplicate documents are
    counted and ranked separately. Items are deduplicated, and an item id (including null) with several texts gets one
    ranking per text. If either input is empty, so is the result. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = items.select(
        F.col(item_col).alias("id"), text_or_empty(text_col).alias("text")
    ).distinct()
    # Materialize the surrogate keys so that they are stable across passes and retries.
    queries_df, metrics = materialize_with_metrics(
        queries_df.filter(F.col("text") != "").withColumn(
            "item", F.monotonically_increasing_id()
        ),
        text_bytes=F.sum(F.octet_length("text")),
    )
    corpus_df = docs.select(
        F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    sort_cols = [F.desc("score"), "match"]

    def rank_batch(item_batch: pa.Table) -> DataFrame:
        # Candidates per item grow with the number of tasks, so take the top k per salt bucket first.
        candidates_df = _search(item_batch, corpus_df, k, bm25).withColumn(
            "lane", F.pmod(F.xxhash64("match"), F.lit(LANES))
        )
        return materialize(
            top_per_key(
                top_per_key(candidates_df, ["item", "lane"], sort_cols, k),
                ["item"],
                sort_cols,
                k,
            )
        )

    ranked_df = reduce(
        DataFrame.union,
        map(rank_batch, _iter_item_batches(queries_df, metrics.text_bytes or 0)),
    )
    return ranked_df.join(queries_df.select("item", "id"), "item").select(
        F.col("id").alias(item_col),
        F.col("position").alias("rank"),
        F.col("match").alias(id_col),
        "score",
    )
