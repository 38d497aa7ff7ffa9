"""Deduplicate lines that repeat across documents, such as menus, notices and licences.

Only line hashes are sorted. They are range-partitioned by hash, document and position to avoid skew, so even a line
that appears in a third of the corpus is spread over many tasks. Each task streams through its partition, keeping the
line in the first document for each hash and dropping it from the rest. The result is one run-length encoded bitmap
per document, which `apply_keep_bitmaps` applies to the texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.llm.texts import WHITE_SPACE, row_key, text_or_empty, unpack_rows
from clientbook.sources.folders import materialize

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ("hash_high", "hash_low")
_DROP_CANDIDATE_SCHEMA = "hash_high bigint, hash_low bigint, id bigint, text_hash bigint, position int, settled boolean"


def _split_lines(text: Column | str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _line_hashes(
    docs: DataFrame, id_col: str, text_col: str, min_length: int
) -> DataFrame:
    """Compute a 128-bit hash for each line whose key has at least `min_length` characters.

    A 64-bit hash would produce collisions across billions of lines.
    """
    lines_df = docs.select(
        row_key(id_col, text_col).alias("doc"), _split_lines(text_col).alias("lines")
    )
    trimmed_df = lines_df.select(
        "doc", F.posexplode("lines").alias("position", "line")
    ).withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    keyed_df = trimmed_df.filter(F.length("line") >= min_length).withColumn(
        "key", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return keyed_df.select(
        *hash_cols,
        F.col("doc.id").cast("bigint").alias("id"),
        "doc.text_hash",
        "position",
    )


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    return np.r_[
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    ]


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's confirmed drops (`settled`) and the candidates that depend on adjacent partitions.

    Only the first and last hash can cross a partition boundary, and only their first `min_documents` documents are
    unresolved: any later document has enough predecessors to confirm the drop.
    """
    pending_batches = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_batches, batch])
        is_new_hash = _changes(*(rows[name].to_numpy() for name in _HASH_COLUMNS))
        ids = rows["id"]
        is_new_doc = is_new_hash | _changes(
            ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        )
        hash_group = np.cumsum(is_new_hash) - 1
        doc_group = np.cumsum(is_new_doc)
        doc_rank = doc_group - doc_group[is_new_hash][hash_group]
        is_frequent = np.bincount(hash_group[is_new_doc])[hash_group] >= min_documents
        is_unresolved = ((hash_group == 0) | (hash_group == hash_group[-1])) & (
            doc_rank < min_documents
        )
        yield _with_settled_flag(
            rows.filter(is_frequent & (doc_rank > 0) & ~is_unresolved), settled=True
        )
        pending_batches = [rows.filter(is_unresolved)]
    for rows in pending_batches:
        yield _with_settled_flag(rows, settled=False)


def _with_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return rows.append_column("settled", pa.array(np.full(len(rows), settled)))


def _find_lines_to_drop(hashes_df: DataFrame, min_documents: int) -> DataFrame:
    sort_cols = [*_HASH_COLUMNS, F.desc_nulls_last("id"), "position"]
    # Materialize first, as sampling the range bounds takes an extra pass. `copy` is a salt that lets identical rows
    # go to different partitions.
    salted_df = materialize(hashes_df.withColumn("copy", F.spark_partition_id()))
    sorted_df = (
        salted_df.repartitionByRange(*sort_cols, "copy")
        .sortWithinPartitions(*sort_cols)
        .drop("copy")
    )
    candidates_df = materialize(
        sorted_df.mapInArrow(
            lambda batches: _scan_sorted_partition(batches, min_documents),
            _DROP_CANDIDATE_SCHEMA,
        )
    )

    # Each partition leaves a few documents unresolved for its two boundary hashes. Together these include the
    # globally first documents for those hashes.
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    ranked_df = candidates_df.filter(~F.col("settled")).distinct()
    ranked_df = ranked_df.withColumn(
        "rank", F.dense_rank().over(hash_window.orderBy(F.desc_nulls_last("id")))
    )
    boundary_drops_df = ranked_df.withColumn(
        "documents", F.max("rank").over(hash_window)
    ).filter((F.col("rank") > 1) & (F.col("documents") >= min_documents))
    return candidates_df.filter("settled").unionByName(
        boundary_drops_df.drop("rank", "documents")
    )


def build_keep_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return `doc` (integer id and text hash) and `keep_runs` for each document with lines to drop.

    Run lengths alternate between kept and dropped lines, starting with kept; lines after the last run are kept. For
    example, [0, 2, 5, 1] drops the first two lines and the eighth. See `drop_repeated_lines` for the rule.
    """
    if min_documents < 2:
        raise ValueError("a line can only recur in 2 or more documents")
    drops_df = _find_lines_to_drop(
        _line_hashes(docs, id_col, text_col, min_length), min_documents
    )
    positions_df = drops_df.groupBy(F.struct("id", "text_hash").alias("doc")).agg(
        F.collect_set("position").alias("starts"),
        F.collect_set(F.col("position") + 1).alias("ends"),
    )
    run_ends = F.sort_array(
        F.concat(F.array_except("starts", "ends"), F.array_except("ends", "starts"))
    )
    run_starts = F.slice(F.array_prepend("flips", 0), 1, F.size("flips"))
    run_lengths = F.zip_with("flips", run_starts, lambda end, start: end - start)
    return positions_df.select("doc", run_ends.alias("flips")).select(
        "doc", run_lengths.alias("keep_runs")
    )


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Filter each text's lines by its bitmap. If `counts` is True, add `n_lines` and `n_dropped`."""
    keyed_df = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_col).alias("doc")
    )
    keep_mask = F.flatten(
        F.transform("keep_runs", lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    joined_df = keyed_df.join(bitmaps, "doc", "left").select(
        "row", keep_mask.alias("keep")
    )
    text = F.col("row")[text_col]
    kept_lines = F.zip_with(
        _split_lines(text),
        "keep",
        lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line),
    )
    column_updates = {
        text_col: F.when(F.col("keep").isNull(), text).otherwise(
            F.array_join(kept_lines, "\n")
        )
    }
    if counts:
        column_updates["n_lines"] = F.array_size(_split_lines(text)).cast("bigint")
        column_updates["n_dropped"] = F.coalesce(
            F.array_size(F.array_remove("keep", True)), F.lit(0)
        ).cast("bigint")
    return unpack_rows(joined_df, docs.columns, column_updates)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents. If `counts` is True, add `n_lines` (the original count) and `n_dropped`.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lower-cased. If a key has at least
    `min_length` characters and appears in at least `min_documents` documents, it is kept only in the document with
    the largest id, which retains all its occurrences.

    Null or empty text counts as one empty line and is left unchanged; a text with every line dropped becomes empty.
    Rows with the same id count as one document, as do all rows with a null id, which rank below every other id. Every
    row is still returned, with its own lines filtered. Empty input gives empty output. Other columns pass through,
    except that the count columns overwrite existing columns of the same name.
    """
    bitmaps = materialize(
        build_keep_bitmaps(docs, id_col, text_col, min_length, min_documents)
    )
    return apply_keep_bitmaps(docs, bitmaps, id_col, text_col, counts)
