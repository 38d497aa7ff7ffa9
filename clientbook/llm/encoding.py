"""Byte-pair encoding (BPE) and decoding, with a precompiled lexicon of frequent words to speed up encoding.

`build_lexicon` counts the words in a corpus and compiles the frequent ones, with their token ids, into a transducer
file. Tasks memory-map that file and run BPE merges only on lookup misses. The token ids always match the
tokenizer's output regardless of the lexicon's contents, so a lexicon can be reused across corpora.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.llm.bpe import TOKEN_IDS, BytePairTokenizer
from clientbook.llm.texts import iter_text_chunks, interleave, map_texts, text_or_empty
from clientbook.llm.transducer import Transducer, compile_transducer
from clientbook.sources.folders import Location, materialize, scratch_folder

LEXICON_WORDS = 50_000

# Longer words always fall back to BPE merges, which bounds the lexicon's size in bytes as well as in words.
LONGEST_LEXICON_WORD = 64

# A task flushes its partial counts to the shuffle once it has this many distinct words.
_COUNTS_PER_FLUSH = 400_000


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and the name of its compiled lexicon file, distributed to executors through `SparkFiles`."""

    tokenizer: BytePairTokenizer
    file_name: str


def word_counts(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Count the occurrences (`n`) of each pre-token (`word`), with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch({"word": list(counts), "n": list(counts.values())})
            counts.clear()
            return batch

        for text in (
            text
            for batch in batches
            for chunk in iter_text_chunks(batch[0])
            for text in chunk
        ):
            counts.update(tokenizer.words(text))
            if len(counts) >= _COUNTS_PER_FLUSH:
                yield flush()
        if counts:
            yield flush()

    partial_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_df.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, size: int) -> list[str]:
    """Return up to `size` of the most frequent words seen more than once. Ties are included or excluded together."""
    candidates = materialize(
        counts.filter(
            (F.col("n") > 1) & (F.octet_length("word") <= LONGEST_LEXICON_WORD)
        )
    )
    # Find the frequency cutoff by sorting the few distinct counts instead of all the words.
    histogram = candidates.groupBy("n").count().orderBy(F.desc("n")).take(size)
    cumulative_counts = zip(
        (n for n, _ in histogram), accumulate(n_words for _, n_words in histogram)
    )
    min_count = min(
        (n for n, n_words in cumulative_counts if n_words <= size), default=None
    )
    return (
        candidates.filter(F.col("n") >= min_count).toArrow()["word"].to_pylist()
        if min_count
        else []
    )


def build_lexicon(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    size: int = LEXICON_WORDS,
) -> Lexicon:
    """Compile a lexicon of up to `size` frequent words. The lexicon is empty if no word occurs more than once.

    The file stays in shared storage until Spark exits, so replacement executors can still fetch it.
    """
    spark = docs.sparkSession
    words = frequent_words(word_counts(docs, tokenizer, text_col), size)
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    file = Location(
        spark, f"{scratch_folder(spark, 'lexicon', lasting=True)}/{file_name}"
    )
    ids = tokenizer.merge_all(pa.array(words, pa.string())).to_pylist()
    file.create_bytes(compile_transducer(dict(zip(words, map(tuple, ids)))))
    spark.sparkContext.addFile(file.path)
    return Lexicon(tokenizer, file_name)


class _Encoder:
    """Encodes batches of texts within a task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.transducer = lexicon, None

    def __call__(self, texts: list[str]) -> pa.ListArray:
        self.transducer = self.transducer or Transducer(
            SparkFiles.get(self.lexicon.file_name)
        )
        words_by_text = [self.lexicon.tokenizer.words(text) for text in texts]
        words = pa.array(
            list(chain.from_iterable(words_by_text)), pa.string()
        ).dictionary_encode()
        lexicon_ids = self.transducer.look_up(words.dictionary)
        is_missing = lexicon_ids.is_null().to_numpy(zero_copy_only=False)
        fallback_ids = self.lexicon.tokenizer.merge_all(
            words.dictionary.filter(is_missing)
        )
        ids_by_word = interleave(
            is_missing, fallback_ids, lexicon_ids.drop_null()
        ).take(words.indices)
        word_offsets = np.cumsum([0, *map(len, words_by_text)])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )


class _Decoder:
    """Decodes batches of token id lists within a task."""

    def __init__(self, tokenizer: BytePairTokenizer):
        # Word-level tokenizer files specify no decoder, so their tokens are output verbatim, separated by spaces.
        to_bytes = str.encode if tokenizer.word_end else tokenizer.token_bytes
        self.pieces = pa.array(
            [to_bytes(token) for token in tokenizer.tokens], pa.binary()
        )
        self.separator = b" " if tokenizer.word_end else b""

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.pieces))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.r_[
            0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends)
        ].astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.pieces.take(ids[in_vocab])),
            self.separator,
        )
        return pa.array(
            [content.decode(errors="replace") for content in joined.to_pylist()],
            pa.string(),
        )


def encode(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Tokenize each row's full text into a `token_ids` column, without adding BOS or EOS tokens. Does not shuffle.

    Null or empty text produces an empty list, and special token strings are encoded as those tokens. Duplicate rows
    are preserved and empty input produces empty output. Other columns pass through unchanged, including nulls; an
    existing `token_ids` column is replaced.
    """
    encoder = _Encoder(lexicon)
    return docs.withColumn(
        "token_ids",
        map_texts(text_col, lambda texts: [encoder(texts)], ids=TOKEN_IDS)["ids"],
    )


def decode(
    rows: DataFrame, tokenizer: BytePairTokenizer, ids_col: Column | str = "token_ids"
) -> DataFrame:
    """Add or replace the `decoded` column with the text of each row's token ids, preserving special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes
    become the Unicode replacement character.
    """
    decoder = _Decoder(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return rows.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids_col))


def encode_and_decode(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text in a single Python worker, to show the text as a model will see it."""
    encoder = _Encoder(lexicon)
    decoder = _Decoder(lexicon.tokenizer)

    def round_trip(texts: list[str]) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    result = map_texts(text_col, round_trip, token_ids=TOKEN_IDS, decoded=pa.string())
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
