"""A Bloom filter of built-in functions, for sets of keys that are too large to broadcast as they are.

A key sets a few bits of one 64-bit word, so a test is one lookup. Words are gathered in pages, and the pages are
broadcast. Their number is bounded: more keys than the filter was made for only let more wrong rows through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With four keys to a word and six bits to a key, about one in 200 of the other keys passes.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# A full filter takes 64 MB, and holds 33 million keys at that rate.
WORDS_PER_PAGE = 1_024
MAX_PAGES = 8_192


def _word_index_and_mask(key: str, pages: int) -> tuple[Column, Column]:
    """The number of a key's word, and the bits that the key sets there."""
    draws = F.xxhash64(key, F.lit(1))
    bits = [
        F.shiftrightunsigned(draws, 6 * place).bitwiseAND(63).cast("int")
        for place in range(BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits),
    )
    return F.pmod(F.xxhash64(key), F.lit(pages * WORDS_PER_PAGE)), mask


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Every row whose `key` is among about `key_count` others, and a few more. `rows` is not shuffled."""
    pages = min(key_count // (KEYS_PER_WORD * WORDS_PER_PAGE) + 1, MAX_PAGES)
    word, mask = _word_index_and_mask(key, pages)
    blanks = keys.sparkSession.range(pages * WORDS_PER_PAGE).select("id", F.lit(0))
    words = (
        keys.select(word.alias("word"), mask.alias("bits"))
        .union(blanks)
        .groupBy("word")
    )
    sieve = (
        words.agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / WORDS_PER_PAGE).alias("_page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "_words"
            )
        )
    )
    on_page = F.floor(word / WORDS_PER_PAGE) == F.col("_page")
    is_set = (
        F.col("_words")[(word % WORDS_PER_PAGE).cast("int")].bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(sieve), on_page & is_set, "left_semi")
