"""Token counting that skips BPE encoding for most words.

Most pre-tokens in natural text exactly match a vocabulary entry. This does not guarantee a single token, because
the merge order may split the string differently, so each entry is encoded once up front to check.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from clientbook.llm.bpe import BytePairTokenizer
from clientbook.llm.texts import END_OF_WORD, map_texts

# Joins a text's words so that only one text's words are held as Python objects at a time. Encodes to `END_OF_WORD`.
_SEPARATOR = bytes([END_OF_WORD]).decode(errors="surrogateescape")


def find_single_token_strings(tokenizer: BytePairTokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token, verified by applying the merges."""
    # Entries that end mid-character decode to a different string, which is checked like any other.
    vocab_strings = {
        tokenizer.token_bytes(token).decode(errors="ignore")
        for token in tokenizer.tokens
    }
    words = pa.array(vocab_strings - {""}, pa.string())
    return frozenset(
        words.filter(
            tokenizer.merge_all(words).value_lengths().to_numpy() == 1
        ).to_pylist()
    )


def make_token_counter(
    tokenizer: BytePairTokenizer,
) -> Callable[[list[str]], list[np.ndarray]]:
    """Build the batch function that `token_count` passes to `map_texts`."""
    single_token_words = find_single_token_strings(tokenizer)

    def count_batch(texts: list[str]) -> list[np.ndarray]:
        single_token_counts = []
        sizes = [0]
        joined_words = []
        for words in map(tokenizer.words, texts):
            to_merge = list(filterfalse(single_token_words.__contains__, words))
            single_token_counts.append(len(words) - len(to_merge))
            sizes.append(len(to_merge))
            if to_merge:
                joined_words.append(
                    _SEPARATOR.join(to_merge).encode(errors="surrogateescape")
                )
        dict_encoded = (
            pc.split_pattern(pa.array(joined_words, pa.binary()), bytes([END_OF_WORD]))
            .flatten()
            .dictionary_encode()
        )
        lengths = (
            tokenizer.merge_all(dict_encoded.dictionary.view(pa.string()))
            .value_lengths()
            .take(dict_encoded.indices)
        )
        merged_counts = np.diff(np.r_[0, lengths.to_numpy().cumsum()][np.cumsum(sizes)])
        return [single_token_counts + merged_counts]

    return count_batch


def token_count(text: Column | str, tokenizer: BytePairTokenizer) -> Column:
    """Return the exact token count of each full text, without BOS or EOS tokens. Null and empty texts count as 0."""
    return map_texts(text, make_token_counter(tokenizer), n_tokens=pa.int64())[
        "n_tokens"
    ]


def count_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column without a shuffle.

    Null and empty texts have 0 tokens, long texts are not truncated, and a special token's string counts as one
    token. Rows are processed independently, so duplicates are preserved and empty input gives an empty result.
    Other columns pass through unchanged, including nulls. An existing `n_tokens` column is replaced.
    """
    return docs.withColumn("n_tokens", token_count(text_col, tokenizer))
