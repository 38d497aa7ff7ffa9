"""Shared helpers for text operators: word splitting, row keys and batched Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Word delimiters. `\s` in Spark regexes and Python's `bytes.split` match exactly these characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Python objects use many times the memory of the raw text, so each task processes this much text at a time.
CHUNK_BYTES = 2 * 1024 * 1024

# This byte never occurs in UTF-8, so it is safe to use as a word terminator.
END_OF_WORD = 0xFF

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(r"\S+"), 0)


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of normalized terms and the index of each term's source text."""
    normalized = pa.array(
        [text.translate(_FOLDED) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_term),
        tokens.value_parent_indices().to_numpy()[is_term],
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key to distinguish documents with null or duplicate ids. Null fields compare equal in joins."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def unpack_rows(
    packed: DataFrame, columns: Sequence[str], changes: Mapping[str, Column]
) -> DataFrame:
    """Select `columns` from the `row` struct, replacing or appending the columns in `changes`.

    Operators wrap input rows in this struct to avoid name collisions with their intermediate columns.
    """
    unpacked = {name.lower(): F.col("row")[name].alias(name) for name in columns}
    return packed.select(
        *(
            unpacked
            | {name.lower(): value.alias(name) for name, value in changes.items()}
        ).values()
    )


def uniform_draw(*values: Column | str, seed: int) -> Column:
    """Hash the values and seed to a uniform number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def to_terminated_bytes(words: pa.Array) -> np.ndarray:
    """Concatenate words into one byte array, terminating each with `END_OF_WORD`."""
    terminated = pc.binary_join_element_wise(
        words.cast(pa.binary()), b"", bytes([END_OF_WORD])
    )
    return np.frombuffer(
        terminated.buffers()[2] or b"", np.uint8, count=terminated.total_values_length
    )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays in order, taking from `true_values` where `mask` is true and from `false_values` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of about `CHUNK_BYTES`. Individual texts are never split."""
    if len(texts):
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
        )
        starts = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()]
        yield from map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield a list of texts for each slice from `chunk_ranges`."""
    return (texts[chunk].to_pylist() for chunk in chunk_ranges(texts))


def map_texts(
    text: Column | str, batch_fn: Callable[[list[str]], Sequence], **fields: pa.DataType
) -> Column:
    """Map each text to a struct of `fields`. `batch_fn` takes non-null texts and returns one column per field."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        batch_fn(chunk), fields.values(), strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, names=list(fields))

    return F.arrow_udf(map_batches, from_arrow_type(pa.struct(fields)))(
        text_or_empty(text)
    )
