"""Tests for token counting, the transducer and byte-pair encoding, with the `tokenizers` library as the reference."""

from __future__ import annotations

import hashlib
import json
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientbook.llm import bpe, encoding, queries, texts
from clientbook.llm.bpe import BYTE_ALPHABET, load_tokenizer, tokenizer_path
from clientbook.llm.encoding import (
    build_lexicon,
    decode,
    encode,
    frequent_words,
    word_counts,
)
from clientbook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from clientbook.llm.token_counts import count_tokens, find_single_token_strings
from clientbook.llm.transducer import Transducer, compile_transducer
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER]
)


@cache
def ours(name: str) -> bpe.BytePairTokenizer:
    return load_tokenizer(tokenizer_path(name))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def actual_token_ids(name: str, text: str) -> list[int]:
    """Return the token IDs from batched BPE merging, asserting that they match per-word merging."""
    words = ours(name).words(text)
    batched_ids = ours(name).merge_all(pa.array(words, pa.string()))
    assert batched_ids.to_pylist() == [list(ours(name).merge(word)) for word in words]
    return batched_ids.flatten().to_pylist()


def write_modified_tokenizer(
    output_dir: Path, model_overrides: dict, **overrides: object
) -> str:
    spec = json.loads(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    (output_dir / "changed.json").write_text(
        json.dumps(spec | overrides | {"model": spec["model"] | model_overrides})
    )
    return str(output_dir / "changed.json")


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'RE", "<|endoftext|>", "e\u0301", "7"]
        )
    )
)
def test_token_ids_match_reference_for_arbitrary_text(name, fragments):
    assert actual_token_ids(name, "".join(fragments)) == reference_token_ids(
        name, "".join(fragments)
    )


@parametrize_tokenizers
def test_character_classes_match_reference_across_unicode_planes(name):
    code_point_ranges = [
        range(0x300),
        range(0x300, 0xD800, 3),
        range(0xE000, 0x20000, 7),
        range(0x20000, sys.maxunicode, 499),
    ]
    for code_points in code_point_ranges:
        text = "".join(
            f"a{chr(code_point)}'s {chr(code_point)}" for code_point in code_points
        )
        assert actual_token_ids(name, text) == reference_token_ids(name, text)


@parametrize_tokenizers
def test_batched_merge_matches_reference_for_all_word_lengths(name):
    lengths = range(1, bpe.MAX_BATCHED_WORD_LENGTH + 3)
    text = " ".join(
        (stem * length)[:length]
        for length in lengths
        for stem in ("a", "the", "çãé", "=-")
    )
    assert actual_token_ids(name, text) == reference_token_ids(name, text)


@pytest.mark.parametrize("count", [0, 1, 4095])
def test_pair_hash_table_finds_only_inserted_pairs(count):
    left, right = np.divmod(
        np.random.default_rng(0).choice(200_000**2, 20_000, replace=False), 200_000
    )
    indices = bpe.PairHashTable(left[:count], right[:count]).find(left, right)
    assert indices.tolist() == [min(index, count) for index in range(len(left))]


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token(spark, tmp_path):
    tokens = [*BYTE_ALPHABET, "bc", "ab", "abc"]
    model = {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": ["b c", "a b", "ab c"],
    }
    tokenizer = load_tokenizer(
        write_modified_tokenizer(tmp_path, model, added_tokens=[])
    )
    assert {"ab", "bc", "abc"} & find_single_token_strings(tokenizer) == {"ab", "bc"}
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, "ab"), (2, "abc")]), tokenizer), "n_tokens"
    ) == [(1,), (2,)]


def test_load_tokenizer_rejects_unsupported_settings(tmp_path):
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(write_modified_tokenizer(tmp_path, {"dropout": 0.1}))
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(
            write_modified_tokenizer(tmp_path, {}, normalizer={"type": "NFKC"})
        )


@parametrize_tokenizers
def test_count_tokens_handles_edge_case_and_duplicate_rows_across_chunks(
    spark, name, monkeypatch
):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 100)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])]
    counts_df = count_tokens(
        documents(spark, rows).withColumn("n_tokens", F.lit("stale")), ours(name)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sorted(
        (doc_id, len(reference_token_ids(name, text))) for doc_id, text in rows
    )


def test_token_counts_query_matches_reference(spark, small_dir):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row in read_stored_rows(small_dir, "documents")
        for count in [len(reference_token_ids(COUNTING_TOKENIZER, row["text"]))]
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == sorted(
        expected
    )


def build_transducer(
    output_dir: Path, entries: dict[str, tuple[int, ...]]
) -> Transducer:
    (output_dir / "words.bin").write_bytes(compile_transducer(entries))
    return Transducer(str(output_dir / "words.bin"))


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.text("abé\x00", min_size=1, max_size=5),
        st.lists(st.integers(0, 2), min_size=1).map(tuple),
    ),
    st.lists(st.text("abé\x00", max_size=6)),
)
def test_transducer_finds_only_compiled_words(tmp_path_factory, entries, extra_words):
    lookup_words = [*extra_words, *entries]
    actual = build_transducer(tmp_path_factory.mktemp("words"), entries).look_up(
        pa.array(lookup_words, pa.string())
    )
    assert actual.to_pylist() == [
        list(entries[word]) if word in entries else None for word in lookup_words
    ]


def test_transducer_shares_common_suffixes(tmp_path):
    suffixes = {"ing": 8, "ed": 9}
    entries = {
        stem + suffix: (ord(stem), suffix_id)
        for stem in "xyz"
        for suffix, suffix_id in suffixes.items()
    }
    assert (
        build_transducer(tmp_path, entries).arcs
        == len("xyz") + len("ing") + len("ed") + 1
    )


def test_lexicon_selects_most_frequent_words_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_COUNTS_PER_FLUSH", 2)
    docs = documents(spark, enumerate(["A b c d", "a b c e", "a"])).repartition(3)
    counts = word_counts(docs, ours(ENCODING_TOKENIZER))
    assert [sorted(frequent_words(counts, size)) for size in (2, 9)] == [
        ["a"],
        ["a", "b", "c"],
    ]


@parametrize_tokenizers
@pytest.mark.parametrize("size", [0, 50])
def test_encode_and_decode_match_reference_on_edge_case_rows(spark, name, size):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 2000)]),
        (5, EDGE_CASE_TEXTS[5]),
    ]
    docs = documents(spark, rows).withColumns(
        {"token_ids": F.lit("stale"), "decoded": F.lit(0)}
    )
    result = decode(
        encode(docs, build_lexicon(docs, ours(name), size=size)), ours(name)
    )
    expected = [
        (doc_id, ids, library(name).decode(ids, skip_special_tokens=False))
        for doc_id, text in rows
        for ids in [reference_token_ids(name, text)]
    ]
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded") == sorted(
        expected
    )
    if name == COUNTING_TOKENIZER:
        assert [decoded for _, _, decoded in expected] == [
            text or "" for _, text in rows
        ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    (hello_id,), partial_emoji_ids = (
        reference_token_ids(COUNTING_TOKENIZER, "hello"),
        reference_token_ids(COUNTING_TOKENIZER, "👩")[:1],
    )
    rows = list(
        enumerate([None, [], [-1, hello_id, None, 10**6, hello_id], partial_emoji_ids])
    )
    decoded_df = decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>"),
        ours(COUNTING_TOKENIZER),
    )
    assert collect_sorted_rows(decoded_df, "id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "hellohello"),
        (3, "\ufffd"),
    ]


def test_bpe_encoding_query_matches_reference(spark, small_dir):
    def compute_count_and_digests(text: str) -> tuple:
        ids = reference_token_ids(ENCODING_TOKENIZER, text)
        hash_inputs = " ".join(map(str, ids)), library(ENCODING_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_stored_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(queries.bpe_encoding(spark, small_dir)) == sorted(
        expected
    )
