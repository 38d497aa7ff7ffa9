"""A byte-pair encoding (BPE) tokenizer loaded from a `tokenizers` JSON file: splits text into words and encodes them.

Two configurations are supported. Byte-level preserves every character of the text. Word-level
normalizes and lowercases the text, drops whitespace and adds an end-of-word suffix to each word.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from clientbook.llm.texts import END_OF_WORD, to_terminated_bytes, interleave

# The pre-tokenization pattern used by byte-level tokenizers.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# The normalizer and pre-tokenization pattern that word-level tokenizer files declare.
WORD_LEVEL_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Words of up to this many bytes are batched, with one merge per word per step. Longer ones would take too many steps.
MAX_BATCHED_WORD_LENGTH = 64

TOKEN_IDS = pa.list_(pa.int32())

# Fibonacci hashing multiplier (2^64 divided by the golden ratio), which distributes adjacent keys evenly.
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible bytes map to themselves, the rest to U+0100 onward."""
    spare_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(spare_codes))
        for byte in range(256)
    ]


BYTE_ALPHABET = _build_byte_alphabet()
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


class PairHashTable:
    """A hash table of token id pairs, with linear probing. Unlike Arrow's lookups, it is built only once."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = self._keys_of(left, right)
        indices = np.arange(len(left))
        self._absent = len(keys)
        self._keys = np.append(keys, -1)
        self._bits = len(keys).bit_length() + 2
        order = np.argsort(self._slots_of(keys), kind="stable")
        # Insert pairs in slot order, each in its own slot or the next free one. Extra trailing slots avoid wraparound.
        self._numbers = np.full((1 << self._bits) + len(keys), self._absent, np.int32)
        self._numbers[
            np.maximum.accumulate(self._slots_of(keys[order]) - indices) + indices
        ] = order

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index among the stored pairs, or the number of stored pairs if it is not found."""
        keys = self._keys_of(left, right)
        slots = self._slots_of(keys)
        indices = self._numbers[slots]
        collisions = np.flatnonzero(
            (indices != self._absent) & (self._keys[indices] != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            indices[collisions] = probed = self._numbers[slots[collisions]]
            collisions = collisions[
                (probed != self._absent) & (self._keys[probed] != keys[collisions])
            ]
        return indices

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


@dataclass(frozen=True, eq=False)
class BytePairTokenizer:
    """A BPE tokenizer built by `load_tokenizer`. It is only as large as its vocabulary, so it can ship with tasks.

    `merges` has one row per merge rule, ordered by rank: the left, right and merged token ids.
    """

    tokens: list[str]
    special_ids: dict[str, int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    merges: np.ndarray
    word_end: str
    normalizer: normalizers.Normalizer | None
    special_pattern: re.Pattern
    basic_word_pattern: re.Pattern
    word_pattern: re.Pattern

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into words. Each special token becomes a separate word."""
        first, *rest = self.special_pattern.split(text)
        pre_tokens = self._plain_words(first)
        for special_token, following_text in zip(rest[::2], rest[1::2]):
            pre_tokens += [special_token, *self._plain_words(following_text)]
        return pre_tokens

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            # Below the combining marks (U+0300), NFC is a no-op and all Unicode versions agree on case.
            return self.basic_word_pattern.findall(
                text.lower() if self.word_end else text
            )
        if self.word_end:
            text = self.normalizer.normalize_str(text)
        # Character classes that extend beyond the BMP are matched range by range, which is several times slower.
        return (
            self.word_pattern
            if _NON_BMP_PATTERN.search(text)
            else self.basic_word_pattern
        ).findall(text)

    def merge(self, word: str) -> tuple[int, ...]:
        """Encode one word's bytes as token ids in O(n log n), merging the lowest-ranked, then leftmost, pair first."""
        if word in self.special_ids:
            return (self.special_ids[word],)
        word_bytes = word.encode()
        get_rank = self._rank_by_pair.get
        sentinel = -1
        ids = [
            sentinel,
            *map(self.byte_ids.__getitem__, word_bytes[:-1]),
            self.last_byte_ids[word_bytes[-1]],
            sentinel,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            merged_id = int(self.merges[rank, 2])
            left = prev_pos[pos]
            right = next_pos[second_pos]
            ids[pos], ids[second_pos], next_pos[pos], prev_pos[right] = (
                merged_id,
                sentinel,
                right,
                pos,
            )
            if (rank := get_rank((ids[left], merged_id))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged_id, ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return tuple([token_id for token_id in ids if token_id != sentinel])

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words. Equivalent to calling `merge` on each word, but several times faster."""
        is_special = pc.is_in(words, pa.array(self.special_ids, pa.string())).to_numpy(
            zero_copy_only=False
        )
        is_unbatched = is_special | (
            pc.binary_length(words).to_numpy() > MAX_BATCHED_WORD_LENGTH
        )
        unbatched_ids = pa.array(
            list(map(self.merge, words.filter(is_unbatched).to_pylist())), TOKEN_IDS
        )
        return interleave(
            is_unbatched,
            unbatched_ids,
            self._merge_together(to_terminated_bytes(words.filter(~is_unbatched))),
        )

    def _merge_together(self, word_bytes: np.ndarray) -> pa.ListArray:
        """Apply vectorized merges to words grouped by length, longest first. Each row is a word plus a separator.

        A merge moves a word to the next shorter group. A word is finished when none of its pairs has a merge rule.
        """
        sep_id = len(self.tokens)
        ends = np.flatnonzero(word_bytes == END_OF_WORD)
        get_ranks = self._rank_table.find
        symbols, sizes, (symbol_ids, symbol_ranks) = (
            word_bytes.astype(np.int16),
            np.diff(ends, prepend=-1),
            self._symbols,
        )
        symbols[ends - 1] += len(self.byte_ids)
        ids = ranks = offsets = np.empty(0, np.int32)
        output_ids = np.full(len(word_bytes), sep_id, np.int32)
        for width in range(sizes.max(initial=0), 1, -1):
            starts = ends[sizes == width] + 1 - width
            columns = np.arange(width)
            group_symbols = symbols[starts[:, None] + columns].ravel()
            ids = np.append(ids, symbol_ids[group_symbols])
            offsets = np.append(offsets, starts)
            ranks = np.append(
                ranks, symbol_ranks[group_symbols, np.roll(group_symbols, -1)]
            )

            pos = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
                0, len(ids), width
            )
            can_merge = ranks[pos] < len(self.merges)
            output_ids[offsets[~can_merge, None] + columns] = ids.reshape(-1, width)[
                ~can_merge
            ]
            keep_mask = np.repeat(can_merge, width)
            pos = pos[can_merge]
            ids[pos] = merged_ids = self.merges[ranks[pos], 2]
            ranks[pos - 1], ranks[pos] = get_ranks(ids[pos - 1], merged_ids), get_ranks(
                merged_ids, ids[pos + 2]
            )
            keep_mask[pos + 1] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            offsets = offsets[can_merge]
        token_pos = np.flatnonzero(output_ids != sep_id)
        return pa.ListArray.from_arrays(
            np.r_[0, token_pos.searchsorted(ends)].astype(np.int32),
            output_ids[token_pos],
        )

    @cached_property
    def _rank_table(self) -> PairHashTable:
        return PairHashTable(self.merges[:, 0], self.merges[:, 1])

    @cached_property
    def _symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all bytes followed by their end-of-word variants, and the merge rank of every pair."""
        ids = np.array(self.byte_ids + self.last_byte_ids, np.int32)
        ids[END_OF_WORD] = len(self.tokens)
        return ids, self._rank_table.find(
            np.repeat(ids, len(ids)), np.tile(ids, len(ids))
        ).reshape(len(ids), -1)

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.merges.tolist())
        }

    def token_bytes(self, token: str) -> bytes:
        """Decode a vocabulary token to its raw bytes, without the end-of-word suffix."""
        if token in self.special_ids:
            return token.encode()
        return (
            token.removesuffix(self.word_end)
            .translate(_CODE_POINT_TO_BYTE)
            .encode("latin-1")
        )


@cache
def _unicode_class_ranges(name: str) -> list[tuple[int, int]]:
    """Get the code point ranges of a class like `\\p{L}` from `tokenizers`, whose Unicode version is not Python's."""
    all_chars = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    class_chars = normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str(all_chars)
    code_points = np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]


def _compile(pattern: str, max_code_point: int) -> re.Pattern:
    """Compile a pattern, expanding its Unicode classes up to `max_code_point`. Each class must be inside brackets."""

    def expand_class(match: re.Match) -> str:
        ranges = [
            (low, min(high, max_code_point))
            for low, high in _unicode_class_ranges(match[0])
            if low <= max_code_point
        ]
        return "".join(rf"\U{low:08x}-\U{high:08x}" for low, high in ranges)

    return re.compile(re.sub(r"\\p\{\w+\}|\\s", expand_class, pattern))


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a pattern that captures the longest matching string. It never matches if `strings` is empty."""
    return re.compile(
        "({})".format(
            "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
        )
    )


def _split_pattern(spec: dict) -> str:
    """Return a spec's pre-tokenization pattern, after validating that it sets no options that would be ignored."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in spec["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (model["type"], byte_step.get("type")) == ("BPE", "ByteLevel") and not any(
        options
    ):
        config = (
            spec["normalizer"],
            splits,
            byte_step.get("use_regex", True),
            byte_step["add_prefix_space"],
        )
        if config == (None, [], True, False) and not model.get("end_of_word_suffix"):
            return BYTE_LEVEL_PATTERN
        if config == (WORD_LEVEL_NORMALIZER, [word_split], False, False) and model.get(
            "end_of_word_suffix"
        ):
            return WORD_LEVEL_PATTERN
    raise ValueError(
        "the file describes neither a plain byte-level nor a plain word-level byte-pair tokenizer"
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> BytePairTokenizer:
    """Load a tokenizer file on the driver. Its truncation, padding and post-processing settings are ignored."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pattern = _split_pattern(spec)
    vocab = spec["model"]["vocab"]
    word_end = spec["model"].get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_token = {token_id: token for token, token_id in (vocab | special_ids).items()}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    return BytePairTokenizer(
        tokens=[
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ],
        special_ids=special_ids,
        byte_ids=[vocab[char] for char in BYTE_ALPHABET],
        last_byte_ids=[vocab[char + word_end] for char in BYTE_ALPHABET],
        merges=np.array(
            [[vocab[left], vocab[right], vocab[left + right]] for left, right in merges]
        ),
        word_end=word_end,
        # Pre-tokenization drops all whitespace, so there is no need to collapse it first.
        normalizer=(
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
            if word_end
            else None
        ),
        special_pattern=_compile_alternation(special_ids),
        basic_word_pattern=_compile(pattern, _MAX_BMP_CODE_POINT),
        word_pattern=_compile(pattern, sys.maxunicode),
    )
