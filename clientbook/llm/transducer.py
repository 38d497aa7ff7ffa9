"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored flat for memory mapping.

Each arc consumes one byte and emits the ids shared by all words that pass through it. Pushing outputs toward the
start state lets words with a common suffix share states, and equivalent states are stored only once.

The file is one array of little-endian 64-bit integers: the start state, the number of arcs, each arc's key
(state * 256 + byte, ascending), each arc's target, the offsets of the arcs' outputs, and the outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa

from clientbook.llm.texts import END_OF_WORD, to_terminated_bytes

_Entry = tuple[bytes, tuple[int, ...]]


def _common_prefix(outputs: Sequence[tuple[int, ...]]) -> tuple[int, ...]:
    first, last = min(outputs), max(outputs)
    return first[
        : next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
    ]


def compile_transducer(ids_by_word: Mapping[str, tuple[int, ...]]) -> bytes:
    """Build and serialize a transducer for the given words. Words must not exceed a few hundred bytes."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], bytes_read: int, ids_written: int) -> int:
        arcs = []
        for byte, group in groupby(entries, key=lambda entry: entry[0][bytes_read]):
            arc_entries = list(group)
            prefix = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else _common_prefix([ids for _, ids in arc_entries])
            )
            target = (
                0
                if byte == END_OF_WORD
                else build_state(arc_entries, bytes_read + 1, len(prefix))
            )
            arcs.append((byte, target, prefix[ids_written:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([END_OF_WORD]), ids)
            for word, ids in ids_by_word.items()
        ),
        0,
        0,
    )
    keys = [state * 256 + byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = accumulate(map(len, outputs), initial=0)
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *chain(*outputs)], dtype="<i8"
    ).tobytes()


class Transducer:
    """A compiled transducer file, memory-mapped so that all workers on a machine share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, dtype="<i8", mode="r"))
        self._start, self.arcs = data[:2].tolist()
        self._keys, self._targets, offsets, outputs = np.split(
            data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._offsets = offsets
        self._outputs = pa.LargeListArray.from_arrays(offsets, outputs)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if it is unknown. Vectorized across words, one byte per step."""
        word_bytes = to_terminated_bytes(words)
        ends = np.flatnonzero(word_bytes == END_OF_WORD)
        active = np.arange(len(words) if self.arcs else 0)
        positions = np.r_[0, ends + 1][active]
        states = np.full(len(active), self._start)
        found = np.zeros(len(words), bool)
        steps = [np.empty((2, 0), np.int64)]
        while len(active):
            lookup_keys = states * 256 + word_bytes[positions]
            arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), self.arcs - 1)
            has_arc = self._keys[arcs] == lookup_keys
            has_output = has_arc & (self._offsets[arcs + 1] > self._offsets[arcs])
            steps.append(np.stack([active[has_output], arcs[has_output]]))
            at_end = positions == ends[active]
            found[active[has_arc & at_end]] = True
            has_next = has_arc & ~at_end
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        transitions = np.concatenate(steps, axis=1)
        transitions = transitions[:, found[transitions[0]]]
        word_indices, arcs = transitions[:, np.argsort(transitions[0], kind="stable")]
        outputs = self._outputs.take(arcs)
        offsets = outputs.offsets.take(
            np.searchsorted(word_indices, np.arange(len(words) + 1))
        ).cast(pa.int32())
        return pa.ListArray.from_arrays(
            offsets, outputs.values.cast(pa.int32()), mask=pa.array(~found)
        )
