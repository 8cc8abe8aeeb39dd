"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), stored as flat arrays.

Each arc emits the ids common to all words that pass through it. This often leaves equivalent states, which are
deduplicated, so words share suffixes as well as prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

_END_OF_WORD = 256
_NUM_LABELS = 257
_FINAL = 0


def compile_lexicon(word_to_ids: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its token ids."""
    states: dict[tuple, int] = {(): _FINAL}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = build_state(group, depth + 1, len(prefix)) if byte else _FINAL
            output = outputs.setdefault(prefix[num_emitted:], len(outputs))
            arcs.append((byte[0] if byte else _END_OF_WORD, target, output))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted(word_to_ids.items()), 0, 0)
    arcs = [
        (state * _NUM_LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    sections = [
        [root, len(arcs), len(outputs)],
        np.array(arcs, np.int64).T.ravel(),
        sizes_to_offsets([len(ids) for ids in outputs]),
        [token_id for ids in outputs for token_id in ids],
    ]
    return b"".join(np.asarray(section, "<i8").tobytes() for section in sections)


class Transducer:
    """A compiled lexicon. Lookups run in place, so workers that memory-map the same file share its pages."""

    def __init__(self, buffer: np.ndarray):
        self._root, num_arcs, num_outputs = buffer[:3].tolist()
        sections = np.split(
            np.asarray(buffer[3:]),
            np.cumsum([num_arcs, num_arcs, num_arcs, num_outputs + 1]),
        )
        self._arcs, self._targets, self._output_of_arc = sections[:3]
        self._outputs = RaggedArray(sections[4], sections[3])

    @classmethod
    def memory_mapped(cls, path: str) -> Transducer:
        return cls(np.memmap(path, "<i8", "r"))

    @property
    def states(self) -> int:
        return self._root + 1

    def translate(self, words: RaggedArray) -> RaggedArray:
        """Look up token ids, advancing all words one byte per step. Words not in the lexicon get an empty list."""
        lengths = words.sizes
        active = np.arange(len(lengths) if len(self._arcs) else 0)
        state = np.full(len(active), self._root)
        num_emitted = np.zeros(len(lengths), np.int64)
        accepted = np.zeros(len(lengths), bool)
        emissions = []
        depth = 0
        while len(active):
            labels = words.values.take(
                words.bounds[active] + depth, mode="clip"
            ).astype(np.int64)
            arc_keys = state * _NUM_LABELS + np.where(
                lengths[active] > depth, labels, _END_OF_WORD
            )
            arc = np.minimum(np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1)
            has_arc = self._arcs[arc] == arc_keys
            active, arc = active[has_arc], arc[has_arc]
            output = self._outputs.take(self._output_of_arc[arc])
            state = self._targets[arc]
            emissions.append(
                (
                    np.repeat(active, output.sizes),
                    concat_ranges(num_emitted[active], output.sizes),
                    output.values,
                )
            )
            num_emitted[active] += output.sizes
            accepted[active[state == _FINAL]] = True
            active = active[state != _FINAL]
            state = state[state != _FINAL]
            depth = depth + 1

        offsets = sizes_to_offsets(num_emitted * accepted)
        ids = np.empty(offsets[-1], np.int32)
        for word_idx, positions, token_ids in emissions:
            mask = accepted[word_idx]
            ids[offsets[word_idx[mask]] + positions[mask]] = token_ids[mask]
        return RaggedArray(ids, offsets)
