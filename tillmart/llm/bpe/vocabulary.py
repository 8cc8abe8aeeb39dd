"""Vocabulary and merge rules of a byte-level BPE tokenizer with an end-of-word suffix."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets

# Bytes from this value up never occur in UTF-8, so they can serve as placeholders for special tokens.
FIRST_SPECIAL_BYTE = 0xF8
_POSITION_BITS = 32
_LONG_WORD_THRESHOLD = 96
_REMOVED = -1


def _byte_alphabet() -> list[str]:
    """Map each byte to its token character: itself if visible, otherwise the next unused code point from 256."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """BPE tokens and merge rules, built from a parsed ``tokenizer.json``."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._within_word = np.array(
            [vocab[char] for char in _byte_alphabet()], np.int32
        )
        self._ending_word = np.array(
            [vocab[char + suffix] for char in _byte_alphabet()], np.int32
        )
        self._ending_word[
            FIRST_SPECIAL_BYTE : FIRST_SPECIAL_BYTE + len(added_tokens)
        ] = [token["id"] for token in added_tokens]

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._rules = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in rules], np.int32
        )
        id_to_token = {token_id: token for token, token_id in vocab.items()} | {
            token["id"]: token["content"] for token in added_tokens
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode words as token ids using only the merge rules. Words must be non-empty.

        Each iteration merges the leftmost occurrence of the best-ranked pair in every word.
        """
        symbols = RaggedArray(self._within_word[words.values], words.bounds)
        symbols.values[words.bounds[1:] - 1] = self._ending_word[
            words.values[words.bounds[1:] - 1]
        ]
        is_long = words.sizes > _LONG_WORD_THRESHOLD
        id_chunks = [
            self._merge_long(word.values.to_pylist())
            for word in symbols.take(np.flatnonzero(is_long)).to_arrow()
        ]
        order = [np.flatnonzero(is_long)]
        sizes = [np.array([len(ids) for ids in id_chunks], np.int64)]
        active = np.flatnonzero(~is_long)
        symbols = symbols.take(active)
        while len(active):
            values = symbols.values
            ranks = self._rules.get_indexer(
                values.astype(np.int64) << 32 | np.roll(values, -1)
            )
            ranks[symbols.bounds[1:] - 1] = -1
            # Compare as unsigned so that pairs with no merge rule (rank -1) sort last.
            sort_keys = (ranks << _POSITION_BITS | np.arange(len(values))).view(
                np.uint64
            )
            rank, pos = np.divmod(
                np.minimum.reduceat(sort_keys, symbols.bounds[:-1]).view(np.int64),
                2**_POSITION_BITS,
            )
            finished = symbols.take(np.flatnonzero(rank < 0))
            order.append(active[rank < 0])
            id_chunks.append(finished.values)
            sizes.append(finished.sizes)

            can_merge = rank >= 0
            keep_mask = np.repeat(can_merge, symbols.sizes)
            values[pos[can_merge]], keep_mask[pos[can_merge] + 1] = (
                self._merged[rank[can_merge]],
                False,
            )
            symbols, active = (
                RaggedArray(
                    values[keep_mask], sizes_to_offsets(symbols.sizes[can_merge] - 1)
                ),
                active[can_merge],
            )
        merged = RaggedArray(
            np.concatenate([np.empty(0, np.int32), *id_chunks]),
            sizes_to_offsets(np.concatenate(sizes)),
        )
        return merged.take(np.argsort(np.concatenate(order)))

    def _merge_long(self, symbols: list[int]) -> np.ndarray:
        """Apply the merge rules to one long word using a heap, since rescanning per merge takes quadratic time."""
        pair_ranks = self._rank_of_pair
        length = len(symbols)
        symbols.append(_REMOVED)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        heap: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return pair_ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidates(positions: Iterable[int]) -> None:
            for pos in positions:
                if pos >= 0 and (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(length))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self._merged[rank]), _REMOVED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidates((prev_pos[pos], pos))
        return np.array([symbol for symbol in symbols if symbol != _REMOVED], np.int32)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._rules.tolist())}

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to space-separated tokens. Null lists are treated as empty; unknown ids are skipped."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        token_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_ids = RaggedArray(
            np.minimum(token_ids.astype(np.uint32), unknown_id), sizes_to_offsets(sizes)
        )
        token_ids = token_ids.where(
            self._tokens.is_valid().to_numpy(zero_copy_only=False)[token_ids.values]
        )
        tokens = pa.ListArray.from_arrays(
            pa.array(token_ids.bounds, pa.int32()), self._tokens.take(token_ids.values)
        )
        return pc.binary_join(tokens, " ")
