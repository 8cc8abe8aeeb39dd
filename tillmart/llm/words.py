"""Vectorised tokenisation, hashing and shingling of Arrow columns, without creating a Python string per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_offsets,
    mix_hash,
    concat_ranges,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def _make_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


_CASE_SENSITIVE_TABLE = _make_separator_table(string.whitespace)
_LOWER_CASE_TABLE = _CASE_SENSITIVE_TABLE.lower()
_STRIP_PUNCTUATION_TABLE = _make_separator_table(string.whitespace + string.punctuation)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\P{P}]|[^\x00-\x7F\P{Z}]"


@dataclass(frozen=True)
class Words:
    """Tokenised texts as byte offsets into ``data``. Each word is surrounded by spaces; null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace, preserving case."""
        return cls._split(texts, _CASE_SENSITIVE_TABLE)

    @classmethod
    def lower_case(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace and lowercase ASCII letters."""
        return cls._split(texts, _LOWER_CASE_TABLE)

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and split on Unicode punctuation and whitespace."""
        return cls._split(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
            _STRIP_PUNCTUATION_TABLE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        padded = RaggedArray.from_bytes(
            pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
        )
        data = np.frombuffer(
            padded.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, padded.bounds),
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a uint64."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash over all bytes of each word, grouped by text."""
        hashes = mix_hash(self.packed(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        ) * np.uint64(GOLDEN)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = concat_ranges(1, n_extra_chunks) * 8
        chunk_hashes = mix_hash(
            self.packed(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_words] += RaggedArray(
            mix_hash(chunk_hashes + chunk_offsets.view(np.uint64)),
            sizes_to_offsets(n_extra_chunks),
        ).sums()
        return RaggedArray(hashes, self.bounds)

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Join the words selected by ``mask`` with single spaces, returning one string per text."""
        selected = RaggedArray(np.arange(len(mask)), self.bounds).where(mask)
        lengths = self.lengths[selected.values] + 1
        lengths[selected.bounds[1:][selected.sizes > 0] - 1] -= 1
        text_bytes = RaggedArray(
            self.data[concat_ranges(self.starts[selected.values], lengths)],
            sizes_to_offsets(lengths)[selected.bounds],
        )
        return text_bytes.to_bytes().view(pa.string())


def rolling_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every window of ``length`` consecutive values by recursively combining the hashes of its two halves."""
    if length == 1:
        return hashes
    half_hashes = rolling_hashes(hashes, (length + 1) // 2, seed)
    shift = length // 2
    return mix_hash(half_hashes[:-shift], seed << 32 | length) + half_hashes[shift:]


def window_starts(words: RaggedArray, length: int) -> RaggedArray:
    """Return the start index of every window of ``length`` consecutive words, grouped by text."""
    counts = np.maximum(words.sizes - length + 1, 0)
    return RaggedArray(
        concat_ranges(words.bounds[:-1], counts), sizes_to_offsets(counts)
    )


def shingles(words: RaggedArray, length: int) -> RaggedArray:
    """Return each text's ``length``-word shingle hashes, in order. A shorter, non-empty text yields one shingle."""
    sizes = words.sizes
    counts = np.maximum(sizes - length + 1, np.minimum(sizes, 1))
    padded = np.append(words.values, np.zeros(length - 1, np.uint64))
    shingle_hashes = RaggedArray(
        rolling_hashes(padded, length)[concat_ranges(words.bounds[:-1], counts)],
        sizes_to_offsets(counts),
    )
    for size in range(1, length):
        short_texts = np.flatnonzero(sizes == size)
        shingle_hashes.values[shingle_hashes.bounds[short_texts]] = rolling_hashes(
            words.take(short_texts).values, size
        )[::size]
    return shingle_hashes
