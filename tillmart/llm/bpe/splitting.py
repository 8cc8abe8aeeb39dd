"""Vectorized normalization and pre-tokenization of a text column into the words that BPE encodes."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets
from tillmart.llm.bpe.vocabulary import FIRST_SPECIAL_BYTE

# The split pattern implemented here: a contraction, letters, a single digit, or a run of other non-space characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNSEEN, _SPACE, _LETTER, _SINGLE, _OTHER, _STILL_UPPER_CASE = range(6)
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _SINGLE: r"\p{N}"}


class PreTokenizer:
    """Splits text like ``tokenizers``. Unicode versions differ, so that library classifies each character once."""

    def __init__(self, special_tokens: list[str]):
        self._stand_ins = {
            token: b" %c " % (FIRST_SPECIAL_BYTE + i)
            for i, token in enumerate(special_tokens)
        }
        longest_first = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._compose = normalizers.NFC().normalize_str
        self._lower = normalizers.Lowercase().normalize_str
        self._removers = {
            char_class: pre_tokenizers.Split(Regex(pattern), "removed")
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        self._kind_of_character = np.zeros(sys.maxunicode + 1, np.uint8)
        self._kind_of_byte = bytes(
            self._probe(chr(byte)) if byte < 0x80 else _SINGLE for byte in range(256)
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all words in order and each text's offsets into them. Special tokens become single-byte words."""
        strings = texts.fill_null("").to_pylist()
        for lower_fn in (_lower_each_character, self._lower):
            normalized = [self._normalise(text, lower_fn) for text in strings]
            data = b" ".join([b"", *normalized, b"  "])
            classes = self._kinds(data)
            if classes.max() != _STILL_UPPER_CASE:
                break

        data = np.frombuffer(data, np.uint8)
        non_space = classes != _SPACE
        is_start = non_space & (
            (classes != np.roll(classes, 1))
            | ((classes == _SINGLE) & (data & 0xC0 != 0x80))
        )
        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in CONTRACTIONS:
            bytes_equal = data[
                apostrophes[:, None] + np.arange(len(contraction))
            ] == list(contraction.encode())
            matches = apostrophes[bytes_equal.all(axis=1)]
            is_start[matches + 1], is_start[matches + len(contraction)] = (
                False,
                non_space[matches + len(contraction)],
            )

        word_bytes = data[non_space]
        words = RaggedArray(
            word_bytes, np.append(np.flatnonzero(is_start[non_space]), len(word_bytes))
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in normalized])
        return words.to_bytes(), np.searchsorted(np.flatnonzero(is_start), text_starts)

    def _normalise(self, text: str, lower_fn: Callable[[str], str]) -> bytes:
        parts = self._special.split(text)
        parts[1::2] = [self._stand_ins[token] for token in parts[1::2]]
        nfc_parts = (
            part if unicodedata.is_normalized("NFC", part) else self._compose(part)
            for part in parts[::2]
        )
        parts[::2] = [lower_fn(part).encode() for part in nfc_parts]
        return b"".join(parts)

    def _kinds(self, encoded: bytes) -> np.ndarray:
        """Return the character class for each byte of UTF-8 text."""
        data = np.frombuffer(encoded, np.uint8)
        classes = np.frombuffer(
            bytearray(encoded.translate(self._kind_of_byte)), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        for width in (2, 3, 4):
            positions = lead_positions[
                data[lead_positions] >> (7 - width) == 2 ** (width + 1) - 2
            ]
            code_points = data[positions].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[positions + offset] & 0x3F
            for code_point in np.unique(
                code_points[self._kind_of_character[code_points] == _UNSEEN]
            ).tolist():
                self._kind_of_character[code_point] = self._probe(chr(code_point))
            classes[positions[:, None] + np.arange(width)] = self._kind_of_character[
                code_points, None
            ]
        return classes

    def _probe(self, char: str) -> int:
        if self._lower(char) != char:
            return _STILL_UPPER_CASE
        return next(
            (
                char_class
                for char_class, splitter in self._removers.items()
                if not splitter.pre_tokenize_str(char)
            ),
            _OTHER,
        )


def _lower_each_character(text: str) -> str:
    """Lowercase text without Python's word-final sigma rule, which the tokenizer does not apply."""
    return text.replace("Σ", "σ").lower()
