"""Filter out non-matching rows before a join's shuffle, when the other side is too large to broadcast.

The other side's keys are stored in a Bloom filter: a table of 64-bit words, where each key sets a few bits in one
word. Its size is bounded, so it can be broadcast at any scale. More keys only raise the false positive rate, and
the exact join that follows removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_WORD_INDEX_BITS = 19
_BITS_PER_KEY = 3


def _place(key: Column) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in the Bloom filter."""
    key_hash = xxhash64(key)
    offsets = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    ]
    return shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    word_index, mask = _place(col(key).try_cast(df.schema[key].dataType))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus any false positives. ``df`` is not shuffled."""
    return _apply_bloom_filter(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` filters out."""
    return _apply_bloom_filter(df, keys_df, key, "left_anti")
