"""Detect benchmark items in documents with size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that contains it.
Items are therefore partitioned by size, and for each partition a document is split into overlapping passages twice
as long as its items. Containment then gives a lower bound on the similarity to some passage, which determines how
many hash functions the partition needs. An item that shares a MinHash value with a passage is a candidate, and is
verified by computing its exact containment in the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from tillmart.llm.arrays import (
    RaggedArray,
    mix_hash,
    run_offsets,
    concat_ranges,
    count_by_key,
)
from tillmart.llm.tasks import make_arrow_udf, measure_corpus_size, temp_column_name
from tillmart.llm.words import Words, shingles
from tillmart.operators.aggregates import union_by_name
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_MIN_PARTITION_WIDTH = 8
_FILTER_BITS = 20
_HASH_FUNCTIONS_PER_BATCH = 16


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria, false negative rate and index size limit for the containment search."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_probability: float = (
        1e-6  # for an item whose containment in a passage is exactly at the threshold
    )
    benchmark_bytes_per_pass: int = 8 * 2**20  # limits the size of the broadcast index


def add_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    output_col: str = "matches",
) -> DataFrame:
    """Add an array column with the ``item_id`` and ``containment`` of every benchmark item found in each text.

    Containment is the fraction of the item's distinct shingles that occur in the text, ignoring case and
    punctuation. An item shorter than one shingle matches only a text of exactly those words. Null or empty items
    and texts never match, and items are deduplicated. Each document is searched independently and in full, without
    a shuffle. A benchmark too large for one index is split into shards, which costs one scan per shard and a join.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where(length("text") > 0)
        .distinct()
    )
    size = measure_corpus_size(items)
    num_shards = (
        size.text_bytes + 256 * size.documents
    ) // config.benchmark_bytes_per_pass + 1
    if num_shards == 1:
        return docs.withColumn(
            output_col, _find_matches(docs, _broadcast_index(items, config))
        )

    hash_col = temp_column_name(docs)
    shard_matches = []
    hashed_docs = docs.withColumn(hash_col, sha2("text", 256))
    for shard in range(num_shards):
        index = _broadcast_index(
            items.where(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard),
            config,
        )
        shard_matches.append(
            materialize(
                hashed_docs.select(
                    hash_col, explode(_find_matches(docs, index)).alias("match")
                )
            )
        )
        index.destroy()
    matches_by_hash = (
        union_by_name(shard_matches)
        .groupBy(hash_col)
        .agg(sort_array(collect_set("match")).alias(output_col))
    )
    joined = lookup_join(hashed_docs.drop(output_col), matches_by_hash, hash_col).drop(
        hash_col
    )
    return joined.withColumn(
        output_col, coalesce(output_col, array().cast(MATCHES_TYPE))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the rest unchanged."""
    matches_col = temp_column_name(docs)
    return (
        add_matches(docs, benchmark, config, matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _broadcast_index(items: DataFrame, config: SearchConfig) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return items.sparkSession.sparkContext.broadcast(ItemIndex(item_ids, texts, config))


def _find_matches(docs: DataFrame, index: Broadcast) -> Column:
    search_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: index.value.matches(texts), MATCHES_TYPE
    )
    return sort_array(array_distinct(search_udf("text")))


def _hash_multipliers(num_hashes: int) -> np.ndarray:
    """Return one multiplier per hash function. Multiplying by an odd number permutes the 32-bit shingle hashes."""
    return mix_hash(np.arange(num_hashes)).astype(np.uint32) | 1


class _SizePartition:
    """Inverted MinHash index of the items with more than ``width / 2`` and at most ``width`` shingles."""

    def __init__(
        self,
        width: int,
        item_idx: np.ndarray,
        shingle_sets: RaggedArray,
        config: SearchConfig,
    ):
        min_overlap = config.min_containment * shingle_sets.sizes.min()
        min_jaccard = min_overlap / (2 * width + shingle_sets.sizes.min() - min_overlap)
        self.width = width
        self.functions = math.ceil(
            math.log(config.miss_probability) / math.log1p(-min_jaccard)
        )
        hashes = shingle_sets.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, shingle_sets.bounds[:-1])
                for multiplier in _hash_multipliers(self.functions)
            ]
        )
        keys = (np.arange(self.functions)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._items = RaggedArray(
            item_idx[order % len(item_idx)].astype(np.int32), run_offsets(keys[order])
        )
        self._keys = pd.Index(keys[order[self._items.bounds[:-1]]])

    @cached_property
    def _low_bits_in_use(self) -> np.ndarray:
        """A small prefilter that rejects most MinHash values before the index lookup."""
        in_use = np.zeros(2**_FILTER_BITS, bool)
        in_use[self._keys.to_numpy() & (2**_FILTER_BITS - 1)] = True
        return in_use

    def candidates(
        self, minhashes: np.ndarray, hash_offset: int, text_idx: np.ndarray
    ) -> np.ndarray:
        """Return ``text << 32 | item`` for each pair where a passage of the text shares a MinHash with the item."""
        hash_idx, passage_idx = np.nonzero(
            self._low_bits_in_use.take(minhashes & (2**_FILTER_BITS - 1))
        )
        rows = self._keys.get_indexer(
            (hash_idx + hash_offset) << 32 | minhashes[hash_idx, passage_idx]
        )
        items = self._items.take(rows[rows >= 0])
        return count_by_key(
            np.repeat(text_idx[passage_idx[rows >= 0]], items.sizes) << 32
            | items.values
        )[0]


class ItemIndex:
    """Search index over the shingle sets of benchmark items, partitioned by size."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, config: SearchConfig):
        item_shingles = shingles(Words.terms(texts).hashes(), config.shingle_words)
        self._item_ids = item_ids
        self._search = config
        self._sets = item_shingles.distinct()
        widths = np.where(
            item_shingles.sizes > 0,
            np.maximum(2 ** np.frexp(item_shingles.sizes - 1)[1], _MIN_PARTITION_WIDTH),
            0,
        )
        items_by_width = {
            width: np.flatnonzero(widths == width)
            for width in np.unique(widths[widths > 0]).tolist()
        }
        self._partitions = [
            _SizePartition(width, item_idx, self._sets.take(item_idx), config)
            for width, item_idx in items_by_width.items()
        ]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        text_shingles = shingles(
            Words.terms(texts).hashes(), self._search.shingle_words
        )
        text_idx, item_idx = np.divmod(
            count_by_key(
                np.concatenate(
                    [np.empty(0, np.int64), *self._candidates(text_shingles)]
                )
            )[0],
            2**32,
        )
        containment = self._containment(text_shingles, text_idx, item_idx)
        is_match = containment >= self._search.min_containment
        fields = {
            "item_id": self._item_ids.take(item_idx[is_match]),
            "containment": containment[is_match],
        }
        offsets = pa.array(
            np.searchsorted(text_idx[is_match], np.arange(len(texts) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    def _candidates(self, text_shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield candidate pairs. A passage spans two adjacent segments; each level's segments merge finer ones."""
        if not self._partitions or not len(text_shingles.values):
            return
        segment_counts = -(-text_shingles.sizes // _MIN_PARTITION_WIDTH)
        text_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        positions = concat_ranges(0, segment_counts) * _MIN_PARTITION_WIDTH
        shingle_idx = (
            text_shingles.bounds[text_idx]
            + positions
            + np.arange(_MIN_PARTITION_WIDTH)[:, None]
        )
        segments = text_shingles.values.astype(np.uint32)[
            np.minimum(shingle_idx, text_shingles.bounds[text_idx + 1] - 1)
        ]

        levels, width = [], _MIN_PARTITION_WIDTH
        while width <= self._partitions[-1].width:
            next_idx = np.arange(len(text_idx)) + np.append(
                text_idx[1:] == text_idx[:-1], False
            )
            coarse_idx = np.flatnonzero(positions % (2 * width) == 0)
            levels.append((width, text_idx, next_idx, coarse_idx))
            text_idx = text_idx[coarse_idx]
            positions = positions[coarse_idx]
            width = 2 * width

        partitions = {partition.width: partition for partition in self._partitions}
        multipliers = _hash_multipliers(
            max(partition.functions for partition in self._partitions)
        )
        for hash_offset in range(0, len(multipliers), _HASH_FUNCTIONS_PER_BATCH):
            minhashes = np.stack(
                [
                    (segments * multiplier).min(axis=0)
                    for multiplier in multipliers[hash_offset:][
                        :_HASH_FUNCTIONS_PER_BATCH
                    ]
                ]
            )
            for width, text_idx, next_idx, coarse_idx in levels:
                passage_minhashes = np.minimum(
                    minhashes, minhashes.take(next_idx, axis=1)
                )
                if width in partitions and hash_offset < partitions[width].functions:
                    yield partitions[width].candidates(
                        passage_minhashes[: partitions[width].functions - hash_offset],
                        hash_offset,
                        text_idx,
                    )
                minhashes = passage_minhashes.take(coarse_idx, axis=1)

    def _containment(
        self, text_shingles: RaggedArray, text_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        containment = np.empty(len(text_idx))
        for start, end in pairwise(run_offsets(text_idx).tolist()):
            sorted_shingles = np.sort(
                text_shingles.values[
                    text_shingles.bounds[text_idx[start]] : text_shingles.bounds[
                        text_idx[start] + 1
                    ]
                ]
            )
            item_sets = self._sets.take(item_idx[start:end])
            is_present = (
                sorted_shingles.take(
                    np.searchsorted(sorted_shingles, item_sets.values), mode="clip"
                )
                == item_sets.values
            )
            containment[start:end] = (
                RaggedArray(is_present, item_sets.bounds).sums() / item_sets.sizes
            )
        return containment
