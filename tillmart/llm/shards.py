"""Corpus-wide word and window statistics, which grow with the corpus and so cannot be broadcast.

Documents are hash-partitioned into *blocks* by id and text, and 64-bit keys are range-partitioned into *shards*.
Both have a fixed target size, so their number scales with the corpus. Each block pre-aggregates its keys before
querying the shards, so even a hot key is sent to its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tillmart.llm.arrays import RaggedArray, hash_bucket, run_offsets, count_by_key
from tillmart.llm.parcels import MESSAGE_SCHEMA, ShuffleRoute
from tillmart.llm.tasks import (
    CorpusSize,
    distribute_library,
    returning_memory,
    summarize_partitions,
)
from tillmart.sources.sizes import get_shuffle_partitions

_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
_MAX_KEYS_PER_TASK = 2**21
_ROW_BYTES = 64
_COPIES_PER_CHUNK = 2**14
_ROW_ORDER = [(name, "ascending") for name in ("doc_id", "lot", "text", "copies")]


@dataclass(frozen=True)
class PartitionLayout:
    """Partition sizing settings. They determine memory use per task and never affect results."""

    block_bytes: int = 4 * 2**20  # text bytes per block
    shard_bytes: int = 12 * 2**20  # text bytes per shard
    fan_out: int = 1024  # messages sent per block or shard

    def blocks(self, size: CorpusSize) -> int:
        return (size.text_bytes + _ROW_BYTES * size.documents) // self.block_bytes + 1

    def shards(self, size: CorpusSize) -> int:
        return size.text_bytes // self.shard_bytes + 1


class ShardRequest(NamedTuple):
    """The callbacks and dtypes that define a request from blocks to shards."""

    ask: Callable[
        ..., tuple[np.ndarray, np.ndarray]
    ]  # block -> (keys in ascending order, one record per key)
    record: np.dtype
    answer: Callable[
        ..., np.ndarray
    ]  # all records in a shard -> one response per record
    reply: np.dtype


class ShardResponses(NamedTuple):
    parcels: DataFrame
    route: ShuffleRoute


def _send_to_shards(
    route: ShuffleRoute, sender: int, keys: np.ndarray, records: np.ndarray
) -> pa.Table:
    shard_ids = hash_bucket(keys, route.receivers)
    offsets = run_offsets(shard_ids)
    return route.send(
        sender, shard_ids[offsets[:-1]], RaggedArray(np.asarray(records), offsets)
    )


def _group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an integer id below ``num_groups``, assigning groups to partitions round-robin to avoid hash skew."""
    keyed = df.withColumn(id_col, col(id_col).cast("int"))
    return keyed.repartitionById(
        min(num_groups, get_shuffle_partitions(df)), id_col
    ).groupBy(id_col)


def _group_by_receiver(messages: DataFrame, route: ShuffleRoute) -> GroupedData:
    return _group_round_robin(route.relayed(messages), "address", route.receivers)


def row_hash() -> Column:
    """Return a 32-bit hash of a row's id and text, used to assign blocks by range and order rows with the same id."""
    return shiftrightunsigned(xxhash64("doc_id", "text"), 32)


def _measure_corpus(docs: DataFrame) -> tuple[CorpusSize, int]:
    """Return the corpus size and the maximum number of bytes taken up by the duplicates of any single row."""
    row_counts = docs.groupBy(
        xxhash64("doc_id", "text"), zeroifnull(octet_length("text")).alias("length")
    ).count()
    count, length = col("count"), col("length")
    stats = row_counts.agg(
        F.sum(count), F.sum(count * length), F.max((count - 1) * (length + _ROW_BYTES))
    ).first()
    num_docs, text_bytes, max_duplicate_bytes = (value or 0 for value in stats)
    return CorpusSize(num_docs, text_bytes), max_duplicate_bytes


def _collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Collapse duplicates to two rows, so the text still occurs twice. The second counts the remaining ``copies``."""
    copy_counts = array_remove(array(lit(1), col("count") - 1), 0)
    return (
        docs.groupBy(docs.columns)
        .count()
        .select(*docs.columns, explode(copy_counts).alias("copies"))
    )


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to spread the work across tasks."""
    chunks = df.withColumn(
        "copies", explode(sequence("copies", lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    repeats = sequence(lit(1), least("copies", lit(_COPIES_PER_CHUNK)))
    return repartitioned.withColumn("copies", explode(repeats)).drop("copies")


class DocumentBlocks:
    """Documents partitioned into blocks. Texts are shuffled once per query, regardless of the number of passes.

    Rows in a block are sorted by id and then by :func:`row_hash`, and blocks cover ascending hash ranges, so rows
    with the same id have the same order in every layout. If a row's duplicates would overflow a block, duplicates
    are collapsed first, at the cost of a second shuffle, and their results are expanded afterwards.
    """

    def __init__(self, docs: DataFrame, layout: PartitionLayout = PartitionLayout()):
        distribute_library(docs.sparkSession)
        size, max_duplicate_bytes = _measure_corpus(docs)
        self._folds = max_duplicate_bytes > layout.block_bytes
        counted = (
            _collapse_duplicates(docs)
            if self._folds
            else docs.withColumn("copies", lit(1).cast("long"))
        )
        self._docs = counted.withColumn("lot", row_hash())
        self._fan_out = layout.fan_out
        self._blocks = layout.blocks(size)
        self._shards = layout.shards(size)

    def each(
        self,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        responses: ShardResponses,
    ) -> DataFrame:
        """Apply ``func`` to each block and its responses (in key order). It must return one row per input row."""

        def apply_with_copies(
            _: int, block: pa.Table, block_responses: np.ndarray
        ) -> pa.Table:
            return func(block, block_responses).append_column("copies", block["copies"])

        result = self._visit(apply_with_copies, f"{schema}, copies long", responses)
        return _expand_duplicates(result) if self._folds else result.drop("copies")

    def ask(
        self,
        request: ShardRequest,
        prev_responses: ShardResponses | None = None,
        table: DataFrame | None = None,
    ) -> ShardResponses:
        """Query the shards. Blocks also get their ``prev_responses``, and shards their key range of ``table``."""
        request_route = ShuffleRoute(request.record, self._shards, self._fan_out)
        response_route = ShuffleRoute(request.reply, self._blocks, self._fan_out)

        def respond(messages: pa.Table, *rows: pa.Table) -> pa.Table:
            block_ids, records = request_route.receive(messages)
            with returning_memory():
                responses = request.answer(records.values, *rows).astype(
                    request.reply, copy=False
                )
            shard_id = messages["address"][0].as_py() if len(messages) else 0
            return response_route.send(
                shard_id, block_ids, RaggedArray(responses, records.bounds)
            )

        requests = self._visit(
            lambda block_id, *args: _send_to_shards(
                request_route, block_id, *request.ask(*args)
            ),
            MESSAGE_SCHEMA,
            prev_responses,
        )
        if table is None:
            return ShardResponses(
                _group_by_receiver(requests, request_route).applyInArrow(
                    lambda messages: respond(messages), MESSAGE_SCHEMA
                ),
                response_route,
            )
        shard_expr = shiftright(shiftrightunsigned("key", 32) * self._shards, 32)
        cogrouped = _group_by_receiver(requests, request_route).cogroup(
            _group_round_robin(
                table.withColumn("shard", shard_expr), "shard", self._shards
            )
        )
        return ShardResponses(
            cogrouped.applyInArrow(
                lambda messages, rows: respond(messages, rows), MESSAGE_SCHEMA
            ),
            response_route,
        )

    def look_up(
        self, extract_keys: Callable[[pa.Array], np.ndarray], counts: DataFrame
    ) -> ShardResponses:
        """Look up the ``count`` of each block's distinct keys in a :func:`count_keys` table, defaulting to 0."""

        def build_request(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys, _ = count_by_key(extract_keys(block["text"]))
            return keys, keys

        def look_up_counts(keys: np.ndarray, shard_counts: pa.Table) -> np.ndarray:
            indices = pd.Index(shard_counts["key"].to_numpy()).get_indexer(
                keys.view(np.int64)
            )
            return np.append(shard_counts["count"].to_numpy(), 0)[indices]

        return self.ask(
            ShardRequest(
                build_request, np.dtype("<u8"), look_up_counts, np.dtype("<i8")
            ),
            table=counts,
        )

    def _visit(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: ShardResponses | None,
    ) -> DataFrame:
        def process_block(
            key: tuple[pa.Scalar], block: pa.Table, *block_responses: np.ndarray
        ) -> pa.Table:
            with returning_memory():
                return func(key[0].as_py(), block.sort_by(_ROW_ORDER), *block_responses)

        columns = [col(name).alias(name) for name in self._docs.columns]
        with_block_id = self._docs.select(
            shiftright(col("lot") * self._blocks, 32).alias("block"), *columns
        )
        blocks = _group_round_robin(with_block_id, "block", self._blocks)
        if responses is None:
            return blocks.applyInArrow(
                lambda key, block: process_block(key, block), schema
            )
        route = responses.route
        return blocks.cogroup(_group_by_receiver(*responses)).applyInArrow(
            lambda key, block, messages: process_block(
                key, block, route.receive(messages)[1].values
            ),
            schema,
        )


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    size: CorpusSize,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return the exact ``count`` of every ``key`` that ``extract_keys`` finds in the texts. No text is shuffled."""
    route = ShuffleRoute(_KEY_COUNT_DTYPE, layout.shards(size), layout.fan_out)

    def build_messages(partial_counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        keys, counts = count_by_key(
            *map(np.concatenate, zip(*partial_counts, strict=True))
        )
        return _send_to_shards(
            route,
            TaskContext.get().partitionId(),
            keys,
            np.rec.fromarrays([keys, counts], dtype=_KEY_COUNT_DTYPE),
        )

    def count_partition(texts: Iterator[pa.Array]) -> Iterator[pa.Table]:
        partial_counts = []
        for chunk in texts:
            partial_counts.append(count_by_key(extract_keys(chunk)))
            if sum(len(keys) for keys, _ in partial_counts) >= _MAX_KEYS_PER_TASK:
                yield build_messages(partial_counts)
                partial_counts = []
        if partial_counts:
            yield build_messages(partial_counts)

    def merge_counts(messages: pa.Table) -> pa.Table:
        records = route.receive(messages)[1].values
        keys, counts = count_by_key(records["key"], records["count"])
        return pa.table({"key": keys.view(np.int64), "count": counts})

    return _group_by_receiver(
        summarize_partitions(docs, count_partition, MESSAGE_SCHEMA), route
    ).applyInArrow(merge_counts, "key long, count long")
