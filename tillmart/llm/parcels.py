"""Batching of small fixed-width records into shuffle rows.

A corpus has one record per word or window, and a Spark row for each would be several times the record's size.
Instead, a task packs all its records for one receiver into a single compressed row, a message. With very many
receivers, messages would shrink to single records, so they are addressed to receiver ranges and shuffled in stages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets, run_offsets

MESSAGE_SCHEMA = "address long, lane long, runs binary, records binary"

# Consecutive records with the same sender and receiver.
_RUN_DTYPE = np.dtype([("sender", "<i8"), ("receiver", "<i8"), ("size", "<i8")])


def _compress_records(records: np.ndarray) -> bytes:
    """Split records into byte planes and compress with zstd. Sorted and small integers compress well this way."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decompress_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(
        payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1), axis=1)
        .ravel()
        .view(dtype)
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records of one dtype to ``receivers`` numbered groups, using at most ``fan_out`` messages per sender."""

    record: np.dtype
    receivers: int
    fan_out: int

    def send(
        self, sender: int, receivers: np.ndarray, records: RaggedArray
    ) -> pa.Table:
        """Build the messages that route each list of records to its receiver. ``receivers`` must be sorted ascending."""
        runs = np.rec.fromarrays(
            [np.full(len(receivers), sender), receivers, records.sizes],
            dtype=_RUN_DTYPE,
        )
        return self._parcels(np.asarray(runs), records.values, sender, self._relays)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Reshuffle messages until each ``address`` identifies a single receiver."""
        for remaining_hops in reversed(range(self._relays)):
            messages = messages.groupBy("address", "lane").applyInArrow(
                self._relay(remaining_hops), MESSAGE_SCHEMA
            )
        return messages

    def receive(self, messages: pa.Table) -> tuple[np.ndarray, RaggedArray]:
        """Return the senders in ascending order, and each sender's records in their original order."""
        runs, records = self._open(messages)
        return runs["sender"], records

    @property
    def _relays(self) -> int:
        return max(math.ceil(math.log(self.receivers, self.fan_out)) - 1, 0)

    def _relay(self, remaining_hops: int):
        def relay(messages: pa.Table) -> pa.Table:
            runs, records = self._open(messages)
            return self._parcels(
                runs, records.values, messages["lane"][0].as_py(), remaining_hops
            )

        return relay

    def _parcels(
        self, runs: np.ndarray, records: np.ndarray, lane: int, remaining_hops: int
    ) -> pa.Table:
        """Pack runs into messages. Each hop splits addresses and merges lanes by the same factor to balance groups."""
        factor = math.ceil(self.receivers ** (1 / (self._relays + 1)))
        addresses = runs["receiver"] // factor**remaining_hops
        bounds = run_offsets(addresses)
        record_offsets = sizes_to_offsets(runs["size"])
        to_binary = partial(pa.array, type=pa.binary())
        return pa.table(
            {
                "address": addresses[bounds[:-1]],
                "lane": np.full(len(bounds) - 1, lane // factor),
                "runs": to_binary(
                    [
                        _compress_records(runs[start:end])
                        for start, end in pairwise(bounds)
                    ]
                ),
                "records": to_binary(
                    [
                        _compress_records(records[start:end])
                        for start, end in pairwise(record_offsets[bounds])
                    ]
                ),
            }
        )

    def _open(self, messages: pa.Table) -> tuple[np.ndarray, RaggedArray]:
        runs, records = (
            np.concatenate(
                [
                    np.empty(0, dtype),
                    *(
                        _decompress_records(payload.as_py(), dtype)
                        for payload in messages[column]
                    ),
                ]
            )
            for column, dtype in (("runs", _RUN_DTYPE), ("records", self.record))
        )
        order = np.lexsort((runs["sender"], runs["receiver"]))
        return runs[order], RaggedArray(records, sizes_to_offsets(runs["size"])).take(
            order
        )
