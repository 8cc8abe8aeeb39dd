"""A streaming sink that writes to a layer with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.session import overriding
from tillmart.sources.layer import Layer, Version
from tillmart.sources.scratch import scratch_scope

# State keys never expire, so use RocksDB to keep state off the heap. Explicit session settings take precedence.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LayerSink:
    """A sink that writes streams to a layer every ``interval``, or with the ``availableNow`` trigger if unset.

    Each micro-batch's tables are published atomically with its batch ID. When Spark replays the last batch after
    a crash, the ID shows whether it was already committed. Checkpoints are stored inside the layer so that they
    stay with the tables they describe. Small files are compacted every ``compact_after`` batches.
    ``state_partitions`` is fixed when a query first starts and defaults to the number of shuffle partitions.
    """

    layer: Layer
    interval: str | None = None
    compact_after: int = 64
    state_partitions: int | None = None

    def write(
        self,
        rows: DataFrame,
        name: str,
        stage_fn: Callable[[DataFrame], Sequence[Version]],
    ) -> StreamingQuery:
        """Start a query that stages each micro-batch's new or updated rows with ``stage_fn`` and publishes them."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit_key = f"stream {name} {batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            if batch_id <= self.layer.notes().get(commit_key, -1):
                # Consume the replayed batch anyway: Spark only commits its state as the rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(batch_df.sparkSession), self.layer.transaction():
                self.publish(*stage_fn(batch_df), notes={commit_key: batch_id})

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            key: rows.sparkSession.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts, so a temporary override is enough.
        with overriding(rows.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.layer.path}/_streams/{name}")

    def publish(self, *versions: Version, notes: dict | None = None) -> None:
        """Publish a micro-batch's tables, compacting each table's recent loads every ``compact_after`` batches."""
        self.layer.publish(*versions, notes=notes)
        for version in versions:
            counter_key = f"batches of {version.table}"
            batch_count = self.layer.notes().get(counter_key, 0) + 1
            self.layer.publish(notes={counter_key: batch_count})
            if (
                batch_count % self.compact_after == 0
                and len(version.load_folders()) > 1
            ):
                self.layer.merge_recent(version.table, self.compact_after)

    def upsert(
        self, rows: DataFrame, table: str, key: str, removed: Column | None = None
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the keys that change in each micro-batch."""
        return self.write(
            rows,
            table,
            lambda batch_df: [self.layer.stage_changes(table, batch_df, key, removed)],
        )

    def accumulate(
        self,
        rows: DataFrame,
        table: str,
        key: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Add each micro-batch's aggregates to a table of running totals by date or another low-cardinality key."""

        def stage_batch(batch_df: DataFrame) -> list[Version]:
            totals, current_version = aggregate_fn(batch_df), self.layer.version(table)
            if current_version.load:
                sums = [
                    F.sum(name).alias(name) for name in totals.columns if name != key
                ]
                totals = (
                    totals.unionByName(self.layer.open(current_version))
                    .groupBy(key)
                    .agg(*sums)
                )
            return [self.layer.stage(table, totals)]

        return self.write(rows, table, stage_batch)
