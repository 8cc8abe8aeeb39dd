"""Streaming loads for the bronze, silver and gold tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmart.frames import LazyTables
from tillmart.plans.bronze.deliveries import stage_deliveries
from tillmart.plans.gold.facts import LOOKUP_IDS, fact_order_items, key_columns
from tillmart.plans.incremental.orders import latest_orders
from tillmart.plans.silver.tables import clean_table
from tillmart.schemas import EXTRACTS
from tillmart.sources.buckets import KeyIndex
from tillmart.sources.layer import Layer, Version
from tillmart.sources.scratch import COMPRESSION, materialize
from tillmart.streaming.sink import LayerSink

CURRENT_ORDERS = "current_orders"


def land_deliveries(files: DataFrame, bronze: LayerSink) -> StreamingQuery:
    """Append each incoming file's valid records to its dataset's raw table, and quarantine the rest."""
    return bronze.write(
        files, "deliveries", lambda batch_df: stage_deliveries(batch_df, bronze.layer)
    )


def upsert_reviews(raw_reviews: DataFrame, silver: LayerSink) -> StreamingQuery:
    """Upsert one typed row per review using the batch deduplication rule, so a later row can replace a stored one."""
    table = EXTRACTS["order_reviews"]
    return silver.upsert(clean_table(raw_reviews, table), table.name, "review_id")


def upsert_orders(updates: DataFrame, silver: LayerSink) -> StreamingQuery:
    """Upsert the latest state of each changed order, ignoring stale updates that arrive out of order."""
    return silver.upsert(latest_orders(updates), CURRENT_ORDERS, "order_id")


def append_order_lines(raw_lines: DataFrame, gold: LayerSink) -> StreamingQuery:
    """Append order lines to the fact table, resolving keys against the orders and dimensions stored at that time.

    If silver has order items, lines are appended there in the same transaction so they survive a star schema reload.
    """
    silver = replace(
        gold, layer=Layer.of_warehouse(gold.layer.spark, gold.layer.root, "silver")
    )
    index_cache: dict[str, tuple[Version, KeyIndex]] = {}

    def get_index(table: str) -> KeyIndex:
        version = gold.layer.version(table)
        if table not in index_cache or index_cache[table][0] != version:
            index_cache[table] = version, KeyIndex(
                key_columns(gold.layer.read(table), table), LOOKUP_IDS[table]
            )
        return index_cache[table][1]

    def stage_batch(batch_df: DataFrame) -> list[Version]:
        lines = materialize(batch_df, compression=COMPRESSION)
        if silver.layer.version("order_items").load:
            silver.publish(silver.layer.stage_append("order_items", lines))
        lookup_tables = LazyTables(
            LOOKUP_IDS, lambda table: get_index(table).rows_for(lines)
        )
        return [
            gold.layer.stage_append(
                "fact_order_items", fact_order_items(lines, lookup_tables, source=lines)
            )
        ]

    return gold.write(
        clean_table(raw_lines, EXTRACTS["order_items"]), "fact_order_items", stage_batch
    )
