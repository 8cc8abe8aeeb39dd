"""Streaming data quality monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.orders import seconds_early
from tillmart.operators.aggregates import alias_columns
from tillmart.plans.gold.amounts import amounts_per_order
from tillmart.plans.quality.findings import with_difference
from tillmart.plans.silver.tables import clean_table, convert_columns
from tillmart.schemas import EXTRACTS
from tillmart.streaming.sink import LayerSink

UNBALANCED_ORDERS = "unbalanced_orders"
UPDATE_QUALITY = "update_quality"


def monitor_order_balances(
    raw_lines: DataFrame, raw_payments: DataFrame, sink: LayerSink
) -> StreamingQuery:
    """Maintain a table of orders whose line and payment totals differ, deleting each order once it reconciles.

    A running sum per order avoids a stream-stream join, which would have to keep every row in state.
    """
    lines = clean_table(raw_lines, EXTRACTS["order_items"])
    payments = clean_table(raw_payments, EXTRACTS["order_payments"])
    balances = with_difference(
        amounts_per_order(lines, payments).select(
            "order_id", "items_total", "payments_total"
        )
    )
    return sink.upsert(
        balances, UNBALANCED_ORDERS, "order_id", removed=col("difference") == 0
    )


def monitor_update_quality(
    updates: DataFrame, sink: LayerSink, late_after_hours: int = 24
) -> StreamingQuery:
    """Maintain daily counts of order updates and their data quality issues, deduplicating redelivered updates."""
    checks = {
        "late_updates": col("received_at") - col("changed_at")
        > make_dt_interval(hours=lit(late_after_hours)),
        "null_order_id": isnull("order_id"),
        "null_customer_id": isnull("customer_id"),
        "null_purchase_ts": isnull("order_purchase_timestamp"),
        "bad_timelines": greatest(*seconds_early().values()) > 0,
    }
    typed = convert_columns(
        updates, EXTRACTS["orders"], keep=["update_id", "changed_at", "received_at"]
    )
    flagged = typed.select(
        "update_id",
        col("changed_at").cast("date").alias("change_date"),
        *alias_columns(checks),
    )

    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp() is
    # constant within a micro-batch, so an update is new if and only if it has a single batch_time.
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated = (
        flagged.withColumn("batch_time", current_timestamp())
        .groupBy("update_id")
        .agg(
            is_new.alias("is_new"),
            *[F.max(name).alias(name) for name in ["change_date", *checks]],
        )
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts = [count_if(name).alias(name) for name in checks]
        return (
            batch_df.where("is_new")
            .groupBy("change_date")
            .agg(count("*").alias("updates"), *counts)
        )

    return sink.accumulate(deduplicated, UPDATE_QUALITY, "change_date", aggregate_batch)
