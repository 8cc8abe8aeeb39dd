"""Summary statistics for the segmentation snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    first,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tillmart.functions.arithmetic import MONEY, MONEY_TOTAL, zero_if_null
from tillmart.functions.dates import date_literal
from tillmart.operators.joins import attach_scalars
from tillmart.operators.ranking import POSITION, add_running_totals, sort_into_blocks
from tillmart.plans.segmentation.metrics import METRICS
from tillmart.plans.segmentation.scoring import SCORES


def get_segment_distribution(snapshots: DataFrame, on: date | None = None) -> DataFrame:
    """Count customers per segment, ranked largest first, for the snapshot date ``on`` (default: the latest)."""
    filtered = (
        snapshots.where(col("snapshot_date") == date_literal(on)) if on else snapshots
    )
    segment_counts = filtered.groupBy("segment_name", "snapshot_date").agg(
        count("*").alias("customers")
    )
    # The unpartitioned window only sorts one row per segment and snapshot date.
    window = Window.orderBy(desc("snapshot_date"), desc("customers"), "segment_name")
    window_columns = {
        POSITION: row_number().over(window),
        "latest": first("snapshot_date").over(window),
    }
    return (
        segment_counts.withColumns(window_columns)
        .where(col("snapshot_date") == col("latest"))
        .drop("latest")
    )


def compute_score_bounds(snapshot: DataFrame) -> DataFrame:
    """Return the customer count and value range for each metric and score.

    ``split_customers`` counts the customers whose metric value also appears under another score.
    """
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(score).alias("score"),
            col(value).cast(MONEY).alias("value"),
        )
        for metric, score, value in zip(
            ("recency", "frequency", "monetary"), SCORES, METRICS
        )
    ]
    value_counts = (
        snapshot.select(inline(array(*metric_structs)))
        .groupBy("metric", "score", "value")
        .count()
    )
    value_counts = value_counts.withColumn(
        "is_split", count("*").over(Window.partitionBy("metric", "value")) > 1
    )
    return value_counts.groupBy("metric", "score").agg(
        F.sum("count").alias("customers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(when(col("is_split"), col("count")).otherwise(0)).alias(
            "split_customers"
        ),
    )


def compute_revenue_concentration(totals: DataFrame) -> DataFrame:
    """Rank customers by descending monetary value, with the running total and its share of the grand total."""
    customer_values = totals.select(
        "customer_id", zero_if_null("monetary_value").alias("monetary_value")
    )
    blocks = sort_into_blocks(customer_values, [desc("monetary_value"), "customer_id"])
    sum_exprs = {POSITION: lit(1), "running_value": col("monetary_value")}
    running_totals = add_running_totals(blocks, sum_exprs, "_block", ["_serial"])
    return attach_scalars(
        running_totals, blocks.agg(F.sum("monetary_value").alias("whole"))
    ).select(
        *customer_values.columns,
        POSITION,
        col("running_value").cast(MONEY_TOTAL),
        try_divide(
            col("running_value").cast("double"), col("whole").cast("double")
        ).alias("running_share"),
    )
