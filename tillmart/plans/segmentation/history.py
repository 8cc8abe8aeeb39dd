"""Historical segment snapshots, recomputed from current order statuses and payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, inline, struct, when

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import zero_if_null, total
from tillmart.functions.dates import date_literal
from tillmart.operators.aggregates import alias_columns
from tillmart.plans.segmentation.metrics import (
    METRICS,
    add_metrics,
    get_snapshot_date,
    purchase_totals,
    purchases,
)
from tillmart.plans.segmentation.scoring import SCORES, segment
from tillmart.sources.layer import Layer

HISTORY = "customer_segmentation_history"
_QUARTER_ENDS = ((3, 31), (6, 30), (9, 30), (12, 31))


def quarter_ends(until: date | None, count: int) -> list[date]:
    """Return the last ``count`` quarter-end dates on or before ``until``, oldest first."""
    years = (
        range(max(until.year - count, date.min.year), until.year + 1) if until else ()
    )
    end_dates = [
        date(year, month, day) for year in years for month, day in _QUARTER_ENDS
    ]
    return [end_date for end_date in end_dates if end_date <= until][-count:]


def segments_as_of(
    star: LazyTables, snapshot_dates: Sequence[Column], best_score: int = 1
) -> DataFrame:
    """Compute segments for a small set of snapshot dates, ranking only customers with a purchase by each date.

    All dates share a single scan of the orders and a single sort.
    """
    snapshot_dates = snapshot_dates or [date_literal(None)]
    aggregates = [
        struct(day.alias("snapshot_date"), *alias_columns(purchase_totals(until=day)))
        for day in snapshot_dates
    ]
    accounts = (
        purchases(star).groupBy("customer_id").agg(array(*aggregates).alias("days"))
    )
    known_customers = accounts.join(
        star["dim_customer"].select("customer_id"), "customer_id"
    )
    totals = known_customers.select("customer_id", inline("days")).where(
        col("frequency_orders") > 0
    )
    return segment(add_metrics(totals), best_score=best_score)


def backfill_history(
    star: LazyTables, gold: Layer, snapshot_dates: Sequence[date], best_score: int = 1
) -> DataFrame:
    """Backfill and return the history table, overwriting only the partitions for ``snapshot_dates``."""
    segments = segments_as_of(
        star, [date_literal(day) for day in set(snapshot_dates)], best_score
    )
    snapshots = segments.select(
        "snapshot_date", "customer_id", *METRICS, *SCORES, "rfm_code", "segment_name"
    )
    gold.publish(
        gold.stage_partitions(HISTORY, snapshots, "snapshot_date", snapshot_dates)
    )
    return gold.read(HISTORY)


def backfill_quarters(
    star: LazyTables, gold: Layer, num_quarters: int = 8, best_score: int = 1
) -> DataFrame:
    """Run :func:`backfill_history` for the last ``num_quarters`` quarter ends up to the as-of date."""
    return backfill_history(
        star,
        gold,
        quarter_ends(get_snapshot_date(star).first()[0], num_quarters),
        best_score,
    )


def migration(
    star: LazyTables, lookback_days: int = 90, best_score: int = 1
) -> DataFrame:
    """Return the customer count and change in monetary value for each segment transition in the lookback period."""
    as_of_date = date_literal(get_snapshot_date(star).first()[0])
    is_current = col("snapshot_date") == as_of_date
    monetary_value = zero_if_null("monetary_value")
    snapshots = segments_as_of(
        star, [date_sub(as_of_date, lookback_days), as_of_date], best_score
    )
    transitions = snapshots.groupBy("customer_id").agg(
        F.max(when(~is_current, col("segment_name"))).alias("from_segment"),
        F.max(when(is_current, col("segment_name"))).alias("to_segment"),
        F.sum(when(is_current, monetary_value).otherwise(-monetary_value)).alias(
            "change"
        ),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customers"), total("change").alias("monetary_change")
    )
