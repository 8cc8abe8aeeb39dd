"""Cohort retention and repurchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, median, month, trunc, year

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import total
from tillmart.functions.dates import days_between
from tillmart.operators.joins import attach_scalars
from tillmart.plans.relations import PERSON, as_of_date, valid_orders, with_person
from tillmart.plans.segmentation.metrics import paid_per_order


def cohort_retention(silver: LazyTables) -> DataFrame:
    """Compute monthly active buyers, retention, orders and revenue for each first-purchase month cohort."""
    orders = valid_orders(silver).join(
        paid_per_order(silver["order_payments"]), "order_id", "left"
    )
    person_months = (
        with_person(orders, silver)
        .groupBy(PERSON, trunc("purchase_date", "month").alias("month"))
        .agg(count("*").alias("orders"), F.sum("paid").alias("paid"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    activity = person_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_persons"),
        F.sum("orders").alias("orders"),
        total("paid").alias("revenue"),
    )
    # Everyone is active in their first month, so a cohort's size equals its maximum active count.
    stats = activity.withColumn(
        "cohort_size", F.max("active_persons").over(Window.partitionBy("cohort_month"))
    )
    retention = (col("active_persons") / col("cohort_size")).alias("retention")
    return stats.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_persons",
        retention,
        "orders",
        "revenue",
    )


def repurchase_intervals(silver: LazyTables) -> DataFrame:
    """Summarize each repeat buyer's gaps between purchase dates, flagging those whose recency exceeds the longest.

    Orders are deduplicated by person and date first, so even a reseller's window has at most one row per day.
    """
    purchase_dates = (
        with_person(valid_orders(silver), silver)
        .select(PERSON, "purchase_date")
        .distinct()
    )
    previous_date = lag("purchase_date").over(
        Window.partitionBy(PERSON).orderBy("purchase_date")
    )
    gaps = purchase_dates.withColumn(
        "gap", days_between(previous_date, "purchase_date")
    ).where(isnotnull("gap"))
    gap_stats = gaps.groupBy(PERSON).agg(
        (count("*") + 1).cast("int").alias("purchase_days"),
        F.min("gap").alias("min_gap_days"),
        median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max("purchase_date").alias("last_day"),
    )
    return (
        attach_scalars(gap_stats, as_of_date(silver))
        .withColumn("recency_days", days_between("last_day", "as_of_date"))
        .withColumn("overdue", col("recency_days") > col("max_gap_days"))
        .drop("last_day", "as_of_date")
    )
