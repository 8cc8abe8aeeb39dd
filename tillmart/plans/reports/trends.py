"""Daily trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    when,
    year,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, zero_if_null
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.calendar import date_spine
from tillmart.operators.ranking import add_running_totals
from tillmart.plans.gold.dimensions import purchase_date_range
from tillmart.plans.reports.measures import measures
from tillmart.sources.scratch import materialize

_ORDER_ROLES = {
    "purchase_date_key": "purchased",
    "approved_date_key": "approved",
    "delivered_customer_date_key": "delivered",
    "estimated_delivery_date_key": "promised",
}


def daily_measures(star: LazyTables) -> DataFrame:
    """Compute daily measures for valid orders, filling date gaps and adding rolling 7-day and cumulative revenue."""
    daily_totals = materialize(measures(star, ["purchase_date"], valid_only=True))
    exploded = daily_totals.select("*", explode(lit(list(range(7)))).alias("offset"))
    rolling_groups = exploded.groupBy(
        date_add("purchase_date", col("offset")).alias("purchase_date")
    )

    gap_filled = (
        date_spine(purchase_date_range(star["fact_orders"], fallback=None))
        .select(col("date").alias("purchase_date"), year("date").alias("year"))
        .join(daily_totals, "purchase_date", "left")
        .join(
            rolling_groups.agg(F.sum("revenue").alias("revenue_7d")),
            "purchase_date",
            "left",
        )
    )
    running_totals = add_running_totals(
        gap_filled, {"revenue_to_date": col("revenue")}, "year", ["purchase_date"]
    )
    return running_totals.select(
        "purchase_date",
        *[
            zero_if_null(name).alias(name)
            for name in ("orders", "customers", "revenue", "item_revenue")
        ],
        "aov",
        *[
            zero_if_null(name).cast(MONEY_TOTAL).alias(name)
            for name in ("revenue_7d", "revenue_to_date")
        ],
    )


def daily_activity(star: LazyTables) -> DataFrame:
    """Count events per day for each of the date dimension's five roles.

    The dimension covers only the purchase date range. Later dates are kept, with ``in_calendar`` set to false.
    """
    roles = list(_ORDER_ROLES.values())
    order_events = (
        star["fact_orders"]
        .withColumnsRenamed(_ORDER_ROLES)
        .unpivot([], roles, "role", "date_key")
    )
    line_events = star["fact_order_items"].select(
        lit("lines_due"), "ship_limit_date_key"
    )
    counts = {
        role: count(when(col("role") == role, col("date_key")))
        for role in [*roles, "lines_due"]
    }
    # Drop null dates by their zero counts. A date_key filter would be pushed down and parse the raw strings again.
    daily_counts = (
        order_events.union(line_events)
        .groupBy("date_key")
        .agg(*alias_columns(counts))
        .where(greatest(*counts) > 0)
    )
    calendar = star["dim_date"].select("date_key", lit(True).alias("in_calendar"))
    return daily_counts.join(calendar, "date_key", "left").fillna(
        {"in_calendar": False}
    )
