"""Seller performance. Lines are pre-aggregated by order and seller to avoid skew from large sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import zero_if_null, total
from tillmart.functions.orders import delivery_days, line_total
from tillmart.operators.quantiles import histogram_percentiles
from tillmart.plans.logistics.delivery import mean_rating, ratings_per_order
from tillmart.plans.relations import by_customer, join_order_lines, valid_orders


def scorecard(silver: LazyTables) -> DataFrame:
    """Compute each seller's sales, distinct customers, missed shipping deadlines and mean rating over valid orders."""
    orders_with_ratings = valid_orders(silver).join(
        ratings_per_order(silver["order_reviews"]), "order_id", "left"
    )
    customers = silver["customers"].select(
        "customer_id", col("customer_id").alias("buyer")
    )
    order_columns = ["order_id", "buyer", "ratings", "stars"]
    orders = by_customer(orders_with_ratings, customers, silver).select(
        *order_columns, "order_delivered_carrier_date"
    )

    lines = (
        silver["order_items"]
        .where(isnotnull("seller_id"))
        .withColumn("line_total", line_total())
    )
    is_late = col("order_delivered_carrier_date") > col("shipping_limit_date")
    seller_orders = (
        join_order_lines(orders, lines, silver)
        .groupBy("seller_id", *order_columns)
        .agg(
            count("*").alias("units"),
            F.sum("line_total").alias("sold"),
            count_if(is_late).alias("late"),
        )
    )
    aggregations = {
        "units": F.sum("units"),
        "orders": count("*"),
        "customers": count_distinct("buyer"),
        "item_revenue": total("sold"),
        "late_handovers": F.sum("late"),
    }
    seller_metrics = seller_orders.groupBy("seller_id").agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        mean_rating().alias("avg_review_score"),
    )
    all_sellers = (
        silver["sellers"].select("seller_id").join(seller_metrics, "seller_id", "left")
    )
    return all_sellers.withColumns({name: zero_if_null(name) for name in aggregations})


def delivery_percentiles(silver: LazyTables) -> DataFrame:
    """Compute each seller's p50, p90 and p99 delivery days over order lines.

    Integer day counts have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    delivery_times = (
        valid_orders(silver)
        .select("order_id", delivery_days().alias("days"))
        .where(col("days") >= 0)
    )
    lines = silver["order_items"].select("order_id", "seller_id", lit(1).alias("units"))
    delivered_lines = join_order_lines(delivery_times, lines, silver)
    percentile_levels = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    percentiles = histogram_percentiles(
        delivered_lines, ["seller_id"], "days", "units", percentile_levels
    )
    return percentiles.join(silver["sellers"].select("seller_id"), "seller_id")
