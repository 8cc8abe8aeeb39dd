"""Counts, totals and rankings over individual silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnotnull

from tillmart.functions import orders as terms
from tillmart.functions.arithmetic import total
from tillmart.operators import ranking
from tillmart.operators.aggregates import (
    find_duplicate_keys,
    union_with_label,
    value_counts,
)
from tillmart.operators.calendar import date_spine
from tillmart.plans.gold import dimensions
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders and valid orders."""
    orders = get_pruned_silver_tables(spark, data_dir)["orders"]
    return orders.agg(
        count("*").alias("orders"), count_if(terms.is_valid()).alias("valid_orders")
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reached each funnel stage, were late or were canceled, in a single scan."""
    stage_conditions = {
        "placed": isnotnull("order_purchase_timestamp"),
        "approved": isnotnull("order_approved_at"),
        "shipped": isnotnull("order_delivered_carrier_date"),
        "delivered": isnotnull("order_delivered_customer_date"),
        "late": terms.delay_days() > 0,
        "canceled": terms.is_canceled(),
    }
    counts = [
        count_if(condition).alias(name) for name, condition in stage_conditions.items()
    ]
    return get_silver_tables(spark, data_dir)["orders"].agg(*counts)


def line_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price, freight and line total across all order lines."""
    lines = get_unresolved_star(spark, data_dir)["fact_order_items"]
    return lines.agg(
        *[total(name).alias(name) for name in ("price", "freight_value", "line_total")]
    )


def purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase dates, which bound the date dimension."""
    return dimensions.purchase_date_range(
        get_unresolved_star(spark, data_dir)["fact_orders"]
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine from the first purchase date to the last."""
    return date_spine(purchase_span(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a purchase date per day of the week, pre-aggregating by date before joining ``dim_date``."""
    star = get_unresolved_star(spark, data_dir)
    daily_counts = value_counts(
        star["fact_orders"], col("purchase_date_key").alias("date_key")
    )
    joined = daily_counts.join(star["dim_date"], "date_key")
    return joined.groupBy("day_of_week", "day_name").agg(F.sum("cnt").alias("orders"))


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per type, case-sensitively, to expose inconsistent casing."""
    return value_counts(
        get_silver_tables(spark, data_dir)["order_payments"], "payment_type"
    )


def duplicate_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line numbers that occur more than once within an order."""
    return find_duplicate_keys(
        get_silver_tables(spark, data_dir)["order_items"], ["order_id", "order_item_id"]
    )


def product_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by product ID: latest shipping limit, distinct order count and item revenue."""
    return (
        get_silver_tables(spark, data_dir)["order_items"]
        .groupBy("product_id")
        .agg(
            F.max("shipping_limit_date").alias("last_shipping_limit"),
            count_distinct("order_id").alias("orders"),
            total(terms.line_total()).alias("item_revenue"),
        )
    )


def global_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all order lines by line total and assign exact quintiles, regardless of the number of ties."""
    lines = get_unresolved_star(spark, data_dir)["fact_order_items"].select(
        "order_id", "order_item_id", "line_total"
    )
    ranked = ranking.global_ntile(
        lines, [desc("line_total"), "order_id", "order_item_id"]
    )
    return ranked.select(ranking.POSITION, *lines.columns, "tile")


def orders_by_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a row number by purchase timestamp, nulls first."""
    orders = get_silver_tables(spark, data_dir)["orders"].select(
        "order_id", "order_purchase_timestamp"
    )
    return ranking.add_position(orders, ["order_purchase_timestamp", "order_id"])


def largest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest payments."""
    payments = get_silver_tables(spark, data_dir)["order_payments"].select(
        "order_id", "payment_sequential", "payment_value"
    )
    return ranking.top_k(
        payments, [desc("payment_value"), "order_id", "payment_sequential"], 20
    )


def all_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer and seller addresses, with a ``party`` column identifying each row's source."""
    silver = get_silver_tables(spark, data_dir)

    def select_addresses(party: str) -> DataFrame:
        address_columns = [
            col(f"{party}_{name}").alias(name)
            for name in ("zip_code_prefix", "city", "state")
        ]
        return silver[f"{party}s"].select(
            col(f"{party}_id").alias("party_id"), *address_columns
        )

    return union_with_label(
        {party: select_addresses(party) for party in ("customer", "seller")}, "party"
    )
