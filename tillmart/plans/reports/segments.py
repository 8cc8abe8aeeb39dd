"""Product and payment reports by segment. Rows that match no scored customer are grouped under a null segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lower, when

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import total
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import POSITION, top_k
from tillmart.plans.gold.star import is_resolved, get_join_key
from tillmart.plans.segmentation.metrics import METRICS
from tillmart.plans.segmentation.scoring import SEGMENTS

# Segments targeted by win-back campaigns.
TARGET_SEGMENTS = ("At Risk", "Lost")


def _with_segment(star: LazyTables, fact_name: str, snapshot: DataFrame) -> DataFrame:
    """Enrich each fact row with the segment of the customer who placed the order."""
    join_key = get_join_key("customer", star[fact_name], snapshot)
    segments = snapshot.select(join_key, "segment_name")
    if is_resolved(star):
        return lookup_join(
            star[fact_name], segments, join_key, source=star.source(fact_name)
        )
    order_segments = lookup_join(
        star["fact_orders"],
        segments,
        "customer_id",
        "inner",
        star.source("fact_orders"),
    )
    return lookup_join(
        star[fact_name],
        order_segments.select("order_id", "segment_name"),
        "order_id",
        source=star.source(fact_name),
    )


def _with_product(sales: DataFrame, star: LazyTables, how: str) -> DataFrame:
    """Join product sales to the product dimension for ``product_id`` and ``category``."""
    products = star["dim_product"].withColumnRenamed(
        "product_category_english", "category"
    )
    return sales.join(products, get_join_key("product", sales), how)


def _product_sales(lines: DataFrame, *group_keys: str) -> DataFrame:
    product_key = get_join_key("product", lines)
    return lines.groupBy(product_key, *group_keys).agg(
        count("*").alias("units"), total("line_total").alias("item_revenue")
    )


def _product_sales_by_segment(star: LazyTables, snapshot: DataFrame) -> DataFrame:
    return _product_sales(
        _with_segment(star, "fact_order_items", snapshot), "segment_name"
    )


def item_revenue_by_category(star: LazyTables) -> DataFrame:
    """Sum units and item revenue per category from order lines, since payments cannot be split by product."""
    sales = _with_product(_product_sales(star["fact_order_items"]), star, "left")
    return sales.groupBy("category").agg(
        F.sum("units").alias("units"), total("item_revenue").alias("item_revenue")
    )


def category_matrix(
    star: LazyTables, snapshot: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Pivot item revenue to one row per category and one column per segment. Cells with no order lines are null."""
    sales = _with_product(_product_sales_by_segment(star, snapshot), star, "left")
    segment_by_column = {
        **{name.lower().replace(" ", "_"): name for name in segments},
        "unsegmented": None,
    }
    pivot_columns = [
        F.sum(when(col("segment_name").eqNullSafe(name), col("item_revenue"))).alias(
            column
        )
        for column, name in segment_by_column.items()
    ]
    return sales.groupBy("category").agg(
        *pivot_columns, total("item_revenue").alias("item_revenue")
    )


def top_products(star: LazyTables, snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by item revenue for each segment, excluding unknown products."""
    sales = _with_product(_product_sales_by_segment(star, snapshot), star, "inner")
    ranked = top_k(
        sales, [desc("item_revenue"), "product_id"], k, within=["segment_name"]
    )
    return ranked.select(
        "segment_name", POSITION, "product_id", "category", "units", "item_revenue"
    )


def payment_mix(star: LazyTables, snapshot: DataFrame) -> DataFrame:
    """Aggregate payments, orders, revenue and average installments by segment and payment type."""
    payments = _with_segment(star, "fact_payments", snapshot)
    return payments.groupBy(
        "segment_name", lower("payment_type").alias("payment_type")
    ).agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("orders"),
        total("payment_value").alias("revenue"),
        avg("payment_installments").alias("avg_installments"),
    )


def target_list(
    star: LazyTables, snapshot: DataFrame, segments: Sequence[str] = TARGET_SEGMENTS
) -> DataFrame:
    """Return all customers in the given segments with their location and RFM metrics."""
    customer_columns = [
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    ]
    join_key = get_join_key(
        "customer", star["dim_customer"], star["fact_orders"], snapshot
    )
    targets = snapshot.where(col("segment_name").isin(*segments)).select(
        join_key, "segment_name", *METRICS
    )
    return (
        star["dim_customer"]
        .join(targets, join_key)
        .select(*customer_columns, "segment_name", *METRICS)
    )
