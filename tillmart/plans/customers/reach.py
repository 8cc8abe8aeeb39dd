"""Approximate distinct customer counts for any slice of categories and months, from small stored sketches.

Distinct counts are not additive, but HyperLogLog (HLL) sketches can be merged. Order lines are therefore scanned
once, and every rollup is computed from one sketch per category and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from tillmart.frames import LazyTables
from tillmart.plans.quality.profiles import SKETCH_BITS
from tillmart.plans.relations import (
    by_customer,
    categorized_lines,
    join_order_lines,
    valid_orders,
)

SKETCHES = "customer_sketches"


def customer_sketches(silver: LazyTables) -> DataFrame:
    """Aggregate known customers' valid orders into a line count and customer sketch per category and purchase month."""
    month = trunc("purchase_date", "month").alias("purchase_month")
    orders = valid_orders(silver).select("order_id", "customer_id", month)
    matched_orders = by_customer(
        orders, silver["customers"].select("customer_id"), silver, "inner"
    )
    buyers = matched_orders.select(
        "order_id", "purchase_month", xxhash64("customer_id").alias("buyer")
    )
    lines = join_order_lines(buyers, categorized_lines(silver, "left"), silver)
    return lines.groupBy("category", "purchase_month").agg(
        count("*").alias("units"), hll_sketch_agg("buyer", SKETCH_BITS).alias("sketch")
    )


def customers_by_slice(sketches: DataFrame) -> DataFrame:
    """Estimate customers by category and month (``rollup_level`` 0), category (1), month (2) and overall (3)."""
    cube = sketches.cube("category", "purchase_month").agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )
    return cube.select(
        "rollup_level", "category", "purchase_month", "units", "approx_customers"
    )
