"""Measure and report queries that run on a warehouse or a directory of landed raw tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import LazyTables
from tillmart.plans.gold.load import store_star
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.reports import dashboard, measures, segments, trends
from tillmart.plans.segmentation.queries import get_segments
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.sources.layer import Layer


def _star_and_segments(
    spark: SparkSession, data_dir: str, whole: Collection[str] = ()
) -> tuple[LazyTables, DataFrame]:
    star = get_unresolved_star(spark, data_dir, whole)
    return star, get_segments(spark, data_dir, star)


def _measure(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    star = get_unresolved_star(spark, data_dir, whole=["customers"])
    slicers = ["purchase_month", "customer_state"]
    return measures.measures(star, slicers, with_lines=False).select(*slicers, name)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and snapshot once, then publish and audit the six dashboard tables built from them."""
    gold = Layer.temporary(spark, "gold")
    star = store_star(get_silver_tables(spark, data_dir), gold)
    return dashboard.refresh_dashboard(
        star, refresh_snapshot(star, gold), Layer.temporary(spark, "reports")
    )


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline measures over all facts."""
    return measures.overview(get_unresolved_star(spark, data_dir))


def report_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and revenue per customer segment."""
    return dashboard.revenue_by_segment(
        dashboard.segment_measures(*_star_and_segments(spark, data_dir))
    )


def report_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segments by customers, orders, revenue and average order value."""
    return dashboard.segment_table(
        dashboard.segment_measures(*_star_and_segments(spark, data_dir))
    )


def report_category_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue per product category, pivoted by segment."""
    return segments.category_matrix(*_star_and_segments(spark, data_dir))


def report_at_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers in the At Risk and Lost segments."""
    return segments.target_list(
        *_star_and_segments(spark, data_dir, whole=["customers"])
    )


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by item revenue for each segment."""
    return segments.top_products(*_star_and_segments(spark, data_dir))


def payment_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and average installments per segment and payment type."""
    return segments.payment_mix(*_star_and_segments(spark, data_dir))


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six measures for every combination of the month, state and segment slicers."""
    return measures.cube(*_star_and_segments(spark, data_dir, whole=["customers"]))


def measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures by each of year, quarter, weekday, customer city, seller, seller city and seller state."""
    slicers = ["year", "quarter", "day_name", "customer_city", *measures.SELLER_SLICERS]
    return measures.measures_by_each_slicer(
        get_unresolved_star(spark, data_dir, whole=["customers"]), slicers
    )


def measures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily measures excluding canceled orders, with rolling 7-day and cumulative revenue."""
    return trends.daily_measures(get_unresolved_star(spark, data_dir))


def order_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, approvals, deliveries, estimated deliveries and shipping deadlines per day."""
    return trends.daily_activity(get_unresolved_star(spark, data_dir, whole=["orders"]))


def measure_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by purchase month and customer state."""
    return _measure(spark, data_dir, "revenue")


def measure_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase month and customer state."""
    return _measure(spark, data_dir, "orders")


def measure_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with orders by purchase month and customer state."""
    return _measure(spark, data_dir, "customers")


def measure_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value by purchase month and customer state."""
    return _measure(spark, data_dir, "aov")


def measure_revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per purchasing customer by purchase month and customer state."""
    return _measure(spark, data_dir, "revenue_per_customer")


def measure_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and item revenue, including freight, by product category."""
    return segments.item_revenue_by_category(get_unresolved_star(spark, data_dir))
