"""Delivery and seller analyses, run on a directory of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.logistics import delivery, geography, sellers
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time, approval time and lateness by purchase month and customer state."""
    return delivery.delivery_performance(get_silver_tables(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by weeks of delay relative to the promised delivery date."""
    return delivery.ratings_by_delay(
        get_pruned_silver_tables(spark, data_dir, whole=["orders"])
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's item revenue, distinct customers, missed shipping deadlines and mean review score."""
    return sellers.scorecard(
        get_pruned_silver_tables(spark, data_dir, whole=["orders"])
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's p50, p90 and p99 delivery times."""
    return sellers.delivery_percentiles(get_silver_tables(spark, data_dir))


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location and state per zip prefix, so joins to fact tables do not fan out."""
    return geography.zip_locations(get_silver_tables(spark, data_dir)["geolocation"])


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight and delivery time by seller-to-customer distance, in bands of 250 km."""
    return geography.freight_by_distance(get_silver_tables(spark, data_dir))
