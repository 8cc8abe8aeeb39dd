"""Entry points for running data quality checks, together or individually, on a directory of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.quality import checks, findings, profiles
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables
from tillmart.sources.landed import read_raw_tables
from tillmart.sources.layer import Layer


def _row_checks(
    spark: SparkSession, data_dir: str, table: str, *check_names: str
) -> DataFrame:
    return checks.row_checks(get_silver_tables(spark, data_dir), table).select(
        *check_names
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks, write the report and its three detail tables, and return the 34 metrics."""
    silver = get_pruned_silver_tables(spark, data_dir, whole=["customers", "orders"])
    return checks.run_quality_checks(silver, Layer.temporary(spark, "quality"))


def dq_item_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 outlier order lines by price and freight."""
    return checks.item_outliers(get_silver_tables(spark, data_dir)["order_items"])


def dq_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, most frequent first."""
    return checks.status_domain(get_pruned_silver_tables(spark, data_dir)["orders"])


def dq_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per score, including null and out-of-range scores."""
    return checks.review_scores(
        get_pruned_silver_tables(spark, data_dir)["order_reviews"]
    )


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing parent keys for all six orphan checks."""
    return findings.orphans(get_pruned_silver_tables(spark, data_dir))


def dq_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with out-of-sequence timestamps and the size of each violation in seconds."""
    return findings.timeline_violations(get_silver_tables(spark, data_dir)["orders"])


def dq_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line totals, including freight, against payments for each order."""
    return findings.order_reconciliation(get_silver_tables(spark, data_dir))


def dq_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that are cast to null in each non-string column."""
    return profiles.conversion_failures(read_raw_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts, maximum length and approximate distinct count for every raw column."""
    return profiles.column_profile(read_raw_tables(spark, data_dir))


def dq_bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return checks.row_counts(read_raw_tables(spark, data_dir))


def dq_silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver table."""
    return checks.row_counts(get_silver_tables(spark, data_dir))


def dq_dup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated customer IDs."""
    return checks.duplicate_check(get_silver_tables(spark, data_dir), "dup_customers")


def dq_dup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated order IDs."""
    return checks.duplicate_check(get_silver_tables(spark, data_dir), "dup_orders")


def dq_dup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated product IDs."""
    return checks.duplicate_check(get_silver_tables(spark, data_dir), "dup_products")


def dq_dup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line numbers that are duplicated within an order."""
    return checks.duplicate_check(get_silver_tables(spark, data_dir), "dup_order_items")


def dq_orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines that reference a nonexistent order."""
    return checks.orphan_checks(
        get_silver_tables(spark, data_dir), "orders", "orphan_order_items"
    )


def dq_orphan_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that reference a nonexistent customer."""
    return checks.orphan_checks(
        get_pruned_silver_tables(spark, data_dir),
        "customers",
        "orphan_orders_customers",
    )


def dq_orphan_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines that reference a nonexistent product."""
    return checks.orphan_checks(
        get_silver_tables(spark, data_dir), "products", "orphan_items_products"
    )


def dq_orphan_items_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines that reference a nonexistent seller."""
    return checks.orphan_checks(
        get_silver_tables(spark, data_dir), "sellers", "orphan_items_sellers"
    )


def dq_orphan_payments_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments that reference a nonexistent order."""
    return checks.orphan_checks(
        get_silver_tables(spark, data_dir), "orders", "orphan_payments_orders"
    )


def dq_orphan_reviews_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews that reference a nonexistent order."""
    return checks.orphan_checks(
        get_pruned_silver_tables(spark, data_dir), "orders", "orphan_reviews_orders"
    )


def dq_customer_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null customer IDs, person IDs and states in customers."""
    check_names = ("null_customer_id", "null_customer_unique_id", "null_customer_state")
    return _row_checks(spark, data_dir, "customers", *check_names)


def dq_order_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null order IDs, customer IDs and purchase timestamps in orders."""
    return _row_checks(
        spark,
        data_dir,
        "orders",
        "null_order_id",
        "null_order_customer_id",
        "null_purchase_ts",
    )


def dq_item_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null order IDs, line numbers, product IDs and seller IDs in order lines."""
    check_names = (
        "null_item_order_id",
        "null_item_id",
        "null_product_id",
        "null_seller_id",
    )
    return _row_checks(spark, data_dir, "order_items", *check_names)


def dq_approved_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders approved before they were placed."""
    return _row_checks(spark, data_dir, "orders", "approved_before_purchase")


def dq_customer_delivered_before_carrier(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count orders delivered to the customer before the carrier received them."""
    return _row_checks(spark, data_dir, "orders", "customer_delivered_before_carrier")


def dq_delivered_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders delivered before they were placed."""
    return _row_checks(spark, data_dir, "orders", "delivered_before_purchase")


def dq_estimated_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose estimated delivery date precedes the purchase."""
    return _row_checks(spark, data_dir, "orders", "estimated_before_purchase")


def dq_item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null prices, negative prices and negative freight values in order lines."""
    return _row_checks(
        spark,
        data_dir,
        "order_items",
        "null_price",
        "negative_price",
        "negative_freight",
    )


def dq_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and negative payment values."""
    return _row_checks(
        spark,
        data_dir,
        "order_payments",
        "null_payment_value",
        "negative_payment_value",
    )


def dq_total_items_plus_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price and freight over all order lines. The result should be close to the payments total."""
    return _row_checks(spark, data_dir, "order_items", "total_items_plus_freight")


def dq_total_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all payments. The result should be close to the order lines total."""
    return _row_checks(spark, data_dir, "order_payments", "total_payments")


def dq_null_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with a missing or unparseable score."""
    return _row_checks(spark, data_dir, "order_reviews", "null_review_score")


def dq_invalid_lat_lng(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocation rows with an out-of-range latitude or longitude."""
    return _row_checks(spark, data_dir, "geolocation", "invalid_lat_lng")


def dq_null_geo_zip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocation rows with a null zip code prefix."""
    return _row_checks(spark, data_dir, "geolocation", "null_geo_zip_prefix")
