"""Queries that build the silver tables from a directory of landed raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import LazyTables
from tillmart.plans.silver import load
from tillmart.plans.silver.tables import clean_tables
from tillmart.schemas import EXTRACTS
from tillmart.sources.landed import read_raw_tables
from tillmart.sources.layer import Layer

# For each wide, deduplicated table, the last column that most analyses need. Later columns are pruned.
_PRUNED_LAST_COLUMNS = {
    "customers": "customer_unique_id",
    "products": "product_category_name",
    "orders": "order_purchase_timestamp",
    "order_reviews": "review_score",
}


def get_silver_tables(
    spark: SparkSession, data_dir: str, last_columns: Mapping[str, str] | None = None
) -> LazyTables:
    """Return the silver tables stored in ``data_dir`` if any, otherwise build them lazily from its landed tables."""
    if (layer := Layer.of_warehouse(spark, data_dir, "silver")).versions():
        stored_tables = layer.tables()
        return LazyTables(EXTRACTS, stored_tables.__getitem__, stored_tables.source)
    return clean_tables(read_raw_tables(spark, data_dir), last_columns)


def get_pruned_silver_tables(
    spark: SparkSession, data_dir: str, whole: Collection[str] = ()
) -> LazyTables:
    """Call :func:`get_silver_tables`, pruning addresses, product sizes, delivery times and review text.

    Tables listed in ``whole`` keep all their columns.
    """
    return get_silver_tables(
        spark,
        data_dir,
        {
            table: column
            for table, column in _PRUNED_LAST_COLUMNS.items()
            if table not in whole
        },
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per customer account."""
    return get_silver_tables(spark, data_dir)["customers"]


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per seller."""
    return get_silver_tables(spark, data_dir)["sellers"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product, with two misspelled column names corrected."""
    return get_silver_tables(spark, data_dir)["products"]


def silver_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one English name per category, deduplicated case-insensitively on the local name."""
    return get_silver_tables(spark, data_dir)["category_translation"]


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order, with its four event timestamps and estimated delivery date."""
    return get_silver_tables(spark, data_dir)["orders"]


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines that have an order ID and a line number. Duplicates are kept."""
    return get_silver_tables(spark, data_dir)["order_items"]


def silver_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments that have an order ID and a sequence number. Duplicates are kept."""
    return get_silver_tables(spark, data_dir)["order_payments"]


def silver_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per review, with its free text intact."""
    return get_silver_tables(spark, data_dir)["order_reviews"]


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all geolocation rows with typed columns."""
    return get_silver_tables(spark, data_dir)["geolocation"]


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine silver tables into a temporary layer and return the row count audit."""
    return load.load_silver(
        read_raw_tables(spark, data_dir), Layer.temporary(spark, "silver")
    ).drop("breaches")
