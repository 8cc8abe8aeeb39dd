"""Cleaning steps from raw strings to the silver layer. Converted values are shown next to their raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.silver.tables import filter_and_deduplicate
from tillmart.schemas import EXTRACTS
from tillmart.sources.landed import read_raw_tables
from tillmart.sources.layer import Layer


def trace_conversion(
    spark: SparkSession, data_dir: str, extract: str, *columns: str
) -> DataFrame:
    """Return each raw row's key, with each of ``columns`` before (``raw_<name>``) and after conversion."""
    table = EXTRACTS[extract]
    select_exprs = []
    for field in map(table.field, columns):
        select_exprs += [
            col(field.raw_name).alias(f"raw_{field.name}"),
            field.from_raw.alias(field.name),
        ]
    return read_raw_tables(spark, data_dir)[table.raw_name].select(
        *table.key, *select_exprs
    )


def renamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products, still as strings, with corrected column names."""
    return read_raw_tables(spark, data_dir)["raw_products"].toDF(
        *EXTRACTS["products"].columns
    )


def cleaned_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim customer cities and states, and convert blanks to null."""
    return trace_conversion(
        spark, data_dir, "customers", "customer_city", "customer_state"
    )


def typed_zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customer zip code prefixes to integers."""
    return trace_conversion(spark, data_dir, "customers", "customer_zip_code_prefix")


def typed_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast review scores to integers from 0 to 255."""
    return trace_conversion(spark, data_dir, "order_reviews", "review_score")


def typed_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast prices and freight to decimals, rounded to cents."""
    return trace_conversion(spark, data_dir, "order_items", "price", "freight_value")


def typed_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase times as timestamps, rounded to the second."""
    return trace_conversion(spark, data_dir, "orders", "order_purchase_timestamp")


def typed_promised_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse estimated delivery date strings as dates."""
    return trace_conversion(spark, data_dir, "orders", "order_estimated_delivery_date")


def valid_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payments that have a valid key, with their values unchanged."""
    return filter_and_deduplicate(
        read_raw_tables(spark, data_dir)["raw_order_payments"],
        EXTRACTS["order_payments"],
    )


def deduplicated_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per order after deduplication, with its values unchanged."""
    return filter_and_deduplicate(
        read_raw_tables(spark, data_dir)["raw_orders"], EXTRACTS["orders"]
    )


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver tables from their schemas, load the products table, and read it back."""
    silver = Layer.temporary(spark, "silver")
    silver.create({table.name: table.schema for table in EXTRACTS.values()})
    return silver.refresh("products", get_silver_tables(spark, data_dir)["products"])


def refreshed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments and sellers tables, then overwrite only the payments table and read it back."""
    silver = Layer.temporary(spark, "silver")
    silver_tables = get_silver_tables(spark, data_dir)
    silver.publish(
        *[
            silver.stage(name, silver_tables[name])
            for name in ("order_payments", "sellers")
        ]
    )
    silver.refresh("order_payments", silver_tables["order_payments"])
    return silver.read("order_payments")
