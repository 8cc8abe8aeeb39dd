"""Entry points that read the star schema from a warehouse or build it from a directory of landed raw tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import LazyTables
from tillmart.plans.gold import load
from tillmart.plans.gold.layout import probe_lookups
from tillmart.plans.gold.star import star_tables, unresolved_star
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables
from tillmart.sources.layer import Layer


def read_stored_star(spark: SparkSession, data_dir: str) -> LazyTables | None:
    """Return the gold tables in ``data_dir``, or None if it is not a warehouse with a loaded gold layer."""
    gold = Layer.of_warehouse(spark, data_dir, "gold")
    return gold.tables() if gold.versions() else None


def get_star(spark: SparkSession, data_dir: str) -> LazyTables:
    """Return the stored star schema if there is one, or build it lazily from the silver tables."""
    return read_stored_star(spark, data_dir) or star_tables(
        get_silver_tables(spark, data_dir)
    )


def get_unresolved_star(
    spark: SparkSession, data_dir: str, whole: Collection[str] = ()
) -> LazyTables:
    """Return the stored star schema, or an unresolved one over silver tables, column-pruned unless in ``whole``."""
    return read_stored_star(spark, data_dir) or unresolved_star(
        get_pruned_silver_tables(spark, data_dir, whole)
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with dense surrogate keys."""
    return get_star(spark, data_dir)["dim_customer"]


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with dense surrogate keys."""
    return get_star(spark, data_dir)["dim_seller"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with English category names and dense surrogate keys."""
    return get_star(spark, data_dir)["dim_product"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every day from the first to the last purchase date."""
    return get_unresolved_star(spark, data_dir)["dim_date"]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the customer key, date keys, status flags and durations."""
    return get_star(spark, data_dir)["fact_orders"]


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the customer, product and seller keys and the line total."""
    return get_star(spark, data_dir)["fact_order_items"]


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with the key of the paying customer."""
    return get_star(spark, data_dir)["fact_payments"]


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, validate its constraints, and audit the stored tables."""
    return load.load_gold(
        get_silver_tables(spark, data_dir), Layer.temporary(spark, "gold")
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order and order line facts clustered for lookups, and run each type of lookup against them."""
    table_names = (
        "dim_customer",
        "dim_seller",
        "dim_product",
        "fact_orders",
        "fact_order_items",
    )
    gold = Layer.temporary(spark, "gold")
    return probe_lookups(
        load.store_star(
            get_silver_tables(spark, data_dir), gold, table_names, clustered=True
        )
    ).drop("amount")
