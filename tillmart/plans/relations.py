"""Shared views and joins over the silver tables, used by downstream analyses.

A person is identified by ``customer_unique_id`` and may have several customer accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillmart.frames import LazyTables
from tillmart.functions.orders import is_valid, line_total, purchase_date
from tillmart.operators.joins import lookup_join
from tillmart.plans.gold.dimensions import with_english_category

PERSON = "customer_unique_id"


def as_of_date(silver: LazyTables) -> DataFrame:
    """Return a single row with the latest purchase date across all orders."""
    return silver["orders"].agg(F.max(purchase_date()).alias("as_of_date"))


def valid_orders(silver: LazyTables) -> DataFrame:
    """Return the silver orders that are dated and not canceled, adding ``purchase_date``."""
    return (
        silver["orders"].where(is_valid()).withColumn("purchase_date", purchase_date())
    )


def by_customer(
    orders: DataFrame, customers: DataFrame, silver: LazyTables, how: str = "left"
) -> DataFrame:
    """Join order-grain rows to a table with one row per customer, handling skew on ``customer_id``."""
    return lookup_join(orders, customers, "customer_id", how, silver.source("orders"))


def join_order_lines(
    orders: DataFrame, lines: DataFrame, silver: LazyTables
) -> DataFrame:
    """Inner join ``lines`` to ``orders``, handling skew on ``order_id``."""
    return lookup_join(lines, orders, "order_id", "inner", silver.source("order_items"))


def with_person(orders: DataFrame, silver: LazyTables) -> DataFrame:
    """Add the person ID of each order's customer, dropping orders without one."""
    person_lookup = (
        silver["customers"].select("customer_id", PERSON).where(isnotnull(PERSON))
    )
    return by_customer(orders, person_lookup, silver, "inner")


def categorized_lines(silver: LazyTables, how: str = "inner") -> DataFrame:
    """Return each line's ``order_id``, ``line_total`` and English ``category``; a left join keeps uncategorized lines."""
    products = with_english_category(silver["products"], silver)
    categories = products.select(
        "product_id", col("product_category_english").alias("category")
    ).dropna()
    lines = silver["order_items"].select(
        "order_id", "product_id", line_total().alias("line_total")
    )
    return lookup_join(
        lines, categories, "product_id", how, silver.source("order_items")
    ).drop("product_id")


def person_lines(silver: LazyTables) -> DataFrame:
    """Return the categorized lines of each person's valid orders, with the person ID."""
    orders = with_person(valid_orders(silver), silver).select("order_id", PERSON)
    return join_order_lines(orders, categorized_lines(silver), silver)
