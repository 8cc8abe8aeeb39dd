"""The four dimension tables. Surrogate keys are consecutive from 1 and are regenerated on every load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim

from tillmart.frames import LazyTables
from tillmart.functions.dates import calendar_parts, date_key, date_from_key
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.calendar import date_bounds, date_spine
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import add_surrogate_key
from tillmart.schemas import STAR_TABLES

# Bounds of the date dimension when no order has a purchase timestamp.
DEFAULT_DATE_RANGE = (date(2016, 1, 1), date(2019, 12, 31))


def dim_customer(silver: LazyTables) -> DataFrame:
    """Return every customer account with its ``customer_key``, including accounts with no orders."""
    return add_surrogate_key(silver["customers"], "customer_id", "customer_key")


def dim_seller(silver: LazyTables) -> DataFrame:
    """Return every seller with its ``seller_key``, including sellers with no sales."""
    return add_surrogate_key(silver["sellers"], "seller_id", "seller_key")


def with_english_category(products: DataFrame, silver: LazyTables) -> DataFrame:
    """Add ``product_category_english`` by joining on the trimmed, lowercased category name; null if unmatched."""
    join_key = lower(trim("product_category_name")).alias("_category")
    english_name = col("product_category_name_english").alias(
        "product_category_english"
    )
    translation = silver["category_translation"].select(join_key, english_name)
    source = silver.source("products").select("*", join_key)
    return lookup_join(
        products.select("*", join_key), translation, "_category", source=source
    ).drop("_category")


def dim_product(silver: LazyTables) -> DataFrame:
    """Return every product with its ``product_key``, category in both languages, and weight and size if available."""
    products = with_english_category(
        add_surrogate_key(silver["products"], "product_id", "product_key"), silver
    )
    return products.select(
        [
            name
            for name in STAR_TABLES["dim_product"].columns
            if name in products.columns
        ]
    )


def purchase_date_range(
    order_fact: DataFrame, fallback: tuple[date, date] | None = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the first and last purchase dates, regardless of order status."""
    return date_bounds(order_fact, date_from_key(col("purchase_date_key")), fallback)


def dim_date(span: DataFrame, week_start: str = "Monday") -> DataFrame:
    """Build the date dimension, with one row per day from ``first_day`` to ``last_day``."""
    date_parts = alias_columns(calendar_parts("date", week_start))
    return date_spine(span).select(
        date_key("date").alias("date_key"), "date", *date_parts
    )
