"""Derived columns and lookups used to build the star schema from the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lower

from tillmart.functions.arithmetic import divide_money
from tillmart.functions.dates import calendar_parts, days_between
from tillmart.functions.orders import purchase_date
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.joins import attach_scalars, find_orphans, lookup_join
from tillmart.operators.ranking import add_surrogate_key
from tillmart.plans import relations
from tillmart.plans.gold.dimensions import with_english_category
from tillmart.plans.gold.facts import ORDER_DATE_KEYS, with_customer_of_order
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.gold.star import star_tables
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that have a purchase date and are not canceled."""
    return relations.valid_orders(get_silver_tables(spark, data_dir))


def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four date dimension keys of each order."""
    return get_unresolved_star(spark, data_dir, whole=["orders"])["fact_orders"].select(
        "order_id", *ORDER_DATE_KEYS
    )


def delivery_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each order's delivery date, even past the end of the date dimension."""
    date_parts = alias_columns(calendar_parts("order_delivered_customer_date"))
    return get_silver_tables(spark, data_dir)["orders"].select("order_id", *date_parts)


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's days to delivery and hours to approval."""
    orders = get_unresolved_star(spark, data_dir, whole=["orders"])["fact_orders"]
    return orders.select("order_id", "delivery_days", "approval_hours")


def order_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status with its completed and canceled flags."""
    orders = get_unresolved_star(spark, data_dir)["fact_orders"]
    return orders.select("order_id", "order_status", "is_completed", "is_canceled")


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's price, freight and their sum."""
    lines = get_unresolved_star(spark, data_dir)["fact_order_items"]
    return lines.select(
        "order_id", "order_item_id", "price", "freight_value", "line_total"
    )


def installment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its value per installment, which is null unless it has at least one installment."""
    installment_value = divide_money(col("payment_value"), col("payment_installments"))
    return get_silver_tables(spark, data_dir)["order_payments"].withColumn(
        "installment_value", installment_value
    )


def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category name, where available."""
    silver = get_silver_tables(spark, data_dir)
    return with_english_category(silver["products"], silver)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product categories missing from the translation table, with their product counts."""
    silver = get_pruned_silver_tables(spark, data_dir)
    category = lower("product_category_name").alias("category")
    product_categories = silver["products"].select(category)
    translated_categories = silver["category_translation"].select(category)
    unmatched_categories = find_orphans(
        product_categories, translated_categories, "category"
    )
    return unmatched_categories.withColumnRenamed("child_rows", "products")


def reviews_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review with its customer's surrogate key, looked up through the order."""
    silver = get_silver_tables(spark, data_dir)
    fact_orders = star_tables(silver)["fact_orders"]
    enriched_reviews = with_customer_of_order(
        silver["order_reviews"], fact_orders, silver.source("order_reviews")
    )
    return enriched_reviews.select(
        "review_id", "order_id", "customer_key", "customer_id", "review_score"
    )


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments. An order without payments gets one row with null payment columns."""
    silver = get_pruned_silver_tables(spark, data_dir)
    paid_orders = lookup_join(
        silver["order_payments"],
        silver["orders"],
        "order_id",
        "inner",
        silver.source("order_payments"),
    )
    unpaid_orders = silver["orders"].join(
        silver["order_payments"].select("order_id").distinct(), "order_id", "left_anti"
    )
    all_orders = paid_orders.unionByName(unpaid_orders, allowMissingColumns=True)
    return all_orders.select(
        "order_id",
        "order_status",
        "payment_sequential",
        "payment_type",
        "payment_value",
    )


def order_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's age in days on the as-of date."""
    silver = get_pruned_silver_tables(spark, data_dir)
    age_days = days_between(purchase_date(), "as_of_date").alias("age_days")
    return attach_scalars(silver["orders"], relations.as_of_date(silver)).select(
        "order_id", "as_of_date", age_days
    )


def person_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person a dense surrogate key, ``person_key``, and count their accounts."""
    accounts = get_silver_tables(spark, data_dir)["customers"].where(
        isnotnull(relations.PERSON)
    )
    persons = accounts.groupBy(relations.PERSON).agg(count("*").alias("accounts"))
    return add_surrogate_key(persons, relations.PERSON, "person_key")
