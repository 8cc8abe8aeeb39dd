"""Recency, frequency and monetary value (RFM) metrics. Monetary value is based on payments, not list prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY, divide_money
from tillmart.functions.dates import date_from_key, days_between
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.joins import attach_scalars

METRICS = ["recency_days", "frequency_orders", "monetary_value"]


def get_snapshot_date(star: LazyTables) -> DataFrame:
    """Return a single row with ``snapshot_date``, the latest purchase date including canceled orders.

    Deriving it from the data instead of the current date keeps runs on old extracts reproducible.
    """
    return star["fact_orders"].agg(
        date_from_key(F.max("purchase_date_key")).alias("snapshot_date")
    )


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Sum each order's payments as ``paid``, which is null if all its payment values are null."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))


def purchases(star: LazyTables, account_key: str = "customer_id") -> DataFrame:
    """Return non-canceled orders with their ``purchase_date`` and ``paid`` amount, where available."""
    orders = star["fact_orders"].where(~col("is_canceled"))
    order_dates = orders.select(
        "order_id",
        account_key,
        date_from_key(col("purchase_date_key")).alias("purchase_date"),
    )
    return order_dates.join(paid_per_order(star["fact_payments"]), "order_id", "left")


def purchase_totals(until: Column | None = None) -> dict[str, Column]:
    """Build aggregate expressions over :func:`purchases` with a non-null date, on or before ``until`` if given."""
    is_included = (
        isnotnull("purchase_date") if until is None else col("purchase_date") <= until
    )
    return {
        "last_purchase_date": F.max(when(is_included, col("purchase_date"))),
        "frequency_orders": count_if(is_included).cast("int"),
        "monetary_value": F.sum(when(is_included, col("paid"))).try_cast(MONEY),
    }


def _rollup_totals() -> list[Column]:
    return [
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency_orders").cast("int").alias("frequency_orders"),
        F.sum("monetary_value").try_cast(MONEY).alias("monetary_value"),
    ]


def account_totals(
    purchases_df: DataFrame, account_key: str = "customer_id"
) -> DataFrame:
    """Return last purchase date, order count and total paid per account with valid orders, including unknown accounts."""
    return (
        purchases_df.groupBy(account_key)
        .agg(*alias_columns(purchase_totals()))
        .where(col("frequency_orders") > 0)
    )


def customer_totals(star: LazyTables) -> DataFrame:
    """Return :func:`account_totals` for customers present in the customer dimension."""
    return account_totals(purchases(star)).join(
        star["dim_customer"].select("customer_id"), "customer_id"
    )


def totals_with_unknown(star: LazyTables) -> DataFrame:
    """Return :func:`customer_totals` plus one row with a null id for all valid orders with no matching customer."""
    known_customers = star["dim_customer"].select(
        "customer_id", col("customer_id").alias("known_id")
    )
    accounts = account_totals(purchases(star)).join(
        known_customers, "customer_id", "left"
    )
    return accounts.groupBy(col("known_id").alias("customer_id")).agg(*_rollup_totals())


def person_totals(star: LazyTables) -> DataFrame:
    """Roll up account totals by ``customer_unique_id``. ``accounts`` counts the accounts with valid orders."""
    id_mapping = (
        star["dim_customer"].select("customer_id", "customer_unique_id").dropna()
    )
    accounts = account_totals(purchases(star)).join(id_mapping, "customer_id")
    return accounts.groupBy("customer_unique_id").agg(
        count("*").cast("int").alias("accounts"), *_rollup_totals()
    )


def add_metrics(totals: DataFrame) -> DataFrame:
    """Add ``recency_days`` and the average order value ``aov`` to totals that have a ``snapshot_date``."""
    return totals.withColumns(
        {
            "recency_days": days_between("last_purchase_date", "snapshot_date"),
            "aov": divide_money(col("monetary_value"), col("frequency_orders")),
        }
    )


def current_metrics(totals: DataFrame, star: LazyTables) -> DataFrame:
    """Compute RFM metrics from ``totals`` as of the star schema's snapshot date."""
    return add_metrics(attach_scalars(totals, get_snapshot_date(star)))
