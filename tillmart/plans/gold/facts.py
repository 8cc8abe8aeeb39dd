"""The three fact tables. Each maps one-to-one to its silver source, because lookups never drop or duplicate rows.

``source`` is the stored table underlying the input, which the lookup joins scan for hot keys to mitigate skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tillmart.frames import LazyTables
from tillmart.functions import orders as terms
from tillmart.functions.dates import date_key
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.joins import (
    replace_ids_with_keys,
    lookup_join,
    prefilter_for_batch,
    resolve_key,
)
from tillmart.schemas import STAR_TABLES

ORDER_DATE_KEYS = {
    "purchase_date_key": "order_purchase_timestamp",
    "approved_date_key": "order_approved_at",
    "delivered_customer_date_key": "order_delivered_customer_date",
    "estimated_delivery_date_key": "order_estimated_delivery_date",
}
LOOKUP_IDS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "fact_orders": "order_id",
}


def describe_orders(orders: DataFrame) -> DataFrame:
    """Derive the order fact columns that need no lookup, skipping some if ``orders`` lacks timestamp columns."""
    date_keys = [
        date_key(ts_col).alias(key)
        for key, ts_col in ORDER_DATE_KEYS.items()
        if ts_col in orders.columns
    ]
    derived = {"is_completed": terms.is_completed(), "is_canceled": terms.is_canceled()}
    if len(date_keys) == len(ORDER_DATE_KEYS):
        derived |= {
            "delivery_days": terms.delivery_days(),
            "approval_hours": terms.approval_hours(),
        }
    return orders.select(
        "order_id", "customer_id", *date_keys, "order_status", *alias_columns(derived)
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Derive the order line fact columns that need no lookup."""
    derived = {
        "ship_limit_date_key": date_key("shipping_limit_date"),
        "line_total": terms.line_total(),
    }
    return lines.withColumns(derived).drop("shipping_limit_date")


def key_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the IDs and the surrogate key that facts look up from a table in ``LOOKUP_IDS``."""
    entity = (
        "customer" if table_name == "fact_orders" else table_name.removeprefix("dim_")
    )
    return df.select(
        *dict.fromkeys([LOOKUP_IDS[table_name], f"{entity}_id", f"{entity}_key"])
    )


def star_for_batch(star: LazyTables, batch: DataFrame) -> LazyTables:
    """Return the key lookup tables, prefiltered to the rows referenced by a materialized batch."""
    return LazyTables(
        LOOKUP_IDS,
        lambda name: prefilter_for_batch(star[name], batch, LOOKUP_IDS[name]),
    )


def fact_orders(
    orders: DataFrame, star: LazyTables, source: DataFrame | None = None
) -> DataFrame:
    """Enrich silver orders with the customer key, date keys, status flags and durations."""
    resolved = resolve_key(
        describe_orders(orders),
        star["dim_customer"],
        "customer_id",
        "customer_key",
        source,
    )
    return resolved.select(STAR_TABLES["fact_orders"].columns)


def fact_order_items(
    lines: DataFrame, star: LazyTables, source: DataFrame | None = None
) -> DataFrame:
    """Enrich silver order lines with the customer, product and seller keys and the line total.

    To shuffle as few ID columns as possible, the customer lookup runs last: it is the only one that adds an ID.
    """
    keyed = describe_lines(lines).drop("line_total")
    keyed, restore_seller_id = replace_ids_with_keys(
        keyed, star["dim_seller"], "seller_id", "seller_key", source
    )
    keyed, restore_product_id = replace_ids_with_keys(
        keyed, star["dim_product"], "product_id", "product_key", source
    )
    resolved = restore_seller_id(
        restore_product_id(with_customer_of_order(keyed, star["fact_orders"], source))
    )
    return resolved.withColumn("line_total", terms.line_total()).select(
        STAR_TABLES["fact_order_items"].columns
    )


def fact_order_items_for_batch(lines: DataFrame, star: LazyTables) -> DataFrame:
    """Run :func:`fact_order_items` on a materialized batch, shuffling only the orders and products it needs."""
    return fact_order_items(lines, star_for_batch(star, lines), source=lines)


def fact_payments(
    payments: DataFrame, star: LazyTables, source: DataFrame | None = None
) -> DataFrame:
    """Enrich silver payments with the key of the customer who placed the order."""
    return with_customer_of_order(payments, star["fact_orders"], source).select(
        STAR_TABLES["fact_payments"].columns
    )


def with_customer_of_order(
    df: DataFrame, order_fact: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the customer key and ID from the order fact, where they are already resolved, to save a shuffle."""
    order_customers = order_fact.where(isnotnull("customer_key")).select(
        "order_id", "customer_key", "customer_id"
    )
    return lookup_join(df, order_customers, "order_id", source=source)
