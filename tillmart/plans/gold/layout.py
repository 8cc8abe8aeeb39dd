"""Partitioning and clustering for the two large fact tables, and the lookups they speed up in place of indexes.

Orders are partitioned by purchase month and sorted by customer. Order lines are Z-ordered by customer and
product, which serves both lookups from one copy of the table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, total
from tillmart.functions.dates import date_literal, month_start_from_key
from tillmart.operators.aggregates import union_with_label
from tillmart.operators.clustering import z_order
from tillmart.session import run_in_parallel

MONTH = "purchase_month"
ORDER_LAYOUT = (MONTH, "customer_key")


def with_month(order_fact: DataFrame) -> DataFrame:
    """Add ``purchase_month``, the first day of the month; it is null for orders with no purchase date."""
    return order_fact.withColumn(MONTH, month_start_from_key(col("purchase_date_key")))


def line_layout(star: LazyTables) -> list[str]:
    """Return the Z-order sort key that gives each order line file a narrow range of customers and products."""
    return [
        z_order(
            "customer_key",
            star["dim_customer"].count(),
            "product_key",
            star["dim_product"].count(),
        )
    ]


def orders_in_month(star: LazyTables, month: date | None) -> DataFrame:
    """Return the orders placed in the month starting on ``month``, reading only that partition."""
    return star["fact_orders"].where(col(MONTH) == date_literal(month))


def lookup_fact_rows(
    star: LazyTables, fact_name: str, entity: str, business_id: str | None
) -> DataFrame:
    """Return the fact rows for one ``customer`` or ``product``. The key is fetched first to enable file skipping."""
    dim_row = (
        star[f"dim_{entity}"]
        .where(col(f"{entity}_id") == business_id)
        .select(f"{entity}_key")
        .first()
    )
    return star[fact_name].where(
        col(f"{entity}_key") == (dim_row[0] if dim_row else None)
    )


def _most_frequent_id(fact: DataFrame, id_col: str) -> str | None:
    counts = fact.where(isnotnull(id_col)).groupBy(id_col).count()
    top_row = counts.orderBy(desc("count"), id_col).first()
    return top_row[id_col] if top_row else None


def probe_lookups(star: LazyTables) -> DataFrame:
    """Report row counts and amounts for the full tables, latest month, and most frequent customer and product."""
    orders = star["fact_orders"]
    lines = star["fact_order_items"]
    value_queries = [
        lambda: orders.agg(F.max(MONTH)).first()[0],
        lambda: _most_frequent_id(orders, "customer_id"),
        lambda: _most_frequent_id(lines, "product_id"),
    ]
    month, customer_id, product_id = run_in_parallel(
        orders.sparkSession, lambda query: query(), value_queries
    )
    lookups = {
        "all_orders": (None, orders),
        "all_lines": (None, lines),
        "orders_by_month": (
            month and f"{month.year:04d}-{month.month:02d}",
            orders_in_month(star, month),
        ),
        "orders_by_customer": (
            customer_id,
            lookup_fact_rows(star, "fact_orders", "customer", customer_id),
        ),
        "lines_by_customer": (
            customer_id,
            lookup_fact_rows(star, "fact_order_items", "customer", customer_id),
        ),
        "lines_by_product": (
            product_id,
            lookup_fact_rows(star, "fact_order_items", "product", product_id),
        ),
    }

    def summarize_lookup(value: str | None, df: DataFrame) -> DataFrame:
        amount = (
            total("line_total")
            if "line_total" in df.columns
            else lit(None).cast(MONEY_TOTAL)
        )
        return df.agg(lit(value).cast("string"), count("*"), amount).toDF(
            "lookup_value", "row_count", "amount"
        )

    return union_with_label(
        {name: summarize_lookup(*lookup) for name, lookup in lookups.items()},
        "lookup_name",
    )
