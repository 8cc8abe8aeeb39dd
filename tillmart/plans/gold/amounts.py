"""Billed and paid amounts per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillmart.functions.arithmetic import zero_if_null, total
from tillmart.functions.orders import line_total

AMOUNTS = ["line_count", "payment_count", "items_total", "payments_total"]


def amounts_per_order(lines: DataFrame | None, payments: DataFrame) -> DataFrame:
    """Count and sum the lines and payments of each order. If ``lines`` is None, the line count and total are 0.

    The inputs are unioned and aggregated rather than joined. This avoids join fan-out, lets very large orders
    be partially aggregated before the shuffle, and allows both inputs to be streams.
    """
    entries = payments.select(
        "order_id", lit(None).cast("decimal(19,2)"), zero_if_null("payment_value")
    )
    if lines is not None:
        entries = entries.union(lines.select("order_id", line_total(), lit(None)))
    return (
        entries.toDF("order_id", "billed", "paid")
        .groupBy("order_id")
        .agg(count("billed"), count("paid"), total("billed"), total("paid"))
        .toDF("order_id", *AMOUNTS)
    )
