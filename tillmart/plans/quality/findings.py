"""Row-level detail for the data quality metrics, for root cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, zero_if_null
from tillmart.functions.orders import seconds_early
from tillmart.operators.aggregates import alias_columns, union_by_name
from tillmart.plans.gold.amounts import AMOUNTS, amounts_per_order
from tillmart.plans.quality.checks import ORPHAN_CHECKS, missing_parents


def orphans(silver: LazyTables) -> DataFrame:
    """Return the missing parent keys for all six orphan checks."""
    per_parent = [
        missing_parents(silver, parent).unpivot(
            "missing_id", list(checks), "check_name", "child_rows"
        )
        for parent, checks in ORPHAN_CHECKS.items()
    ]
    return (
        union_by_name(per_parent)
        .where(col("child_rows") > 0)
        .select("check_name", "missing_id", "child_rows")
    )


def timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and failed timeline check, with the number of seconds the event is early."""
    time_deltas = orders.select("order_id", *alias_columns(seconds_early()))
    checks = time_deltas.columns[1:]
    entries = [
        struct(lit(name).alias("check_name"), col(name).alias("seconds_early"))
        for name in checks
    ]
    return time_deltas.select("order_id", inline(array(*entries))).where(
        col("seconds_early") > 0
    )


def with_difference(amounts: DataFrame) -> DataFrame:
    """Add a ``difference`` column: the order's payments total minus its items total."""
    return amounts.withColumn(
        "difference", (col("payments_total") - col("items_total")).cast(MONEY_TOTAL)
    )


def order_reconciliation(silver: LazyTables) -> DataFrame:
    """Reconcile lines against payments, assigning an ``outcome`` to every order ID in orders, lines or payments."""
    known_orders = silver["orders"].select("order_id", lit(True).alias("order_known"))
    joined = known_orders.join(
        amounts_per_order(silver["order_items"], silver["order_payments"]),
        "order_id",
        "full",
    )
    filled = joined.fillna({"order_known": False}).withColumns(
        {name: zero_if_null(name) for name in AMOUNTS}
    )
    no_lines = col("line_count") == 0
    no_payments = col("payment_count") == 0
    outcome = (
        when(no_lines & no_payments, "empty")
        .when(no_lines, "no_lines")
        .when(no_payments, "no_payments")
        .when(col("difference") == 0, "balanced")
        .when(col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return with_difference(filled).withColumn("outcome", outcome)
