"""Incrementally apply order and payment changes to the stored star schema and segmentation snapshot.

Updates are idempotent, and the result matches a full reload of the merged tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, date_sub, equal_null, isnull

from tillmart.frames import LazyTables
from tillmart.functions.dates import date_literal
from tillmart.operators.aggregates import union_with_label
from tillmart.operators.joins import (
    attach_scalars,
    lookup_join,
    prefilter_for_batch,
    exclude_keys,
)
from tillmart.plans.gold.dimensions import dim_date, purchase_date_range
from tillmart.plans.gold.facts import fact_orders, fact_payments, star_for_batch
from tillmart.plans.gold.layout import MONTH, with_month
from tillmart.plans.incremental.orders import latest_orders
from tillmart.plans.segmentation.metrics import METRICS, get_snapshot_date
from tillmart.plans.segmentation.snapshot import (
    totals_with_customer_key,
    stage_segmentation_snapshot,
)
from tillmart.schemas import SNAPSHOT
from tillmart.session import job_pool
from tillmart.sources.layer import Layer, Version
from tillmart.sources.scratch import materialize


@dataclass(frozen=True)
class OrderChanges:
    """The old and new order fact rows for a batch of changed orders."""

    old: DataFrame
    new: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, star: LazyTables) -> OrderChanges:
        """Compute the order fact changes for a materialized batch of typed orders."""
        new_rows = materialize(
            with_month(fact_orders(orders, star_for_batch(star, orders), source=orders))
        )
        existing = prefilter_for_batch(star["fact_orders"], new_rows, "order_id")
        return cls(
            materialize(with_month(existing).join(new_rows, "order_id", "left_semi")),
            new_rows,
        )

    def touched(self, column: str) -> DataFrame:
        """Return the distinct values of ``column`` across the old and new rows."""
        return self.old.select(column).union(self.new.select(column)).distinct()

    @cached_property
    def reassigned(self) -> DataFrame:
        """The orders whose customer key changed or was resolved for the first time, with their new customer."""
        previous = self.old.select(
            "order_id", col("customer_key").alias("previous_key")
        )
        changed = self.new.join(previous, "order_id", "left").where(
            ~equal_null("customer_key", "previous_key")
        )
        return materialize(changed.select("order_id", "customer_key", "customer_id"))


@dataclass(frozen=True)
class StarUpdate:
    """The layer's tables before and after a change log was applied, with reports comparing them."""

    before: LazyTables
    after: LazyTables
    changes: OrderChanges

    def by_month(self) -> DataFrame:
        """Return order counts per purchase month before and after the update, flagging the affected months."""
        sides = {
            "before": with_month(self.before["fact_orders"]),
            "after": with_month(self.after["fact_orders"]),
            "log": self.changes.touched(MONTH),
        }
        is_before, is_after, in_log = (col("side") == side for side in sides)
        return (
            union_with_label(sides, "side")
            .groupBy(MONTH)
            .agg(
                count_if(is_before).alias("orders_before"),
                count_if(is_after).alias("orders_after"),
                count_if(is_after & col("is_completed")).alias("completed_after"),
                count_if(is_after & col("is_canceled")).alias("canceled_after"),
                count_if(is_after & isnull("customer_key")).alias("unresolved_after"),
                bool_or(in_log).alias("touched"),
            )
        )

    def by_customer(self) -> DataFrame:
        """Return the customers in either snapshot with their ``previous_segment``; removed ones have null metrics."""
        old = self.before[SNAPSHOT.name]
        new = self.after[SNAPSHOT.name]
        previous = old.select(
            "customer_id", col("segment_name").alias("previous_segment")
        )
        joined = previous.join(new.drop("snapshot_date"), "customer_id", "full")
        return attach_scalars(joined, get_snapshot_date(self.after)).select(
            "customer_id",
            "snapshot_date",
            "previous_segment",
            *METRICS,
            "rfm_code",
            "segment_name",
        )


def apply_order_updates(updates: DataFrame, gold: Layer) -> StarUpdate:
    """Run :func:`apply_changes` on the latest record for each order in a change log."""
    return apply_changes(materialize(latest_orders(updates)), gold)


def apply_changes(
    orders: DataFrame, gold: Layer, payments: DataFrame | None = None
) -> StarUpdate:
    """Update the order fact and any dependent tables in the layer, and publish them together.

    Both DataFrames must be materialized and typed: ``orders`` holds the new or changed orders, and ``payments``
    holds all payments of any order whose payments have changed.
    """
    before = gold.tables()
    changes = OrderChanges.of(orders, before)
    versions = [_stage_order_fact(changes, gold)]
    notes = {}
    star = before.replacing(fact_orders=gold.open(versions[0]))
    affected_customers = changes.touched("customer_id")
    child_facts = [
        fact for fact in ("fact_order_items", "fact_payments") if fact in star
    ]

    if payments is not None:
        updated_payments = materialize(
            fact_payments(payments, star_for_batch(star, payments), source=payments)
        )
        versions.append(
            _stage_children(
                "fact_payments", changes, gold, replacements=updated_payments
            )
        )
        star = star.replacing(fact_payments=gold.open(versions[-1]))
        affected_customers = affected_customers.union(
            updated_payments.select("customer_id")
        ).distinct()
        child_facts.remove("fact_payments")

    with job_pool(gold.spark) as submit:
        futures = []
        if "dim_date" in star:
            futures.append(
                submit(
                    gold.stage,
                    "dim_date",
                    dim_date(purchase_date_range(star["fact_orders"])),
                )
            )
        if child_facts and not changes.reassigned.isEmpty():
            futures += [
                submit(_stage_children, fact, changes, gold) for fact in child_facts
            ]
        if SNAPSHOT.name in star:
            totals = _updated_totals(materialize(affected_customers.dropna()), star)
            snapshot, notes = stage_segmentation_snapshot(
                totals, star, gold, gold.notes()["best_score"]
            )
            versions.append(snapshot)
    gold.publish(*versions, *[future.result() for future in futures], notes=notes)
    return StarUpdate(before, gold.tables(), changes)


def _stage_children(
    fact: str, changes: OrderChanges, gold: Layer, replacements: DataFrame | None = None
) -> Version:
    """Stage reassigned orders' lines or payments with their new customer; ``replacements`` override them per order."""
    star = gold.tables()
    candidates = prefilter_for_batch(star[fact], changes.reassigned, "order_id").drop(
        "customer_key", "customer_id"
    )
    rows = lookup_join(
        candidates, changes.reassigned, "order_id", "inner", star.source(fact)
    )
    if replacements is not None:
        replaced_ids = replacements.select("order_id").distinct()
        rows = lookup_join(
            rows, replaced_ids, "order_id", "left_anti", star.source(fact)
        ).unionByName(replacements)
    return gold.stage_changes(fact, rows, "order_id", key_is_unique=False)


def _stage_order_fact(changes: OrderChanges, gold: Layer) -> Version:
    """Rewrite the affected purchase month partitions; other partitions keep their files.

    If the fact is not partitioned by month, only the changed rows are written.
    """
    if gold.version("fact_orders").partition_by != MONTH:
        return gold.stage_changes("fact_orders", changes.new.drop(MONTH), "order_id")
    # Safe to collect: at most one row per calendar month.
    months = [row[MONTH] for row in changes.touched(MONTH).collect()]
    is_affected = col(MONTH).isin([date_literal(month) for month in months]) | (
        isnull(MONTH) & (None in months)
    )
    unchanged = (
        gold.read("fact_orders")
        .where(is_affected)
        .join(changes.new, "order_id", "left_anti")
    )
    return gold.stage_partitions(
        "fact_orders", unchanged.unionByName(changes.new), MONTH, months
    )


def _updated_totals(affected_customers: DataFrame, star: LazyTables) -> DataFrame:
    """Recompute totals for ``affected_customers`` and reuse the stored totals for the rest.

    All customers must still be rescored, since quintiles are relative and the as-of date can change.
    """
    orders = star["fact_orders"]
    payments = star["fact_payments"]
    unresolved_orders = orders.where(isnull("customer_id"))
    candidates = prefilter_for_batch(orders, affected_customers, "customer_id")
    customer_orders = lookup_join(
        candidates,
        affected_customers,
        "customer_id",
        "inner",
        star.source("fact_orders"),
    )
    affected_orders = materialize(customer_orders.unionByName(unresolved_orders))
    order_ids = affected_orders.select("order_id")
    payments = prefilter_for_batch(payments, order_ids, "order_id")
    affected_payments = lookup_join(
        payments, order_ids, "order_id", "inner", star.source("fact_payments")
    )
    recomputed = totals_with_customer_key(
        star.replacing(fact_orders=affected_orders, fact_payments=affected_payments)
    )

    unaffected = exclude_keys(star[SNAPSHOT.name], affected_customers, "customer_id")
    stored_totals = unaffected.withColumn(
        "last_purchase_date", date_sub("snapshot_date", col("recency_days"))
    )
    return recomputed.union(stored_totals.select(recomputed.columns))
