"""Propagate incoming customers, payments and reviews to the silver layer, the star schema and the segments.

The result matches a full reload of the merged tables, except for the surrogate keys of new customers. Every step
is idempotent, so an interrupted call can safely be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tillmart.frames import LazyTables
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.plans.incremental.customers import update_dimension
from tillmart.plans.incremental.payments import merge_payments
from tillmart.plans.incremental.star import StarUpdate, apply_changes
from tillmart.plans.incremental.typed import latest_delivered, upsert
from tillmart.schemas import DELIVERED_DATASETS
from tillmart.session import run_in_parallel
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize


def apply_deliveries(
    incoming: LazyTables, silver: Layer, gold: Layer, orders: DataFrame | None = None
) -> StarUpdate:
    """Merge the raw rows of each incoming dataset into the silver and gold layers.

    Changed ``orders`` already in silver are applied to the star schema in the same pass, so scoring runs only once.
    """

    def merge_dataset(dataset: str) -> DataFrame:
        if dataset == "order_payments":
            return merge_payments(incoming[dataset], silver)
        latest_records = materialize(latest_delivered(incoming[dataset], dataset))
        upsert(latest_records, dataset, silver)
        return latest_records

    merged = dict(
        zip(
            DELIVERED_DATASETS,
            run_in_parallel(silver.spark, merge_dataset, DELIVERED_DATASETS),
        )
    )
    update_dimension(merged["customers"], gold)
    changed_orders = _orders_awaiting_customers(merged["customers"], silver, gold)
    if orders is not None:
        changed_orders = changed_orders.unionByName(orders).distinct()
    return apply_changes(
        materialize(changed_orders), gold, payments=merged["order_payments"]
    )


def _orders_awaiting_customers(
    customers: DataFrame, silver: Layer, gold: Layer
) -> DataFrame:
    """Return the silver orders that reference late-arriving ``customers`` and so have no customer key in gold."""
    tables = silver.tables()
    orphan_ids = materialize(
        gold.read("fact_orders").where(isnull("customer_key")).select("order_id")
    )
    orphans = prefilter_for_batch(tables["orders"], orphan_ids, "order_id").join(
        orphan_ids, "order_id", "left_semi"
    )
    return lookup_join(
        orphans,
        customers.select("customer_id"),
        "customer_id",
        "inner",
        source=tables.source("orders"),
    )
