"""Upsert incoming customers into the dimension. Existing surrogate keys are preserved, so stored facts stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillmart.functions.arithmetic import zero_if_null
from tillmart.operators.changes import detect_changes, label_changes
from tillmart.operators.ranking import add_surrogate_key
from tillmart.plans.incremental.typed import latest_delivered
from tillmart.schemas import EXTRACTS
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize


def update_dimension(incoming: DataFrame, gold: Layer) -> DataFrame:
    """Upsert a materialized batch of typed customers, assigning new customers keys above the current maximum.

    Only new and changed customers are written. Returns those rows with their ``change_kind``.
    """
    existing = gold.read("dim_customer")
    changes = materialize(detect_changes(existing, incoming, "customer_id"))
    is_new = isnull("customer_key")
    max_key = existing.agg(zero_if_null(F.max("customer_key"))).scalar()
    inserts = add_surrogate_key(
        changes.where(is_new).drop("customer_key"),
        "customer_id",
        "customer_key",
        max_key,
    )
    upserts = changes.where(~is_new).unionByName(inserts).select(existing.columns)
    gold.publish(gold.stage_changes("dim_customer", upserts, "customer_id"))
    return changes


def merge_customers(incoming: DataFrame, gold: Layer) -> DataFrame:
    """Merge incoming raw rows and return the dimension with each customer's ``previous_key`` and ``change_kind``."""
    previous_keys = gold.read("dim_customer").select(
        "customer_id", col("customer_key").alias("previous_key")
    )
    changes = update_dimension(
        materialize(latest_delivered(incoming, "customers")), gold
    )
    merged = gold.read("dim_customer").join(previous_keys, "customer_id", "left")
    customers = merged.select(
        "customer_id",
        "customer_key",
        "previous_key",
        *EXTRACTS["customers"].columns[1:],
    )
    return label_changes(customers, changes, "customer_id")
