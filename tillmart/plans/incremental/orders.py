"""Idempotent merge of the order change log into the silver orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tillmart.operators.dedupe import latest_by_key
from tillmart.plans.incremental.typed import upsert
from tillmart.plans.silver.tables import convert_columns
from tillmart.schemas import EXTRACTS
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

LOG_COLUMNS = ["update_id", "changed_at"]
LAST_UPDATES = "last_order_updates"


def _last_updates(updates: DataFrame) -> DataFrame:
    return latest_by_key(
        updates.where(isnotnull("order_id")), ["order_id"], ["changed_at", "update_id"]
    )


def latest_orders(updates: DataFrame) -> DataFrame:
    """Return the latest typed record for each changed order, regardless of arrival order and redeliveries."""
    return convert_columns(
        _last_updates(updates.drop("received_at")), EXTRACTS["orders"], keep=LOG_COLUMNS
    )


def land_updates(updates: DataFrame, bronze: Layer) -> DataFrame:
    """Store and return the latest update for each order in the log, across this log and all earlier ones.

    Applying these instead of the raw log prevents a late-arriving row from overwriting a newer change.
    """
    stored_version = bronze.version(LAST_UPDATES)
    if stored_version.load:
        order_ids = updates.select("order_id").distinct()
        updates = updates.unionByName(
            bronze.open(stored_version).join(order_ids, "order_id", "left_semi")
        )
    latest = materialize(_last_updates(updates))
    bronze.publish(bronze.stage_changes(LAST_UPDATES, latest, "order_id"))
    return latest


def upsert_orders(updates: DataFrame, silver: Layer) -> DataFrame:
    """Upsert the log into the silver orders, writing only changed rows. Return them with their change kind."""
    return upsert(latest_orders(updates).drop(*LOG_COLUMNS), "orders", silver)
