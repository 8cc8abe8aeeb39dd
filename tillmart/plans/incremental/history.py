"""SCD Type 2 order history: every version of each order with its validity period, for point-in-time queries.

A second table stores every reported state, including no-op updates: a late-arriving update may fall between
two identical states, which turns the second one into a separate version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tillmart.operators.dedupe import latest_by_key
from tillmart.operators.joins import lookup_join
from tillmart.operators.sequences import with_lag_and_lead
from tillmart.plans.incremental.orders import LOG_COLUMNS
from tillmart.plans.silver.tables import convert_columns
from tillmart.schemas import EXTRACTS
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

HISTORY = "order_history"
_STATES = "reported_order_states"
_ORDERS = EXTRACTS["orders"]
_ATTRIBUTES = _ORDERS.columns[1:]


def initialize_history(orders: DataFrame, layer: Layer) -> None:
    """Store typed orders as initial versions, with a null ``valid_from`` because their start time is unknown."""
    null_ts = lit(None).cast("timestamp_ntz")
    states = layer.stage(
        _STATES,
        orders.withColumns(
            {"update_id": lit(None).cast("bigint"), "changed_at": null_ts}
        ),
    )
    validity = (
        null_ts.alias("valid_from"),
        null_ts.alias("valid_to"),
        lit(True).alias("is_current"),
    )
    versions = layer.open(states).select(
        "order_id", lit(1).alias("version_number"), *_ATTRIBUTES, *validity
    )
    layer.publish(states, layer.stage(HISTORY, versions))


def extend_history(updates: DataFrame, layer: Layer) -> None:
    """Merge a change log, rebuilding versions only for the orders in it. Handles duplicate and late updates."""
    incoming = materialize(
        convert_columns(updates.where(isnotnull("order_id")), _ORDERS, keep=LOG_COLUMNS)
    )
    tables = layer.tables()
    order_ids = incoming.select("order_id").distinct()
    existing = lookup_join(
        tables[_STATES], order_ids, "order_id", "semi", tables.source(_STATES)
    )
    states = materialize(
        latest_by_key(
            incoming.unionByName(existing), ["order_id", "changed_at"], ["update_id"]
        )
    )
    changes = {_STATES: states, HISTORY: _build_versions(states)}
    layer.publish(
        *[
            layer.stage_changes(name, changes[name], "order_id", key_is_unique=False)
            for name in changes
        ]
    )


def orders_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the typed orders as of ``timestamp``."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    has_ended = col("valid_to") <= as_of
    return history.where(has_started & (col("is_current") | ~has_ended)).select(
        _ORDERS.columns
    )


def _build_versions(states: DataFrame) -> DataFrame:
    attributes = struct(*_ATTRIBUTES)
    with_previous = with_lag_and_lead(states, "order_id", "changed_at", attributes)
    changes = materialize(
        with_previous.where(~col("previous").eqNullSafe(attributes)).select(
            states.columns
        )
    )
    return with_lag_and_lead(
        changes, "order_id", "changed_at", col("changed_at")
    ).select(
        "order_id",
        col("number").cast("int").alias("version_number"),
        *_ATTRIBUTES,
        col("changed_at").alias("valid_from"),
        col("next").alias("valid_to"),
        isnull("next").alias("is_current"),
    )
