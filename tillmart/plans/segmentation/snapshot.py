"""Build and store the segmentation snapshot: one row per customer with RFM metrics, scores and segment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import zero_if_null
from tillmart.operators.constraints import validate_constraints
from tillmart.plans.gold.star import get_join_key
from tillmart.plans.segmentation.metrics import (
    account_totals,
    current_metrics,
    purchases,
)
from tillmart.plans.segmentation.scoring import add_scores, add_segments
from tillmart.schemas import SNAPSHOT
from tillmart.sources.layer import Layer, Version
from tillmart.sources.scratch import COMPRESSION, materialize

log = logging.getLogger(__name__)


def totals_with_customer_key(star: LazyTables) -> DataFrame:
    """Return totals per account with ``customer_key``, which is null for accounts not in ``dim_customer``."""
    customer_keys = star["dim_customer"].select("customer_id", "customer_key")
    join_key = get_join_key("customer", star["fact_orders"])
    return account_totals(purchases(star, join_key), join_key).join(
        customer_keys, join_key, "left"
    )


def stage_segmentation_snapshot(
    totals: DataFrame, star: LazyTables, gold: Layer, best_score: int
) -> tuple[Version, dict]:
    """Score the totals, stage and validate the snapshot, and return its version and the notes to publish.

    ``totals`` is the output of :func:`totals_with_customer_key`. Orders without a known customer are excluded,
    since there is no customer to target, and their count is recorded in the notes.
    """
    gold.create({SNAPSHOT.name: SNAPSHOT.schema})
    metrics = materialize(current_metrics(totals, star), compression=COMPRESSION)
    has_customer_key = isnotnull("customer_key")
    unmatched_order_count = (
        metrics.where(~has_customer_key)
        .agg(zero_if_null(F.sum("frequency_orders")))
        .first()[0]
    )
    if unmatched_order_count:
        log.warning(
            "%d valid orders have no known customer and are in no segment",
            unmatched_order_count,
        )

    segments = add_segments(
        add_scores(metrics.where(has_customer_key), best_score=best_score)
    )
    version = gold.stage(SNAPSHOT.name, segments.select(SNAPSHOT.columns))
    validate_constraints(gold.open(version), SNAPSHOT).enforce()
    return version, {
        "best_score": best_score,
        "orders_without_known_customer": unmatched_order_count,
    }


def refresh_snapshot(star: LazyTables, gold: Layer, best_score: int = 1) -> DataFrame:
    """Replace the stored snapshot and return it."""
    version, notes = stage_segmentation_snapshot(
        totals_with_customer_key(star), star, gold, best_score
    )
    gold.publish(version, notes=notes)
    return gold.open(version)
