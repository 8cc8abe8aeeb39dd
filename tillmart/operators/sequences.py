"""Skew-tolerant row numbers, lag and lead per key, even if one key has a third of all events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

_BLOCK_SECONDS = 3600


def with_lag_and_lead(
    events: DataFrame, key: str, timestamp_col: str, value: Column
) -> DataFrame:
    """Add each event's 1-based ``number`` within its key, and the ``value`` of its ``previous`` and ``next`` event.

    Events are ordered by ``timestamp_col`` (nulls first), which must be unique within a key. Each window partition
    covers one hour of one key, and one summary row per partition carries counts and values across the boundaries.
    """
    epoch_seconds = (col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    block_id = coalesce(floor(epoch_seconds / _BLOCK_SECONDS), lit(-(2**62)))
    with_blocks = events.withColumns(
        {"_block": block_id, "_value": struct(value.alias("value"))}
    )

    boundary_values = min_by("_value", struct(timestamp_col)).alias("first"), max_by(
        "_value", struct(timestamp_col)
    ).alias("last")
    key_window = Window.partitionBy(key).orderBy("_block")
    block_window = Window.partitionBy(key, "_block").orderBy(timestamp_col)
    block_summaries = (
        with_blocks.groupBy(key, "_block")
        .agg(count("*").alias("events"), *boundary_values)
        .select(
            key,
            "_block",
            (F.sum("events").over(key_window) - col("events")).alias("_earlier"),
            lag("last").over(key_window).alias("_before"),
            lead("first").over(key_window).alias("_after"),
        )
    )
    return with_blocks.join(block_summaries, [key, "_block"]).select(
        *events.columns,
        (col("_earlier") + row_number().over(block_window)).alias("number"),
        coalesce(lag("_value").over(block_window), "_before")["value"].alias(
            "previous"
        ),
        coalesce(lead("_value").over(block_window), "_after")["value"].alias("next"),
    )
