"""Helpers for building date spines (contiguous date ranges)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
)

from tillmart.functions.dates import date_literal


def date_bounds(
    df: DataFrame, date_column: Column, fallback: tuple[date, date] | None = None
) -> DataFrame:
    """Return one row with ``first_day`` and ``last_day``, defaulting to ``fallback`` or null if there are no dates."""
    fallback_start, fallback_end = map(date_literal, fallback or (None, None))
    return df.select(date_column.alias("day")).agg(
        coalesce(F.min("day"), fallback_start).alias("first_day"),
        coalesce(F.max("day"), fallback_end).alias("last_day"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one row per ``date`` within the inclusive bounds. Four-digit years keep this under 3.7 million rows."""
    offsets = sequence(lit(0), datediff("last_day", "first_day"))
    days = bounds.select("first_day", explode(offsets).alias("offset"))
    return days.select(date_add("first_day", col("offset")).alias("date"))
