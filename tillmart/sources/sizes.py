"""Estimate table sizes without running a Spark job. Estimates only affect the choice of plan, never the result."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")`` (file size for stored data). PySpark has no public API for it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if auto-broadcast is disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the rows lie within ``spark.sql.autoBroadcastJoinThreshold``, the session's own idea of small."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
