"""Entry points that run the constraint checks on a directory of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.constraints.violations import column_violations, key_violations
from tillmart.sources.landed import read_raw_tables


def enforce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys, distinguishing exact duplicates from conflicting records."""
    return key_violations(read_raw_tables(spark, data_dir))


def enforce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check columns against their not-null and maximum length constraints."""
    return column_violations(read_raw_tables(spark, data_dir))
