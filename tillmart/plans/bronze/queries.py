"""Entry points for the delivery jobs, run on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.bronze.deliveries import land_dataset, validate_deliveries
from tillmart.sources.landed import deliveries
from tillmart.sources.layer import Layer


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered customer files as strings, regardless of line endings, quoting or byte-order mark."""
    bronze = Layer.temporary(spark, "bronze")
    return land_dataset(deliveries(spark, data_dir), "customers", bronze).drop(
        "arrived_at"
    )


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered review files as strings, preserving line breaks inside review comments."""
    bronze = Layer.temporary(spark, "bronze")
    return land_dataset(deliveries(spark, data_dir), "order_reviews", bronze).drop(
        "arrived_at"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file before loading it, and quarantine rejected records."""
    return validate_deliveries(
        deliveries(spark, data_dir), Layer.temporary(spark, "screening")
    )
