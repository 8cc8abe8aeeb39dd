"""Entry points that run the customer analyses on a directory of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.customers import features, identity, loyalty, reach, tastes
from tillmart.plans.silver.queries import get_pruned_silver_tables
from tillmart.sources.landed import read_raw_tables
from tillmart.sources.layer import Layer


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase month cohort."""
    return loyalty.cohort_retention(get_pruned_silver_tables(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's repurchase intervals and whether they are overdue given their own history."""
    return loyalty.repurchase_intervals(get_pruned_silver_tables(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with purchase, delivery delay, review and category features."""
    return features.churn_features(
        get_pruned_silver_tables(spark, data_dir, whole=["orders"])
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's affinity for each category they bought, relative to all buyers."""
    return tastes.category_affinity(get_pruned_silver_tables(spark, data_dir))


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories frequently bought in the same order, for cross-selling."""
    return tastes.frequent_bundles(
        tastes.baskets(get_pruned_silver_tables(spark, data_dir))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that are transitively linked by shared person IDs."""
    return identity.identity_groups(read_raw_tables(spark, data_dir)["raw_customers"])


def approx_customers_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per category and month, and estimate distinct customers at four rollup levels."""
    sketches = reach.customer_sketches(get_pruned_silver_tables(spark, data_dir))
    return reach.customers_by_slice(
        Layer.temporary(spark, "reports").refresh(reach.SKETCHES, sketches)
    )
