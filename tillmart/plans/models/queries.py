"""Model jobs, run on a directory of landed raw tables. The last 180 days are held out to evaluate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.models.clusters import cluster_customers
from tillmart.plans.models.delivery_time import (
    evaluate_delivery_days,
    predict_delivery_days,
)
from tillmart.plans.models.learning import publish_predictions
from tillmart.plans.models.recommendations import (
    evaluate_recommendations,
    recommend_categories,
)
from tillmart.plans.models.repurchase import (
    evaluate_churn,
    evaluate_value,
    predict_churn,
    predict_value,
)
from tillmart.plans.segmentation.queries import get_segments
from tillmart.plans.silver.queries import get_pruned_silver_tables, get_silver_tables
from tillmart.sources.layer import Layer


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six clusters by recency, frequency and monetary value, alongside their RFM segments."""
    return cluster_customers(get_segments(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unique customer's probability of not purchasing again within 180 days."""
    predictions = predict_churn(
        get_pruned_silver_tables(spark, data_dir, whole=["orders", "order_reviews"])
    )
    return publish_predictions(
        predictions, evaluate_churn, "churn", Layer.temporary(spark, "models")
    )


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unique customer's spend over the next 180 days."""
    predictions = predict_value(get_pruned_silver_tables(spark, data_dir))
    return publish_predictions(
        predictions, evaluate_value, "customer_value", Layer.temporary(spark, "models")
    )


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery days for each recent order from features available when it was placed."""
    predictions = predict_delivery_days(get_silver_tables(spark, data_dir))
    return publish_predictions(
        predictions,
        evaluate_delivery_days,
        "delivery_days",
        Layer.temporary(spark, "models"),
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five categories to each unique customer that they have not purchased but similar customers have."""
    recs = recommend_categories(get_pruned_silver_tables(spark, data_dir))
    return publish_predictions(
        recs,
        evaluate_recommendations,
        "recommendations",
        Layer.temporary(spark, "models"),
    )
