"""Delivery performance and the effect of delays on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    trunc,
    upper,
)

from tillmart.frames import LazyTables
from tillmart.functions import orders as terms
from tillmart.plans.relations import by_customer


def ratings_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews per order: the number of ``ratings``, total ``stars`` and number of ``low_ratings``."""
    return (
        reviews.where(terms.is_rated() & isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("ratings"),
            F.sum("review_score").alias("stars"),
            count_if(col("review_score") <= 2).alias("low_ratings"),
        )
    )


def mean_rating() -> Column:
    """Return the mean score as an aggregate over :func:`ratings_per_order`, weighting each review equally."""
    return F.sum("stars") / F.sum("ratings")


def delivery_performance(silver: LazyTables) -> DataFrame:
    """Summarize delivery time, approval time and lateness of delivered orders by purchase month and customer state."""
    delivered_orders = (
        silver["orders"]
        .where(terms.is_completed() & terms.purchase_date().isNotNull())
        .select(
            "customer_id",
            trunc(terms.purchase_date(), "month").alias("purchase_month"),
            terms.delivery_days().alias("delivery_days"),
            terms.approval_hours().alias("approval_hours"),
            (terms.delay_days() > 0).alias("is_late"),
        )
    )
    customer_states = silver["customers"].select(
        "customer_id", upper("customer_state").alias("customer_state")
    )
    return (
        by_customer(delivered_orders, customer_states, silver)
        .groupBy("purchase_month", "customer_state")
        .agg(
            count("*").alias("orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg("approval_hours").alias("avg_approval_hours"),
            count_if("is_late").alias("late_orders"),
            avg(col("is_late").cast("int")).alias("late_share"),
        )
    )


def ratings_by_delay(silver: LazyTables) -> DataFrame:
    """Aggregate ratings by weeks of delay, rounded up; 0 is the week ending on the promised date, null is unknown."""
    delays = silver["orders"].select(
        "order_id", ceil(terms.delay_days() / 7).cast("int").alias("delay_weeks")
    )
    return (
        delays.join(ratings_per_order(silver["order_reviews"]), "order_id")
        .groupBy("delay_weeks")
        .agg(
            F.sum("ratings").alias("reviews"),
            mean_rating().alias("avg_review_score"),
            F.sum("low_ratings").alias("low_reviews"),
        )
    )
