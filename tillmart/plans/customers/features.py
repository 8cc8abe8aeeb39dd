"""Per-person purchase, delivery, review and category features for churn prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY
from tillmart.functions.dates import days_between
from tillmart.functions.orders import delay_days, delivery_days
from tillmart.operators.aggregates import most_frequent
from tillmart.operators.joins import attach_scalars
from tillmart.plans.logistics.delivery import mean_rating, ratings_per_order
from tillmart.plans.relations import (
    PERSON,
    as_of_date,
    person_lines,
    valid_orders,
    with_person,
)
from tillmart.plans.segmentation.metrics import paid_per_order


def churn_features(silver: LazyTables) -> DataFrame:
    """Build one row of churn features per person with valid orders.

    Payments and reviews are pre-aggregated per order, and order lines per person, so that join fan-out cannot
    distort the metrics.
    """
    orders = (
        attach_scalars(valid_orders(silver), as_of_date(silver))
        .select(
            "order_id",
            "customer_id",
            days_between("purchase_date", "as_of_date").alias("age"),
            delivery_days().alias("delivery_days"),
            delay_days().alias("delay"),
        )
        .join(paid_per_order(silver["order_payments"]), "order_id", "left")
        .join(ratings_per_order(silver["order_reviews"]), "order_id", "left")
    )
    order_features = (
        with_person(orders, silver)
        .groupBy(PERSON)
        .agg(
            F.min("age").alias("recency_days"),
            F.max("age").alias("tenure_days"),
            count("*").cast("int").alias("frequency_orders"),
            F.sum("paid").try_cast(MONEY).alias("monetary_value"),
            avg("delivery_days").alias("avg_delivery_days"),
            count_if(col("delay") > 0).cast("int").alias("late_orders"),
            F.max("delay").alias("max_delay_days"),
            mean_rating().alias("avg_review_score"),
        )
    )
    category_units = person_lines(silver).groupBy(PERSON, "category").count()
    category_features = category_units.groupBy(PERSON).agg(
        count("*").cast("int").alias("category_count"),
        most_frequent(col("category"), col("count")).alias("top_category"),
    )
    return order_features.join(category_features, PERSON, "left").fillna(
        {"category_count": 0}
    )
