"""Predict delivery time in days from features available when the order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import zero_if_null
from tillmart.functions.dates import days_between
from tillmart.functions.orders import delivery_days
from tillmart.operators.joins import lookup_join
from tillmart.plans.logistics.geography import shipments
from tillmart.plans.models.learning import (
    HORIZON_DAYS,
    age_in_days,
    orders_with_age,
    with_training_metadata,
    fit_predict_glm,
    with_missing_indicator,
)
from tillmart.sources.scratch import materialize


def _order_features(
    silver: LazyTables, plausible_promise: tuple[float, float]
) -> DataFrame:
    promised_days = days_between("purchase_date", "order_estimated_delivery_date")
    orders = orders_with_age(silver).select(
        "order_id",
        "customer_id",
        "age",
        age_in_days("order_delivered_customer_date").alias("delivery_age"),
        delivery_days().alias("actual_days"),
        when(promised_days.between(*plausible_promise), promised_days).alias(
            "promised_days"
        ),
    )
    product_weights = silver["products"].select("product_id", "product_weight_g")
    lines = lookup_join(
        silver["order_items"],
        product_weights,
        "product_id",
        source=silver.source("order_items"),
    )
    shipment_features = (
        shipments(lines, orders.select("order_id", "customer_id"), silver)
        .groupBy("order_id")
        .agg(
            avg("distance_km").alias("distance_km"),
            count("*").alias("units"),
            F.max("product_weight_g").alias("grams"),
        )
    )
    return orders.drop("customer_id").join(shipment_features, "order_id", "left")


def predict_delivery_days(
    silver: LazyTables,
    holdout_days: int = HORIZON_DAYS,
    plausible_promise: tuple[float, float] = (0, 365),
) -> DataFrame:
    """Predict delivery days for valid orders placed after the cutoff, training on deliveries completed by then.

    Delivery times are long-tailed, so the label is log-transformed, which targets the median. Promised days outside
    the ``plausible_promise`` range are treated as a data entry error: the order is kept, with that feature missing.
    """
    orders = materialize(_order_features(silver, plausible_promise))
    features = [
        *with_missing_indicator(log1p("promised_days")),
        *with_missing_indicator(sqrt(col("distance_km") / 1000)),
        log1p(zero_if_null("units")),
        log1p(greatest("grams", lit(0))),
    ]
    train_df = orders.where(
        (col("delivery_age") >= holdout_days) & (col("actual_days") >= 0)
    )
    holdout_df = orders.where(col("age") < holdout_days)
    scored, metadata = fit_predict_glm(
        train_df, log1p("actual_days"), features, "gaussian", holdout_df
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return scored.select(
        "order_id",
        "actual_days",
        with_training_metadata(predicted_days, "predicted_days", metadata),
    )


def evaluate_delivery_days(predictions: DataFrame) -> dict:
    """Compute the mean absolute error and bias (mean error), in days, over delivered orders."""
    error = col("predicted_days") - col("actual_days")
    metrics = predictions.where(col("actual_days") >= 0).agg(
        count("*").alias("deliveries"),
        avg(F.abs(error)).alias("absolute_error"),
        avg(error).alias("bias"),
    )
    return metrics.first().asDict()
