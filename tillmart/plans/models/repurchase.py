"""Churn and customer value prediction.

Both models compute features at two observation points. The training set is observed one horizon before the
cutoff, so its labels are known by the cutoff. The scoring set is observed at the cutoff. With
``holdout_days=0`` the cutoff is the as-of date, and the scores are a forecast rather than a backtest.

With less than two horizons of history, training uses a shorter window and predictions are scaled to a full horizon.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY, zero_if_null
from tillmart.functions.orders import delay_days, delivery_days, is_rated
from tillmart.operators.aggregates import alias_columns
from tillmart.operators.joins import attach_scalars, lookup_join
from tillmart.operators.ranking import POSITION, add_position
from tillmart.plans.models.learning import (
    HORIZON_DAYS,
    age_in_days,
    orders_with_age,
    with_training_metadata,
    fit_predict_glm,
    with_missing_indicator,
)
from tillmart.plans.relations import (
    PERSON,
    categorized_lines,
    join_order_lines,
    with_person,
)
from tillmart.plans.segmentation.metrics import paid_per_order
from tillmart.sources.scratch import materialize

# Exponential decay constant: an order's contribution to momentum drops by a factor of e over this many days.
_MOMENTUM_DAYS = 120
# Prior weight, in orders, for shrinking a person's mean order value toward the global mean.
_PRIOR_ORDERS = 5


class _ObservationPoints(NamedTuple):
    """The cutoff's age in days and the number of days from the training observation point to the cutoff."""

    cutoff: int
    training_days: int

    @classmethod
    def of(cls, orders: DataFrame, holdout_days: int) -> _ObservationPoints:
        """Use a full horizon as the training window, or half the pre-cutoff history if that is shorter."""
        max_age = orders.agg(F.max("age")).first()[0] or 0
        return cls(
            holdout_days, min(max((max_age - holdout_days + 1) // 2, 1), HORIZON_DAYS)
        )

    @property
    def periods(self) -> float:
        """The number of training windows per horizon."""
        return HORIZON_DAYS / self.training_days


def _person_orders(silver: LazyTables, *extra_columns: Column) -> DataFrame:
    orders = orders_with_age(silver).join(
        paid_per_order(silver["order_payments"]), "order_id", "left"
    )
    return with_person(orders, silver).select(
        PERSON, "order_id", "as_of_date", "age", "paid", *extra_columns
    )


def _aggregate_per_observation_point(
    events: DataFrame, obs_points: _ObservationPoints, *aggregates: Column
) -> DataFrame:
    """Aggregate each person's events at both observation points; ``vantage`` is the point's age in days."""
    observation_age = explode(
        lit([obs_points.cutoff + obs_points.training_days, obs_points.cutoff])
    )
    return (
        events.withColumn("vantage", observation_age)
        .groupBy(PERSON, "vantage")
        .agg(*aggregates)
    )


def _purchase_histories(
    orders: DataFrame, obs_points: _ObservationPoints, *extra_aggregates: Column
) -> DataFrame:
    days_ago = col("age") - col("vantage")
    label_window_days = when(
        col("vantage") == obs_points.cutoff, HORIZON_DAYS
    ).otherwise(obs_points.training_days)
    is_history = days_ago >= 0
    in_label_window = days_ago.between(-label_window_days, -1)
    return _aggregate_per_observation_point(
        orders,
        obs_points,
        count_if(is_history).alias("orders"),
        F.min(when(is_history, days_ago)).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.sum(when(is_history, exp(-days_ago / _MOMENTUM_DAYS))).alias("momentum"),
        greatest(F.sum(when(is_history, col("paid"))), lit(0))
        .cast("double")
        .alias("spent"),
        count_if(in_label_window).alias("next_orders"),
        zero_if_null(F.sum(when(in_label_window, col("paid"))))
        .try_cast(MONEY)
        .alias("next_value"),
        *extra_aggregates,
    ).where(col("orders") > 0)


def _purchase_features() -> list[Column]:
    order_count = col("orders")
    recency = col("recency")
    tenure = col("tenure")
    missed_orders = recency * order_count / (tenure - recency + 60)
    return [
        log1p(recency),
        sqrt(recency / 365),
        log(tenure + 30),
        log(order_count),
        log1p("momentum"),
        log1p(missed_orders),
        log1p(col("spent") / order_count),
    ]


def _split(histories: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(histories)
    at_cutoff = col("vantage") == holdout_days
    return materialized.where(~at_cutoff), materialized.where(at_cutoff)


def _point_in_time_mean(value: Column, event_age: Column) -> Column:
    """Average ``value`` over rows where both the event and its order occurred by the observation point."""
    return avg(
        when((col("age") >= col("vantage")) & (event_age >= col("vantage")), value)
    )


def _enriched_purchase_histories(
    silver: LazyTables, holdout_days: int
) -> tuple[DataFrame, _ObservationPoints]:
    """Extend :func:`_purchase_histories` with delivery, rating and category count features."""
    delivery_columns = {
        "delivery_age": age_in_days("order_delivered_customer_date"),
        "wait": greatest(delivery_days(), lit(0)),
        "late_share": (delay_days() > 0).cast("int"),
    }
    orders = materialize(_person_orders(silver, *alias_columns(delivery_columns)))
    obs_points = _ObservationPoints.of(orders, holdout_days)
    delivery_means = [
        _point_in_time_mean(col(name), col("delivery_age")).alias(name)
        for name in ("wait", "late_share")
    ]
    person_orders = orders.select("order_id", PERSON, "as_of_date", "age")

    rated_reviews = silver["order_reviews"].where(is_rated())
    reviews = lookup_join(
        rated_reviews,
        person_orders,
        "order_id",
        "inner",
        silver.source("order_reviews"),
    )
    mean_rating = _point_in_time_mean(
        col("review_score"), age_in_days("review_answer_timestamp")
    )
    ratings = _aggregate_per_observation_point(
        reviews, obs_points, mean_rating.alias("rating")
    )

    lines = join_order_lines(person_orders, categorized_lines(silver), silver)
    first_purchases = lines.groupBy(PERSON, "category").agg(F.max("age").alias("age"))
    category_counts = _aggregate_per_observation_point(
        first_purchases,
        obs_points,
        count_if(col("age") >= col("vantage")).alias("categories"),
    )

    join_keys = [PERSON, "vantage"]
    return (
        _purchase_histories(orders, obs_points, *delivery_means)
        .join(ratings, join_keys, "left")
        .join(category_counts, join_keys, "left"),
        obs_points,
    )


def predict_churn(silver: LazyTables, holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each person's probability of not purchasing within the horizon, with the ``churned`` label."""
    features = [
        *_purchase_features(),
        *with_missing_indicator(log1p("wait")),
        zero_if_null("late_share"),
        *with_missing_indicator(col("rating")),
        log1p(zero_if_null("categories")),
    ]
    histories, obs_points = _enriched_purchase_histories(silver, holdout_days)
    training_set, scoring_set = _split(histories, holdout_days)
    churned = col("next_orders") == 0
    scored, metadata = fit_predict_glm(
        training_set, churned, features, "binomial", scoring_set
    )
    metadata["training_days"] = obs_points.training_days
    # Scale to the full horizon: with uncertain purchase rates, purchase odds are proportional to the window length.
    probability = col("prediction") / (
        col("prediction") + obs_points.periods * (1 - col("prediction"))
    )
    return scored.select(
        PERSON,
        churned.alias("churned"),
        with_training_metadata(probability, "churn_probability", metadata),
    )


def evaluate_churn(predictions: DataFrame) -> dict:
    """Compute ROC AUC and the mean squared error of both the model and the best constant baseline."""
    scored = predictions.select(
        col("churned").cast("double").alias("label"), "churn_probability"
    )
    metrics = scored.agg(
        count("*").alias("people"),
        avg((col("churn_probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("squared_error_of_constant"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    has_both_classes = bool(metrics.squared_error_of_constant)
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(scored) if has_both_classes else None,
    }


def predict_value(
    silver: LazyTables, holdout_days: int = HORIZON_DAYS, usual_quantile: float = 0.999
) -> DataFrame:
    """Return each person's expected spend within the horizon, with the ``actual_value``.

    The prediction is the expected order count from a Poisson regression times the person's mean order value,
    shrunk toward the global mean. Both means cap order values at the ``usual_quantile`` of the orders up to the
    cutoff, so that a single outlier cannot skew them. A quantile of 1 disables the cap.
    """
    orders = materialize(_person_orders(silver))
    obs_points = _ObservationPoints.of(orders, holdout_days)
    value_cap = (
        orders.where(col("age") >= holdout_days)
        .agg(percentile_approx("paid", usual_quantile))
        .scalar()
    )
    orders = orders.withColumn(
        "usual", greatest(least(zero_if_null("paid"), value_cap), lit(0))
    )
    capped_spend = (
        F.sum(when(col("age") >= col("vantage"), col("usual")))
        .cast("double")
        .alias("usual")
    )
    training_set, scoring_set = _split(
        _purchase_histories(orders, obs_points, capped_spend), holdout_days
    )
    scored, metadata = fit_predict_glm(
        training_set, col("next_orders"), _purchase_features(), "poisson", scoring_set
    )
    metadata["training_days"] = obs_points.training_days

    global_mean = scoring_set.agg(
        (F.sum("usual") / F.sum("orders")).alias("overall_order_value")
    )
    order_value = (col("usual") + _PRIOR_ORDERS * col("overall_order_value")) / (
        col("orders") + _PRIOR_ORDERS
    )
    predicted = with_training_metadata(
        col("prediction") * obs_points.periods * order_value,
        "predicted_value",
        metadata,
    )
    return attach_scalars(scored, global_mean).select(
        PERSON, col("next_value").alias("actual_value"), predicted
    )


def evaluate_value(predictions: DataFrame) -> dict:
    """Compute the top predicted quintile's share of actual value and the ratio of predicted to actual value."""
    num_people = predictions.count()
    actual = col("actual_value").cast("double")
    ranked = add_position(predictions, [desc("predicted_value"), PERSON])
    metrics = ranked.agg(
        try_divide(
            F.sum(when(col(POSITION) <= num_people // 5, actual)), F.sum(actual)
        ).alias("top_fifth_share"),
        try_divide(F.sum("predicted_value"), F.sum(actual)).alias(
            "predicted_over_actual"
        ),
    )
    return {"people": num_people, **metrics.first().asDict()}
