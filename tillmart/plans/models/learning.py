"""Shared model helpers: time-based splits, GLM training, and publishing predictions with evaluation metrics.

Time is measured as ``age``, the number of days before the as-of date. A model with ``holdout_days`` H is trained
only on events whose age is at least H, and is evaluated on more recent ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, lit

from tillmart.frames import LazyTables
from tillmart.functions.dates import days_between
from tillmart.operators.joins import attach_scalars
from tillmart.plans.relations import as_of_date, valid_orders
from tillmart.sources.layer import Layer

log = logging.getLogger(__name__)

HORIZON_DAYS = 180
_PRIOR_EXAMPLES = 2
_TRAINING = "training"


def age_in_days(column: str) -> Column:
    """Return the number of days from a date or timestamp column to the as-of date."""
    return days_between(column, "as_of_date")


def orders_with_age(silver: LazyTables) -> DataFrame:
    """Return the valid orders with ``as_of_date`` and ``age`` columns."""
    return attach_scalars(valid_orders(silver), as_of_date(silver)).withColumn(
        "age", age_in_days("purchase_date")
    )


def with_missing_indicator(feature: Column) -> list[Column]:
    """Return the zero-imputed feature and a missing indicator, so a linear model can learn the effect of nulls."""
    return [coalesce(feature, lit(0.0)), feature.isNull()]


def fit_predict_glm(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    family: str,
    predict_df: DataFrame,
) -> tuple[DataFrame, dict]:
    """Fit a GLM on ``train_df``. Return ``predict_df`` with a ``prediction`` column, and the training metadata.

    Regularization acts as a prior worth a fixed number of examples, so it stabilizes small training sets and weakens
    as they grow. If the label is constant or the training set is empty, no model is fitted: the prediction is
    that label or 0 respectively, and the metadata records the reason.
    """
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    training = train_df.select(
        label.cast("double").alias("label"), vector.alias("features")
    )
    count, mean, label_varies = training.agg(
        F.count("*"), avg("label"), F.max("label") > F.min("label")
    ).first()
    if not label_varies:
        reason = (
            "all examples have the same outcome" if count else "there are no examples"
        )
        log.warning("the prediction is a constant, because %s", reason)
        return predict_df.withColumn("prediction", lit(mean or 0.0)), {
            "examples": count,
            "not_learned": reason,
        }
    reg_param = 1e-4 + _PRIOR_EXAMPLES / count
    model = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=1e-3, aggregationDepth=3
    ).fit(training)
    return model.transform(predict_df.withColumn("features", vector)).drop(
        "features"
    ), {"examples": count}


def with_training_metadata(
    prediction: Column, name: str, training_metadata: dict
) -> Column:
    """Alias a prediction column and attach its training metadata for :func:`publish_predictions`."""
    return prediction.alias(name, metadata={_TRAINING: training_metadata})


def publish_predictions(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], dict],
    table: str,
    layer: Layer,
) -> DataFrame:
    """Publish predictions with their training metadata and the metrics from ``evaluate``. Return the stored table."""
    version = layer.stage(table, predictions)
    metrics = evaluate(layer.open(version))
    for field in predictions.schema:
        metrics |= field.metadata.get(_TRAINING, {})
    log.info("quality of %s on the held-out period: %s", table, metrics)
    layer.publish(version, notes={f"{table} quality": metrics})
    return layer.open(version)
