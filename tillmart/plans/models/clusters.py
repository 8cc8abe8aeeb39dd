"""K-means customer clustering, for comparison with the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from tillmart.plans.segmentation.metrics import METRICS
from tillmart.sources.scratch import materialize


def _standardize(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in METRICS]
    ).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in stats.asDict().items()
    }
    return features.withColumns(scaled)


def cluster_customers(snapshot: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return each customer's ``cluster_id`` and ``distance`` from the cluster centroid.

    The three RFM metrics are log-transformed and standardized, so that neither their scales nor a few
    very large customers dominate the clustering.
    """
    log_metrics = [log1p(greatest(name, lit(0))).alias(name) for name in METRICS]
    features = _standardize(
        materialize(snapshot.select("customer_id", "segment_name", *log_metrics))
    )
    if features.isEmpty():
        assigned = features.withColumn("prediction", lit(0))
    else:
        vectors = features.withColumn("features", array_to_vector(array(*METRICS)))
        assigned = (
            KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(vectors).transform(vectors)
        )

    means = assigned.groupBy("prediction").agg(
        struct(*[avg(name).alias(name) for name in METRICS]).alias("mean")
    )
    distance = sqrt(sum((col(name) - col("mean")[name]) ** 2 for name in METRICS))
    # Safe to broadcast: ``means`` has at most k rows.
    return assigned.join(broadcast(means), "prediction").select(
        "customer_id",
        "segment_name",
        (col("prediction") + 1).alias("cluster_id"),
        distance.alias("distance"),
    )
