"""Customer segmentation queries that run on a warehouse or a directory of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillmart.frames import LazyTables
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.segmentation import history, metrics, scoring, summaries
from tillmart.plans.segmentation.metrics import METRICS
from tillmart.plans.segmentation.scoring import SCORES, customer_segments
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.schemas import SNAPSHOT
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

_SEGMENT_COLUMNS = [*SCORES, "rfm_code", "segment_name"]


def get_best_score(spark: SparkSession, data_dir: str) -> int:
    """Return the ``best_score`` setting the warehouse was loaded with, or the default for landed tables."""
    return Layer.of_warehouse(spark, data_dir, "gold").notes().get("best_score", 1)


def get_segments(
    spark: SparkSession, data_dir: str, star: LazyTables | None = None
) -> DataFrame:
    """Return the snapshot stored with the star schema, or compute the segments if there is none."""
    star = star or get_unresolved_star(spark, data_dir)
    return (
        star[SNAPSHOT.name]
        if SNAPSHOT.name in star
        else customer_segments(star, get_best_score(spark, data_dir))
    )


def rfm_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date for recency: the latest purchase date of any order."""
    return metrics.get_snapshot_date(get_unresolved_star(spark, data_dir)).toDF(
        "as_of_date"
    )


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's last purchase date, order count and total paid over valid orders."""
    return metrics.customer_totals(get_unresolved_star(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unscored RFM metrics, plus one row with a null id for all unknown customers."""
    star = get_unresolved_star(spark, data_dir)
    totals = metrics.totals_with_unknown(star)
    as_of_date = col("snapshot_date").alias("as_of_date")
    metrics_df = metrics.current_metrics(totals, star)
    return metrics_df.select(
        "customer_id", as_of_date, "last_purchase_date", *METRICS, "aov"
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and exact quintile scores."""
    return get_segments(spark, data_dir).select("customer_id", *METRICS, *SCORES)


def rfm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each three-digit RFM code present in the data with its segment and customer count."""
    segments = get_segments(spark, data_dir)
    return segments.groupBy(*_SEGMENT_COLUMNS).agg(count("*").alias("customers"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM code and segment for import into a campaign tool."""
    return get_segments(spark, data_dir).select(
        "customer_id", "rfm_code", "segment_name"
    )


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored segment snapshot, or compute, validate and write one if there is none."""
    star = get_unresolved_star(spark, data_dir)
    if SNAPSHOT.name in star:
        return star[SNAPSHOT.name]
    return refresh_snapshot(
        star, Layer.temporary(spark, "gold"), get_best_score(spark, data_dir)
    )


def rfm_snapshot_best_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with 5 as the best score, alongside each customer's default segment."""
    star = get_unresolved_star(spark, data_dir)
    default_segments = customer_segments(star).withColumnRenamed(
        "segment_name", "default_segment"
    )
    reversed_segments = scoring.add_segments(scoring.reverse_scores(default_segments))
    return reversed_segments.select(
        "customer_id",
        "snapshot_date",
        *METRICS,
        "aov",
        *_SEGMENT_COLUMNS,
        "default_segment",
    )


def rfm_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute person-level segments, combining all accounts that share a ``customer_unique_id``."""
    star = get_unresolved_star(spark, data_dir)
    metrics_df = metrics.current_metrics(metrics.person_totals(star), star)
    person_segments = scoring.segment(
        metrics_df, "customer_unique_id", get_best_score(spark, data_dir)
    )
    return person_segments.select(
        "customer_unique_id",
        "snapshot_date",
        "accounts",
        *METRICS,
        "aov",
        *_SEGMENT_COLUMNS,
    )


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segments from approximate quintile boundaries. Tied values always get the same score."""
    star = get_unresolved_star(spark, data_dir)
    metrics_df = materialize(
        metrics.current_metrics(metrics.customer_totals(star), star).select(
            "customer_id", *METRICS
        )
    )
    scored = scoring.add_approximate_scores(metrics_df)
    return scoring.add_segments(
        scored
        if get_best_score(spark, data_dir) == 1
        else scoring.reverse_scores(scored)
    )


def rfm_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table with snapshots for the last eight quarter ends."""
    star = get_unresolved_star(spark, data_dir)
    gold = Layer.temporary(spark, "gold")
    return history.backfill_quarters(
        star, gold, best_score=get_best_score(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between segments over the 90 days up to the as-of date."""
    return history.migration(
        get_unresolved_star(spark, data_dir), best_score=get_best_score(spark, data_dir)
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment, largest first."""
    return summaries.get_segment_distribution(get_segments(spark, data_dir))


def rfm_score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quintile's value range and the number of customers whose score was decided by the tie-breaker."""
    return summaries.compute_score_bounds(get_segments(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by monetary value and compute their cumulative share of revenue."""
    return summaries.compute_revenue_concentration(
        metrics.customer_totals(get_unresolved_star(spark, data_dir))
    )
