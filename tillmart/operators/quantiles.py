"""Exact per-group quantiles computed from counts. Spark's built-ins would hold all of a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from tillmart.functions.arithmetic import integer_divide


def _add_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Add the sum of ``_rows`` over the preceding entries (``_before``) and over the whole group (``_total``)."""
    running_window = Window.partitionBy(*group_cols).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_before": F.sum("_rows").over(running_window) - col("_rows"),
            "_total": F.sum("_rows").over(group_window),
        }
    )


def histogram_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute weighted nearest-rank percentiles of a non-null, low-cardinality column, and the total weight."""
    counts = df.groupBy(*group_cols, value_col).agg(F.sum(weight_col).alias("_rows"))
    scaled_cumulative_weight = (col("_before") + col("_rows")) * 100
    percentiles = [
        F.min(
            when(scaled_cumulative_weight >= col("_total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return (
        _add_cumulative_counts(counts, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(F.sum("_rows").alias(weight_col), *percentiles)
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bin_width: Decimal
) -> DataFrame:
    """Compute the ``median`` and ``value_count`` of a non-null decimal column, per group with non-null keys.

    A coarse histogram locates the one or two bins that hold a group's middle values, and only those bins are
    ranked. A task therefore sees one row per bin of the value range, or one per distinct value in a bin,
    regardless of the group's size.
    """
    binned = df.withColumn(
        "_cell", floor(col(value_col).cast("double") / float(bin_width))
    )
    bin_cols = [*group_cols, "_cell"]
    row_count = count("*").alias("_rows")

    def contains_median(preceding_count: Column) -> Column:
        group_size = col("value_count")
        return (preceding_count <= integer_divide(group_size, 2)) & (
            preceding_count + col("_rows") >= integer_divide(group_size + 1, 2)
        )

    bins = _add_cumulative_counts(
        binned.groupBy(*bin_cols).agg(row_count), group_cols, "_cell"
    )
    bins = bins.withColumnsRenamed({"_before": "_before_cell", "_total": "value_count"})
    median_bins = bins.where(contains_median(col("_before_cell"))).drop("_rows")

    candidates = _add_cumulative_counts(
        binned.groupBy(*bin_cols, value_col).agg(row_count).join(median_bins, bin_cols),
        bin_cols,
        value_col,
    )
    middle_values = candidates.where(
        contains_median(col("_before_cell") + col("_before"))
    )
    return middle_values.groupBy(*group_cols, "value_count").agg(
        avg(value_col).alias("median")
    )
