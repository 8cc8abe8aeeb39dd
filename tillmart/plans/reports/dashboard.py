"""The six tables behind the dashboard's four pages: overview, segments, categories and the target list."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import NumericType

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, total
from tillmart.operators.aggregates import union_with_label
from tillmart.plans.reports.measures import measures, overview
from tillmart.plans.reports.segments import category_matrix, target_list
from tillmart.plans.segmentation.summaries import get_segment_distribution
from tillmart.session import job_pool
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

# Maps each report to its control total column, used to reconcile it with other reports and the fact tables.
CONTROL_COLUMNS = {
    "report_overview": "revenue",
    "report_revenue_by_segment": "revenue",
    "report_segment_table": "orders",
    "segment_distribution": "customers",
    "report_category_by_segment": "item_revenue",
    "report_at_risk_list": "monetary_value",
}


def segment_measures(star: LazyTables, snapshot: DataFrame) -> DataFrame:
    """Compute the per-segment measures shared by two of the dashboard tables."""
    return measures(star, ["segment_name"], snapshot, with_lines=False)


def revenue_by_segment(measures_df: DataFrame) -> DataFrame:
    """Select payment count and revenue from :func:`segment_measures` for segments that have payments."""
    return measures_df.where(col("payments") > 0).select(
        "segment_name", "payments", "revenue"
    )


def segment_table(measures_df: DataFrame) -> DataFrame:
    """Select the segment comparison columns from :func:`segment_measures`."""
    return measures_df.select(
        "segment_name", "customers", "orders", "revenue", "aov", "revenue_per_customer"
    )


def dashboard_reports(
    star: LazyTables,
    snapshot: DataFrame,
    get_measures: Callable[[], DataFrame] | None = None,
) -> LazyTables:
    """Return the six reports by name. ``get_measures`` can supply precomputed :func:`segment_measures`."""
    get_measures = get_measures or partial(segment_measures, star, snapshot)
    builders = {
        "report_overview": lambda: overview(star),
        "report_revenue_by_segment": lambda: revenue_by_segment(get_measures()),
        "report_segment_table": lambda: segment_table(get_measures()),
        "segment_distribution": lambda: get_segment_distribution(snapshot),
        "report_category_by_segment": lambda: category_matrix(star, snapshot),
        "report_at_risk_list": lambda: target_list(star, snapshot),
    }
    return LazyTables(builders, lambda name: builders[name]())


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a report's numeric columns. ``row_label`` is the first column, or null if that column is numeric."""
    numeric_columns = [
        column.name
        for column in report.schema
        if isinstance(column.dataType, NumericType)
    ]
    label = (
        lit(None).cast("string")
        if report.columns[0] in numeric_columns
        else col(report.columns[0])
    )
    cast_df = report.select(
        label.alias("row_label"),
        *[col(name).cast(MONEY_TOTAL) for name in numeric_columns],
    )
    return cast_df.unpivot(
        "row_label", numeric_columns, "measure_name", "measure_value"
    )


def refresh_dashboard(
    star: LazyTables, snapshot: DataFrame, reports: Layer
) -> DataFrame:
    """Rebuild the six tables from the same star schema and snapshot, publish them together and return their audit."""
    with job_pool(reports.spark) as submit:
        measures_future = submit(lambda: materialize(segment_measures(star, snapshot)))
        report_dfs = dashboard_reports(star, snapshot, measures_future.result)
        staging_futures = [
            submit(lambda name: reports.stage(name, report_dfs[name]), name)
            for name in report_dfs
        ]
    reports.publish(*[future.result() for future in staging_futures])
    return audit_dashboard(reports.tables())


def audit_dashboard(reports: LazyTables) -> DataFrame:
    """Return the row count and control total of each stored dashboard table."""
    audits = {
        name: reports[name].agg(
            count("*").alias("row_count"), total(column).alias("control_total")
        )
        for name, column in CONTROL_COLUMNS.items()
    }
    return union_with_label(audits, "report_name")
