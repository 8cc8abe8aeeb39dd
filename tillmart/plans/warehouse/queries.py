"""Jobs that load a warehouse from a directory of landed tables and then query only the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from tillmart.functions.dates import date_literal, days_between
from tillmart.operators.aggregates import union_by_name, union_with_label
from tillmart.plans.gold.load import store_star
from tillmart.plans.reports.dashboard import CONTROL_COLUMNS, unpivot_report
from tillmart.plans.segmentation.metrics import get_snapshot_date
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.warehouse.run import STAGES, Load, Warehouse
from tillmart.sources.landed import deliveries, order_updates
from tillmart.sources.scratch import materialize, make_scratch_path

FIRST_REFRESH_AFTER_DAYS = 18


def reports_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six reports unpivoted to one row per cell, with and without canceled orders.

    The reports are built from a stored star schema and a snapshot scored with ``best_score=5``.
    """
    path = make_scratch_path(spark, "warehouse")
    gold = Warehouse(spark, path).layers["gold"]
    refresh_snapshot(
        store_star(get_silver_tables(spark, data_dir), gold), gold, best_score=5
    )

    def build_unpivoted_reports(exclude_canceled: bool) -> DataFrame:
        reports = {
            name: Warehouse(spark, path).report(name, exclude_canceled)
            for name in CONTROL_COLUMNS
        }
        return union_with_label(
            {name: unpivot_report(report) for name, report in reports.items()},
            "report_name",
        )

    return union_with_label(
        {
            "all": build_unpivoted_reports(False),
            "not_canceled": build_unpivoted_reports(True),
        },
        "scope",
    )


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and two incremental refreshes, and return the control totals after each run.

    The first refresh applies data that arrived up to 18 days after the snapshot date; the second applies the rest.
    """
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    warehouse.run(
        Load(
            landed_dir=data_dir, stages=[stage for stage in STAGES if stage != "bronze"]
        )
    )
    snapshot_date = date_literal(
        get_snapshot_date(warehouse.layers["gold"].tables()).first()[0]
    )

    def assign_run_number(arrival_column: str) -> Column:
        return when(
            days_between(snapshot_date, arrival_column) <= FIRST_REFRESH_AFTER_DAYS, 1
        ).otherwise(2)

    def audit_run(run_number: int) -> DataFrame:
        return materialize(
            warehouse.control_figures().select(lit(run_number).alias("run_number"), "*")
        )

    audits = [audit_run(0)]
    updates = order_updates(spark, data_dir)
    files = deliveries(spark, data_dir)
    for run_number in (1, 2):
        warehouse.refresh(
            updates.where(assign_run_number("received_at") == run_number),
            files.where(assign_run_number("arrived_at") == run_number),
        )
        audits.append(audit_run(run_number))
    return union_by_name(audits)
