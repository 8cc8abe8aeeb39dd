"""Control totals for all data stored in a warehouse, combined into one audit table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillmart.functions.arithmetic import total
from tillmart.operators.aggregates import union_with_label
from tillmart.plans.gold.load import audit_star
from tillmart.plans.reports.dashboard import audit_dashboard
from tillmart.schemas import SNAPSHOT
from tillmart.sources.layer import Layer


def control_figures(layers: Mapping[str, Layer]) -> DataFrame:
    """Return the current ``row_count`` and ``amount`` of each star table, quality check, segment and report."""
    star = layers["gold"].tables()
    audits_by_kind = {
        "star": audit_star(star).select("table_name", "row_count", "amount"),
        "check": layers["quality"]
        .read("dq_report")
        .select("check_name", lit(None).cast("bigint"), "check_value"),
        "segment": star[SNAPSHOT.name]
        .groupBy("segment_name")
        .agg(count("*"), total("monetary_value")),
        "report": audit_dashboard(layers["reports"].tables()),
    }
    control_totals = {
        kind: df.toDF("item_name", "row_count", "amount")
        for kind, df in audits_by_kind.items()
    }
    return union_with_label(control_totals, "item_kind")
