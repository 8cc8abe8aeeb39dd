"""Column profiles of the raw tables, each computed in a single scan per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from tillmart.frames import LazyTables, create_small_df
from tillmart.functions.arithmetic import zero_if_null
from tillmart.functions.conversion import clean_text
from tillmart.operators.aggregates import (
    aggregate_rows,
    most_frequent,
    alias_columns,
    union_by_name,
    union_with_label,
)
from tillmart.schemas import EXTRACTS, Field

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def _column_metrics(name: str) -> dict[str, Column]:
    column = col(name)
    # The HLL sketch ignores empty strings, but they should count as a distinct value here.
    has_empty = (count_if(column == "") > 0).cast("int")
    return {
        "row_count": count("*"),
        "null_rows": count_if(column.isNull()),
        "blank_rows": count_if(trim(column) == ""),
        "longest": F.max(length(column)),
        "approx_distinct": hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))
        + has_empty,
    }


def column_profile(raw: LazyTables) -> DataFrame:
    """Profile each string column: exact null and blank counts, maximum length and approximate distinct count."""
    profiles = {
        table: aggregate_rows(
            df, "column_name", {name: _column_metrics(name) for name in df.columns}
        )
        for table, df in raw.items()
    }
    return union_with_label(profiles, "table_name")


def _conversion_outcomes(raw: DataFrame, fields: list[Field]) -> DataFrame:
    """Return one row per cell with its column name, a ``missing`` flag and any unparseable value as ``failure``."""

    def build_cell_struct(field: Field) -> Column:
        cell = {
            "column_name": lit(field.raw_name),
            "text": col(field.raw_name),
            "lost": field.from_raw.isNull(),
        }
        return struct(*alias_columns(cell))

    is_missing = clean_text(col("text")).isNull()
    failed_value = when(~is_missing & col("lost"), col("text"))
    cells = raw.select(inline(array(*map(build_cell_struct, fields))))
    return cells.select(
        "column_name", is_missing.alias("missing"), failed_value.alias("failure")
    )


def conversion_failures(raw: LazyTables) -> DataFrame:
    """Count values silently cast to null in each numeric or datetime column, and report the most frequent one."""
    typed_fields = {
        table: [field for field in table.fields if field.type != "string"]
        for table in EXTRACTS.values()
    }
    cells = {
        table.name: _conversion_outcomes(raw[table.raw_name], fields)
        for table, fields in typed_fields.items()
        if fields
    }
    group_keys = ["table_name", "column_name"]
    outcomes = (
        union_with_label(cells, "table_name")
        .groupBy(*group_keys, "missing", "failure")
        .count()
    )

    # Union in the declared columns so that columns of empty tables still get a row.
    names = [
        (table.name, field.raw_name)
        for table, fields in typed_fields.items()
        for field in fields
    ]
    declared_columns = create_small_df(
        outcomes.sparkSession, names, "table_name string, column_name string"
    )
    is_missing = col("missing")
    is_failed = isnotnull("failure")
    conditions = {
        "missing_rows": is_missing,
        "converted_rows": ~is_missing & ~is_failed,
        "failed_rows": is_failed,
    }
    counts = {
        name: zero_if_null(F.sum(when(condition, col("count"))))
        for name, condition in conditions.items()
    }
    top_failure = most_frequent(col("failure"), col("count")).alias("top_failure")
    return (
        union_by_name([outcomes, declared_columns])
        .groupBy(*group_keys)
        .agg(*alias_columns(counts), top_failure)
    )
