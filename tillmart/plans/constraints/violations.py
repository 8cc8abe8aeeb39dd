"""Detect constraint violations in the raw tables before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when, xxhash64

from tillmart.frames import LazyTables
from tillmart.operators.aggregates import union_with_label
from tillmart.operators.constraints import check_columns
from tillmart.operators.joins import lookup_join
from tillmart.plans.silver.tables import convert_tables, has_valid_key
from tillmart.schemas import EXTRACTS, Table
from tillmart.session import run_in_parallel
from tillmart.sources.scratch import materialize


def _key_violation_candidates(raw: DataFrame, table: Table) -> DataFrame:
    """Return all rows with an invalid or duplicate key, plus rare false positives from hash collisions.

    This shuffles only an 8-byte hash per key, and limits the full-row comparison to a few candidates.
    """
    hashed = raw.withColumn("_hash", xxhash64(*table.key_from_raw()))
    is_suspect = (count("*") > 1) | bool_or(~has_valid_key(table))
    suspect_hashes = (
        hashed.groupBy("_hash")
        .agg(is_suspect.alias("is_suspect"))
        .where("is_suspect")
        .select("_hash")
    )
    return lookup_join(
        hashed, materialize(suspect_hashes), "_hash", "left_semi", source=hashed
    ).drop("_hash")


def _key_violations(raw: DataFrame, table: Table) -> DataFrame:
    text_col, *int_cols = table.key_from_raw()
    key = [
        text_col.alias("key_text"),
        (int_cols[0] if int_cols else lit(None).cast("int")).alias("key_number"),
    ]
    distinct_rows = (
        _key_violation_candidates(raw, table)
        .groupBy(*raw.columns)
        .agg(count("*").alias("copies"))
    )
    key_counts = distinct_rows.groupBy(*key).agg(
        F.sum("copies").alias("row_count"), count("*").alias("versions")
    )

    is_null_key = (
        isnull("key_text") | isnull("key_number") if int_cols else isnull("key_text")
    )
    violation = (
        when(is_null_key, "null_key").otherwise("repeated_key").alias("violation")
    )
    violating_keys = key_counts.where(is_null_key | (col("row_count") > 1))
    return violating_keys.select(
        "key_text", "key_number", violation, "row_count", "versions"
    )


def key_violations(raw: LazyTables) -> DataFrame:
    """Return null and duplicate primary keys. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    keyed_tables = {
        name: raw[table.raw_name] for name, table in EXTRACTS.items() if table.key
    }
    spark = keyed_tables["orders"].sparkSession
    violations = run_in_parallel(
        spark,
        lambda name: _key_violations(keyed_tables[name], EXTRACTS[name]),
        keyed_tables,
    )
    return union_with_label(dict(zip(keyed_tables, violations)), "table_name")


def column_violations(raw: LazyTables) -> DataFrame:
    """Check every not-null or length-limited column over all raw rows, after type conversion."""
    typed = convert_tables(raw)
    return union_with_label(
        {name: check_columns(typed[name], table) for name, table in EXTRACTS.items()},
        "table_name",
    )
