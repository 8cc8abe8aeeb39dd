"""Aggregations and helpers for combining their results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending ``label_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_scalar_aggregates(single_row_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned_df = union_by_name(single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_rows(
    df: DataFrame, label_column: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per entry of ``aggregates`` in a single scan, with the entry's name in ``label_column``."""
    entries = [
        struct(lit(name).alias(label_column), *alias_columns(columns))
        for name, columns in aggregates.items()
    ]
    return df.agg(array(*entries).alias("_entries")).select(inline("_entries"))


def value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Count the rows per value as ``cnt``, treating null as a separate value."""
    return df.groupBy(column).agg(F.count("*").alias("cnt"))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, each with its ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )


def null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts null values across ``columns``."""
    return expr(" + ".join(f"count(*) - count(`{name}`)" for name in columns))


def characters(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts code points across the given string columns."""
    return expr(" + ".join(f"coalesce(sum(length(`{name}`)), 0)" for name in columns))


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate expression for the non-null value with the highest count. Ties go to the smallest value."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]
