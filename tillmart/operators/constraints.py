"""Key, not-null, max-length and foreign key constraints. Parquet enforces none of them, so they are checked on load."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import zero_if_null
from tillmart.operators.aggregates import (
    aggregate_rows,
    find_duplicate_keys,
    alias_columns,
    null_cells,
    union_by_name,
    union_with_label,
)
from tillmart.operators.joins import find_orphans
from tillmart.operators.sieve import bloom_semi_join
from tillmart.schemas import Field, ForeignKey, Table
from tillmart.sources.sizes import fits_broadcast_threshold

DUPLICATE_KEY = "repeated key"


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


@dataclass(frozen=True)
class ValidationResult:
    """Result of :func:`validate_constraints`. ``breaches`` maps each violated rule to its row or key count.

    ``key_range`` is the minimum and maximum key, set only if the keys are contiguous integers.
    """

    table: str
    row_count: int
    null_cells: int
    violating_rows: int
    breaches: dict[str, int]
    key_range: tuple[int, int] | None = None

    @property
    def reason(self) -> str | None:
        """A readable summary of the violations, or None if there are none."""
        return (
            "; ".join(
                f"{rule} ({count})" for rule, count in sorted(self.breaches.items())
            )
            or None
        )

    def enforce(self) -> None:
        """Raise :class:`ConstraintViolation` if any constraint was violated."""
        if self.breaches:
            raise ConstraintViolation(f"{self.table}: {self.reason}")


def _exceeds_max_length(field: Field) -> Column:
    """Check the byte length first: it is cheap and avoids counting characters for nearly every value."""
    return (octet_length(field.name) > field.width) & (length(field.name) > field.width)


def row_violation_conditions(table: Table) -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when a row violates it."""
    null_checks = {f"null {name}": isnull(name) for name in table.required}
    length_checks = {
        f"{field.name} wider than {field.width}": _exceeds_max_length(field)
        for field in table.fields
        if field.width
    }
    return null_checks | length_checks


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def violates_row_constraint(table: Table) -> Column:
    """Return a condition that is true when a row matches any of :func:`row_violation_conditions`."""
    return _any(row_violation_conditions(table).values())


def _key_metrics(table: Table) -> dict[str, Column]:
    """Build aggregates over an input with one row per key, holding its ``rows`` and ``violating`` counts."""
    is_duplicate = col("rows") > 1
    metrics = {
        DUPLICATE_KEY: count_if(is_duplicate),
        "violating": zero_if_null(
            F.sum(when(is_duplicate, col("rows")).otherwise(col("violating")))
        ),
    }
    if [table.field(name).type for name in table.key] in (["int"], ["bigint"]):
        min_key = F.min(table.key[0])
        max_key = F.max(table.key[0])
        key_count = F.count(table.key[0])
        metrics["key range"] = when(
            max_key == min_key + (key_count - 1), struct(min_key, max_key)
        )
    return metrics


def _duplicate_key_metrics(
    df: DataFrame, key_cols: list[Column | str], table: Table
) -> DataFrame:
    """Count duplicate keys and their otherwise valid rows, prefiltering to keys with a duplicate hash."""
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    candidates = bloom_semi_join(
        hashed, find_duplicate_keys(hashed, ["_hash"]), "_hash"
    )
    key_counts = candidates.groupBy(*key_cols).agg(
        F.count("*").alias("rows"),
        count_if(~violates_row_constraint(table)).alias("sound"),
    )
    return key_counts.where(col("rows") > 1).agg(
        F.count("*").alias(DUPLICATE_KEY), F.sum("sound").alias("only repeated")
    )


def validate_constraints(
    df: DataFrame, table: Table, known_unique: bool = False
) -> ValidationResult:
    """Validate rows against their table definition. A row that violates several rules is counted once.

    All rules share one scan, except for additional unique columns. ``known_unique`` skips the primary key
    shuffle when the rows were just deduplicated by that key. For a large table with a string key column, the
    key is checked in a separate scan so that hashes are shuffled instead of strings.
    """
    rules = row_violation_conditions(table)
    counts = {
        "rows": F.count("*"),
        "null cells": null_cells(table.columns),
        "violating": count_if(_any(rules.values())),
        **{rule: count_if(condition) for rule, condition in rules.items()},
    }
    key_cols = [lower(name) if table.key_ignores_case else name for name in table.key]
    if not key_cols or known_unique:
        metrics_df = df.agg(*alias_columns(counts))
    elif any(
        table.field(name).type == "string" for name in table.key
    ) and not fits_broadcast_threshold(df):
        metrics_df = union_by_name(
            [
                df.agg(*alias_columns(counts)),
                _duplicate_key_metrics(df, key_cols, table),
            ]
        )
    else:
        sums = {name: zero_if_null(F.sum(name)) for name in counts}
        metrics_df = (
            df.groupBy(*key_cols)
            .agg(*alias_columns(counts))
            .agg(*alias_columns(sums | _key_metrics(table)))
        )
    duplicate_counts = [
        find_duplicate_keys(df, [name]).agg(F.count("*").alias(f"repeated {name}"))
        for name in table.unique
    ]

    metric_rows = union_by_name([metrics_df, *duplicate_counts]).collect()
    metrics = {
        name: value
        for row in metric_rows
        for name, value in row.asDict().items()
        if value
    }
    metrics["violating"] = metrics.get("violating", 0) + metrics.pop("only repeated", 0)
    totals = [metrics.pop(name, 0) for name in ("rows", "null cells", "violating")]
    key_range = metrics.pop("key range", None)
    return ValidationResult(
        table.name, *totals, breaches=metrics, key_range=key_range and tuple(key_range)
    )


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Report null count, over-length count and pass status, one row per required or length-limited column."""

    def column_metrics(field: Field) -> dict[str, Column]:
        return {
            "max_width": lit(field.width).cast("int"),
            "required": lit(field.name in table.required),
            "null_rows": count_if(isnull(field.name)),
            "too_wide_rows": (
                count_if(_exceeds_max_length(field))
                if field.width
                else lit(0).cast("bigint")
            ),
            "longest": (
                F.max(length(field.name)) if field.width else lit(None).cast("int")
            ),
        }

    constrained_fields = [
        field for field in table.fields if field.width or field.name in table.required
    ]
    report = aggregate_rows(
        df,
        "column_name",
        {field.raw_name: column_metrics(field) for field in constrained_fields},
    )
    violates_not_null = col("required") & (col("null_rows") > 0)
    return report.withColumn("passed", (col("too_wide_rows") == 0) & ~violates_not_null)


def _check_foreign_key(
    tables: LazyTables, child_table: str, fk: ForeignKey
) -> DataFrame:
    key = col(fk.column)
    key_counts = (
        tables[child_table]
        .where(key.isNotNull())
        .groupBy(key.alias("key"))
        .agg(F.count("*").alias("rows"))
    )
    parent_keys = (
        tables[fk.parent].select(col(fk.parent_column).alias("parent_key")).distinct()
    )
    is_orphan = isnull("parent_key")
    return key_counts.join(parent_keys, col("key") == col("parent_key"), "left").agg(
        lit(child_table).alias("fact_table"),
        lit(fk.column).alias("key_column"),
        zero_if_null(F.sum("rows")).alias("checked_rows"),
        zero_if_null(F.sum(when(is_orphan, col("rows")))).alias("violating_rows"),
        count_if(is_orphan).alias("missing_keys"),
    )


def check_foreign_keys(tables: LazyTables, table_defs: Iterable[Table]) -> DataFrame:
    """Return one row per declared foreign key, counting the non-null keys missing from the parent table."""
    checks = [
        _check_foreign_key(tables, table.name, fk)
        for table in table_defs
        for fk in table.foreign_keys
    ]
    return union_by_name(checks).withColumn("accepted", col("violating_rows") == 0)


def enforce_foreign_keys(
    tables: LazyTables,
    table_defs: Iterable[Table],
    validation_results: Iterable[ValidationResult] = (),
) -> None:
    """Raise :class:`ConstraintViolation` if any row references a parent that does not exist.

    If ``validation_results`` shows that a parent's primary keys are contiguous, only keys outside that range can
    be orphans. This check needs no join, and Parquet min/max statistics rule them out without reading the rows.
    """
    table_defs = list(table_defs)
    primary_keys = {table.name: table.key for table in table_defs}
    key_ranges = {
        (result.table, *primary_keys[result.table]): result.key_range
        for result in validation_results
    }

    def orphan_counts(child_df: DataFrame, fk: ForeignKey) -> DataFrame:
        if key_range := key_ranges.get((fk.parent, fk.parent_column)):
            return child_df.where(~col(fk.column).between(*key_range)).select(
                lit(1).alias("child_rows")
            )
        parent_keys = tables[fk.parent].select(col(fk.parent_column).alias(fk.column))
        return find_orphans(child_df, parent_keys, fk.column).select("child_rows")

    orphans_by_fk = {
        f"{table.name}.{fk.column}": orphan_counts(tables[table.name], fk)
        for table in table_defs
        for fk in table.foreign_keys
    }
    if (
        violations := union_with_label(orphans_by_fk, "link")
        .groupBy("link")
        .sum("child_rows")
        .collect()
    ):
        details = [f"{fk} ({count})" for fk, count in sorted(violations)]
        raise ConstraintViolation(f"rows without a parent: {', '.join(details)}")
