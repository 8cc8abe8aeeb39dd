"""Schema-driven casting, cleaning and deduplication, shared by all nine raw extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, struct

from tillmart.frames import LazyTables
from tillmart.operators.dedupe import dedupe_by_key
from tillmart.schemas import EXTRACTS, Table


def convert_columns(
    raw_df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast, clean and rename every declared column without dropping rows. ``keep`` lists pass-through columns."""
    return raw_df.select(*[field.from_raw for field in table.fields], *keep).toDF(
        *table.columns, *keep
    )


def has_valid_key(table: Table) -> Column:
    """Return a predicate that is true when all key columns of a raw row are non-null after conversion."""
    return reduce(and_, map(isnotnull, table.key_from_raw()), lit(True))


def filter_and_deduplicate(raw_df: DataFrame, table: Table) -> DataFrame:
    """Drop raw rows with an invalid key, then deduplicate by key if ``table.deduplicated`` is set.

    Order lines and payments are never deduplicated, because dropping rows with monetary amounts needs manual review.
    """
    valid_df = raw_df.where(has_valid_key(table))
    if not table.deduplicated:
        return valid_df
    if not table.key_ignores_case:
        return dedupe_by_key(valid_df, table.key)
    return dedupe_by_key(
        valid_df.withColumn("_key", struct(*table.key_from_raw())), ["_key"]
    ).drop("_key")


def clean_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Filter, deduplicate and convert a raw table. Conversion runs last so that dropped rows are not converted."""
    return convert_columns(
        filter_and_deduplicate(raw_df.selectExpr(*table.raw_columns), table), table
    )


def convert_tables(raw_tables: LazyTables) -> LazyTables:
    """Convert the columns of all nine tables without filtering or deduplicating rows."""
    return LazyTables(
        EXTRACTS,
        lambda name: convert_columns(
            raw_tables[EXTRACTS[name].raw_name], EXTRACTS[name]
        ),
    )


def clean_tables(
    raw_tables: LazyTables, last_columns: Mapping[str, str] | None = None
) -> LazyTables:
    """Build the silver tables lazily from the raw tables, without storing anything.

    ``last_columns`` maps a table name to the last column to keep. Deduplication compares rows column by column,
    so later columns never affect the values kept for earlier ones and need not be read or shuffled. The
    optimizer cannot infer this, so they are pruned explicitly.
    """
    table_defs = EXTRACTS | {
        name: EXTRACTS[name].up_to(column)
        for name, column in (last_columns or {}).items()
    }

    def get_raw_table(name: str) -> DataFrame:
        return raw_tables[table_defs[name].raw_name]

    return LazyTables(
        table_defs,
        lambda name: clean_table(get_raw_table(name), table_defs[name]),
        get_raw_table,
    )
