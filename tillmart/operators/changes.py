"""Change detection: distinguish inserts and updates from unchanged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tillmart.operators.joins import prefilter_for_batch

CHANGE_KIND = "change_kind"


def detect_changes(
    current_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows that are ``inserted`` or ``updated``, using null-safe comparison.

    Both inputs must have one row per key. Columns present only in ``current_df`` keep their values, or are null
    for inserted rows.
    """
    compared_values = struct(*[name for name in incoming_df.columns if name != key])
    preserved_columns = [
        name for name in current_df.columns if name not in incoming_df.columns
    ]
    existing_df = prefilter_for_batch(current_df, incoming_df, key).select(
        key, *preserved_columns, compared_values.alias("_before")
    )
    changed_df = incoming_df.join(existing_df, key, "left").where(
        ~col("_before").eqNullSafe(compared_values)
    )
    change_kind = when(isnull("_before"), "inserted").otherwise("updated")
    return changed_df.select(*current_df.columns, change_kind.alias(CHANGE_KIND))


def label_changes(df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Add each row's ``change_kind``; rows with no match in ``changes_df`` are ``unchanged``."""
    return df.join(changes_df.select(key, CHANGE_KIND), key, "left").fillna(
        {CHANGE_KIND: "unchanged"}
    )
