"""Idempotent upserts of changed and delivered rows into the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillmart.operators.changes import CHANGE_KIND, detect_changes
from tillmart.operators.dedupe import dedupe_by_key, latest_by_key
from tillmart.plans.silver.tables import convert_columns, has_valid_key
from tillmart.schemas import EXTRACTS
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

# Columns that identify a delivered file, in the sort order used to pick the latest one.
FILE_COLUMNS = ["arrived_at", "file_name"]


def latest_delivered(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Return one typed row per delivered key, from the latest file that contains it."""
    table = EXTRACTS[dataset]
    keyed = raw_df.where(has_valid_key(table)).withColumn(
        "_key", struct(*table.key_from_raw())
    )
    return convert_columns(
        latest_by_key(
            dedupe_by_key(keyed, ["_key", *FILE_COLUMNS]), ["_key"], FILE_COLUMNS
        ),
        table,
    )


def upsert(incoming: DataFrame, table: str, silver: Layer) -> DataFrame:
    """Upsert one row per key into a stored table, writing only changed rows. Return them with their change kind."""
    (key,) = EXTRACTS[table].key
    changes = materialize(detect_changes(silver.read(table), incoming, key))
    silver.publish(silver.stage_changes(table, changes.drop(CHANGE_KIND), key))
    return changes
