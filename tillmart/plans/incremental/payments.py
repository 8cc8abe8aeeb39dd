"""Merge delivered payments and maintain an audit ledger of every amount stored or sent for their keys.

For each order and sequence number the latest file takes precedence, so resent payments are never double-counted.
All of that file's payments for the key are kept, even if they differ; only exact duplicates are removed. The ledger
records every version with its file, ``times_sent`` and ``outcome``:

- ``kept``: appears exactly once in the silver payments.
- ``copy``: a duplicate of a kept payment, from an earlier file.
- ``displaced``: superseded by different values in the latest file, so its amount no longer counts.

Versions without a file come from the full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillmart.operators.aggregates import union_by_name
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.plans.incremental.typed import FILE_COLUMNS
from tillmart.plans.silver.tables import convert_columns, has_valid_key
from tillmart.schemas import EXTRACTS, PAYMENT_LEDGER
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

_PAYMENTS = EXTRACTS["order_payments"]
_VERSION = [*_PAYMENTS.columns, *FILE_COLUMNS]


def merge_payments(raw_df: DataFrame, silver: Layer) -> DataFrame:
    """Merge delivered raw rows and return all typed payments of the affected orders.

    The merge is idempotent, and the result does not depend on the order in which files are merged.
    """
    incoming = materialize(
        _count_duplicates(
            convert_columns(
                raw_df.where(has_valid_key(_PAYMENTS)), _PAYMENTS, keep=FILE_COLUMNS
            )
        )
    )
    order_ids = incoming.select("order_id").distinct()

    def read_affected_rows(table: str) -> DataFrame:
        tables = silver.tables()
        candidates = prefilter_for_batch(tables[table], incoming, "order_id")
        return _with_key(
            lookup_join(
                candidates, order_ids, "order_id", "inner", tables.source(table)
            )
        )

    existing = materialize(read_affected_rows(_PAYMENTS.name))
    has_ledger = silver.version(PAYMENT_LEDGER).load
    recorded = (
        read_affected_rows(PAYMENT_LEDGER).drop("outcome")
        if has_ledger
        else _with_key(incoming).limit(0)
    )
    versions = materialize(union_by_name([recorded, _with_key(incoming)]).distinct())
    unrecorded = lookup_join(
        existing, recorded.select("_key").distinct(), "_key", "left_anti"
    )
    matched, unmatched = (
        lookup_join(unrecorded, versions.select("_key").distinct(), "_key", how)
        for how in ("semi", "anti")
    )

    ledger = materialize(
        _with_outcomes(
            union_by_name(
                [versions, _with_key(_count_duplicates(matched.drop("_key")))]
            )
        )
    )
    merged = materialize(
        union_by_name([ledger.where(col("outcome") == "kept"), unmatched]).select(
            _PAYMENTS.columns
        )
    )
    changes = {_PAYMENTS.name: merged, PAYMENT_LEDGER: ledger}
    silver.publish(
        *[
            silver.stage_changes(name, changes[name], "order_id", key_is_unique=False)
            for name in changes
        ]
    )
    return merged


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("times_sent"))


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_key", struct(*_PAYMENTS.key))


def _with_outcomes(versions: DataFrame) -> DataFrame:
    file = struct(*FILE_COLUMNS)
    with_latest_file = lookup_join(
        versions, versions.groupBy("_key").agg(F.max(file).alias("winner")), "_key"
    )
    last_seen_file = F.max(file).over(Window.partitionBy(*_PAYMENTS.columns))
    outcome = when(file == col("winner"), "kept").when(
        last_seen_file == col("winner"), "copy"
    )
    return with_latest_file.select(
        *_VERSION, "times_sent", outcome.otherwise("displaced").alias("outcome")
    )
