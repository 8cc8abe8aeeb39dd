"""Partition tables by hash bucket so a small batch reads only the buckets containing its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tillmart.operators.joins import prefilter_for_batch
from tillmart.sources.scratch import make_app_scoped_path
from tillmart.sources.sizes import fits_broadcast_threshold, get_shuffle_partitions

BUCKET_COLUMN = "key_bucket"


def assign_buckets(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add the hash bucket column and rebalance on it for a partitioned write."""
    return df.withColumn(BUCKET_COLUMN, pmod(xxhash64(key), lit(num_buckets))).hint(
        "rebalance", BUCKET_COLUMN
    )


def _get_batch_bucket_ids(batch_df: DataFrame, key: str, num_buckets: int) -> list[int]:
    return batch_df.agg(collect_set(pmod(xxhash64(key), lit(num_buckets)))).first()[0]


def read_matching_buckets(
    bucketed_df: DataFrame, batch_df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Read the buckets matching a materialized batch's keys, pruning all other partitions."""
    return bucketed_df.where(
        col(BUCKET_COLUMN).isin(_get_batch_bucket_ids(batch_df, key, num_buckets))
    ).drop(BUCKET_COLUMN)


class KeyIndex:
    """An index for repeated batch lookups against a static table with a unique key.

    The first lookup scans the table. A bucketed copy is only built on a later lookup, so a job that runs once
    avoids the cost of writing it. The copy stays in the checkpoint directory until the application exits.
    A batch with keys in every bucket gains nothing from partition pruning, so it also scans the table.
    """

    def __init__(self, table: DataFrame, key: str):
        self._table = table
        self._key = key
        self._buckets = get_shuffle_partitions(table)
        self._was_scanned = False
        self._copy: DataFrame | None = None

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows referenced by a materialized batch."""
        if fits_broadcast_threshold(self._table) or not self._was_scanned:
            self._was_scanned = True
            return prefilter_for_batch(self._table, batch_df, self._key)
        bucket_ids = _get_batch_bucket_ids(batch_df, self._key, self._buckets)
        if len(bucket_ids) == self._buckets:
            return prefilter_for_batch(self._table, batch_df, self._key)
        if self._copy is None:
            spark = self._table.sparkSession
            bucketed_df = assign_buckets(self._table, self._key, self._buckets)
            path = make_app_scoped_path(spark, "index")
            bucketed_df.write.parquet(path, partitionBy=BUCKET_COLUMN)
            self._copy = spark.read.schema(bucketed_df.schema).parquet(path)
        return prefilter_for_batch(
            self._copy.where(col(BUCKET_COLUMN).isin(bucket_ids)).drop(BUCKET_COLUMN),
            batch_df,
            self._key,
        )
