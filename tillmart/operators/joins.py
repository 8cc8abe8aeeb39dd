"""Skew-aware joins, for tables in which one key may hold a large share of the rows.

No full join side gets a broadcast hint: Spark broadcasts a table if it is small enough and shuffles otherwise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import ceil, log2
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillmart.operators.aggregates import union_by_name
from tillmart.operators.sieve import bloom_semi_join, bloom_anti_join
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast_threshold,
    get_shuffle_partitions,
)

_SAMPLE_BYTES_PER_PARTITION = 16 * 2**10
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_OCCURRENCES = 10
_SALT_BUCKETS_PER_PARTITION = 4
_SALT = "_salt"

# Sample size for finding a dimension's most referenced rows: a multiple of the broadcast threshold, capped at a
# fraction of the fact table.
_POPULARITY_SAMPLE_BROADCASTS = 5
_MAX_POPULARITY_FRACTION = 0.15
_ID_AND_KEY_BYTES = 40


@dataclass
class _HotKeyCacheEntry:
    """Cached hot keys for each sampled column of a table. The lock makes concurrent jobs share one sample."""

    columns: dict[str, dict] = field(default_factory=dict)
    lock: Lock = field(default_factory=Lock)


_hot_key_cache: WeakKeyDictionary[DataFrame, _HotKeyCacheEntry] = WeakKeyDictionary()


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Sample for keys that would each fill at least half a shuffle partition, and return their share of the rows.

    The result only affects how :func:`lookup_join` distributes its work; an undetected hot key is still joined.
    One sample covers all id columns of a table and is cached for the lifetime of its DataFrame.
    """
    cache_entry = _hot_key_cache.setdefault(rows, _HotKeyCacheEntry())
    with cache_entry.lock:
        if key not in cache_entry.columns:
            id_cols = [
                name
                for name in rows.columns
                if name.endswith("_id") and name not in cache_entry.columns
            ]
            cache_entry.columns |= _sample_hot_keys(
                rows, id_cols if key in id_cols else [key]
            )
        return cache_entry.columns[key]


def _sample_hot_keys(rows: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Sample each column's hot keys. There are at most twice as many as partitions, which bounds the rows collected."""
    num_partitions = get_shuffle_partitions(rows)
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(estimate_size_bytes(rows), 1)
    )
    sample = rows.select(*columns).sample(
        min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=1
    )
    grouped_col = coalesce(
        *[when(grouping(name) == 0, name) for name in columns]
    ).alias("_column")
    counts = sample.groupingSets([[], *([name] for name in columns)], *columns).agg(
        grouped_col, F.count("*").alias("_seen")
    )
    frequent = counts.where(col("_seen") >= _MIN_SAMPLE_OCCURRENCES).orderBy(
        desc("_seen")
    )
    top_counts = frequent.take(1 + 2 * num_partitions * len(columns))
    hot_keys = {name: {} for name in columns}
    for row in top_counts:
        share = row["_seen"] / top_counts[0]["_seen"]
        if row["_column"] and share >= 1 / (2 * num_partitions):
            hot_keys[row["_column"]][row[row["_column"]]] = share
    return hot_keys


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to ``table`` on ``key``, salting where needed to avoid skew.

    ``source`` is the stored table that the join keys come from, and is sampled for hot keys. If it has none,
    or either side is small, this is a plain join, which can reuse the existing partitioning. Without a
    ``source``, skew detection is left to adaptive query execution.
    """
    if source is None:
        return _salted_join(rows, table, key, how, hot={})
    if (
        fits_broadcast_threshold(source)
        or fits_broadcast_threshold(table)
        or not (hot := find_hot_keys(source, key))
    ):
        return rows.join(table, key, how)
    return _salted_join(rows, table, key, how, hot)


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, hot: dict
) -> DataFrame:
    """Join on the key and a salt, replicating each hot key's row of ``table`` in proportion to its share.

    Rows with a hot or null key derive the salt from their input partition id, so it is stable across task retries.
    The salt also makes both sides read directly from a shuffle, which adaptive query execution requires in order
    to split any remaining skewed partitions.
    """
    num_salts = get_shuffle_partitions(rows)
    keys_by_bucket_count = defaultdict(list)
    for value, share in hot.items():
        keys_by_bucket_count[
            min(
                2 ** ceil(log2(share * num_salts * _SALT_BUCKETS_PER_PARTITION)),
                num_salts,
            )
        ].append(value)
    num_buckets = when(isnull(key), num_salts)
    for count, values in keys_by_bucket_count.items():
        num_buckets = num_buckets.when(col(key).isin(values), count)
    num_buckets = num_buckets.otherwise(1)
    base_salt = pmod(F.hash(key), lit(num_salts))
    table_salt = (
        explode(sequence(base_salt, base_salt + num_buckets - 1)) if hot else base_salt
    )
    salted = rows.withColumn(_SALT, base_salt + spark_partition_id() % num_buckets)
    return salted.join(table.withColumn(_SALT, table_salt), [key, _SALT], how).drop(
        _SALT
    )


def prefilter_for_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Bloom-filter a large table by the keys of a materialized batch before a join. Return a small table as is.

    An outer join cannot broadcast its preserved side, so even a small batch would make it shuffle the whole
    table, as a large batch would in any join. Prefiltering the table needs only a scan.
    """
    return (
        table if fits_broadcast_threshold(table) else bloom_semi_join(table, batch, key)
    )


def exclude_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``. Only possible matches are shuffled."""
    if fits_broadcast_threshold(keys_df):
        return lookup_join(rows, keys_df, key, "left_anti", source)
    false_positives = lookup_join(
        bloom_semi_join(rows, keys_df, key), keys_df, key, "left_anti", source
    )
    return false_positives.unionByName(bloom_anti_join(rows, keys_df, key))


def _most_referenced_rows(
    key_map: DataFrame, source: DataFrame, business_id: str
) -> DataFrame:
    """Return the dimension's id/key pairs most referenced in a sample of ``source``, up to the broadcast threshold.

    The result is materialized so that every step of a plan, and every retry, sees the same rows.
    """
    threshold_bytes = get_broadcast_threshold(key_map)
    fraction = min(
        threshold_bytes * _POPULARITY_SAMPLE_BROADCASTS / estimate_size_bytes(source),
        _MAX_POPULARITY_FRACTION,
    )
    id_counts = (
        source.select(business_id)
        .sample(fraction, seed=1)
        .groupBy(business_id)
        .count()
        .where(col("count") > 1)
    )
    top_ids = id_counts.orderBy(desc("count"), business_id).limit(
        threshold_bytes // _ID_AND_KEY_BYTES
    )
    return materialize(key_map.join(broadcast(top_ids), business_id, "left_semi"))


def replace_ids_with_keys(
    facts: DataFrame,
    dimension: DataFrame,
    business_id: str,
    surrogate_key: str,
    source: DataFrame | None = None,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Two-phase version of :func:`resolve_key`, for large fact tables that are shuffled again downstream.

    Returns the facts with their surrogate key, and a function that restores their business ids after those
    shuffles. Both phases broadcast the dimension if it is small, or else its most referenced rows. Only the
    remaining facts need a shuffle join with the dimension, and they keep their ids throughout.
    """
    if (
        source is None
        or get_broadcast_threshold(facts) <= 0
        or fits_broadcast_threshold(source)
    ):
        return (
            resolve_key(facts, dimension, business_id, surrogate_key, source),
            lambda rows: rows,
        )

    key_map, parts = dimension.select(business_id, surrogate_key), []
    if not fits_broadcast_threshold(key_map):
        key_map = broadcast(_most_referenced_rows(key_map, source, business_id))
        facts, unmatched_facts = (
            facts.join(key_map, business_id, how) for how in ("left_semi", "left_anti")
        )
        parts.append(
            resolve_key(unmatched_facts, dimension, business_id, surrogate_key, source)
        )
    parts.append(
        facts.join(key_map, business_id, "left").withColumn(business_id, lit(None))
    )

    def restore_ids(rows: DataFrame) -> DataFrame:
        with_ids = rows.join(
            key_map.withColumnRenamed(business_id, "_id"), surrogate_key, "left"
        )
        return with_ids.withColumn(business_id, coalesce(business_id, "_id")).drop(
            "_id"
        )

    return union_by_name(parts), restore_ids


def resolve_key(
    facts: DataFrame,
    dimension: DataFrame,
    business_id: str,
    surrogate_key: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a dimension's surrogate key. Both key and id are null if the id is missing from the dimension."""
    resolved = lookup_join(
        facts, dimension.select(business_id, surrogate_key), business_id, source=source
    )
    return resolved.withColumn(
        business_id, when(isnotnull(surrogate_key), col(business_id))
    )


def filter_orphan_keys(
    aggregated: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Filter a DataFrame aggregated by ``key`` to the keys missing from ``parents``.

    An anti join would be equivalent, but the optimizer may push it below the aggregation, where a hot key
    still has all of its rows.
    """
    parent_keys = parents.select(key, lit(True).alias("_known"))
    return (
        aggregated.join(parent_keys, key, "left").where(isnull("_known")).drop("_known")
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys of ``children`` missing from ``parents``, each with its ``child_rows`` count."""
    key_counts = (
        children.where(isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("child_rows"))
    )
    return filter_orphan_keys(key_counts, parents, key)


def attach_scalars(rows: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery instead of a join."""
    subquery = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return rows.withColumn("_scalars", subquery).select(*rows.columns, "_scalars.*")
