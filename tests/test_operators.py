"""Test operators against Spark's single-task equivalents or plain Python, and check partition balance under skew."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    lit,
    ntile,
    nvl,
    row_number,
    spark_partition_id,
    when,
)

from tests.comparison import sort_rows, rows_of
from tillmart.frames import create_small_df
from tillmart.operators import ranking
from tillmart.operators.changes import detect_changes
from tillmart.operators.clustering import cluster_by, z_order
from tillmart.operators.components import connected_components
from tillmart.operators.dedupe import dedupe_by_key, latest_by_key
from tillmart.operators.joins import (
    attach_scalars,
    find_orphans,
    find_hot_keys,
    lookup_join,
)
from tillmart.operators.quantiles import exact_median, histogram_percentiles

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def max_partition_fraction(df, partition_col) -> float:
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def create_df_with_ties(spark, num_rows: int):
    rng = random.Random(num_rows)
    rows = [
        (f"k{rng.random()}", i % 2, rng.choice([None, 1, 1, 1, 2, 3]), rng.random())
        for i in range(num_rows)
    ]
    return create_small_df(
        spark, rows, "id string, part int, coarse int, fine double"
    ).repartition(4)


def test_dedupe_keeps_one_whole_row_with_nulls_last(spark):
    rows = [
        ("k", "b", "x"),
        ("k", "a", None),
        ("k", None, "a"),
        ("k", "a", None),
        ("n", None, None),
        ("n", None, ""),
    ]
    deduped_df = dedupe_by_key(
        create_small_df(spark, rows, "id string, a string, b string").repartition(3),
        ["id"],
    )
    assert rows_of(deduped_df) == [("k", "a", None), ("n", None, "")]


def test_latest_by_key_preserves_nulls_in_latest_record(spark):
    rows = [("k", "z", 1, 9), ("k", None, 2, 2), ("k", "y", 2, 1)]
    latest_df = latest_by_key(
        create_small_df(spark, rows, "id string, value string, day int, n int"),
        ["id"],
        ["day", "n"],
    )
    assert rows_of(latest_df) == [("k", None, 2, 2)]


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows: a third with key 7, a sixth with the unknown key -1 and a sixth with a null key."""
    bucket = col("id") % 6
    key = when(bucket < 2, 7).when(bucket == 2, -1).when(bucket > 3, col("id") % 4999)
    return spark.range(600_000, numPartitions=16).withColumn("key", key)


def test_find_hot_keys_orders_by_descending_frequency(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert set(hot_keys) == {7, -1, None} and next(iter(hot_keys)) == 7
    assert list(hot_keys.values()) == sorted(hot_keys.values(), reverse=True)
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "key") == {}


def test_lookup_join_reuses_lookup_partitioning_without_hot_keys(spark, skewed, capsys):
    lookup_join(
        skewed, skewed.groupBy(col("key").alias("id")).count(), "id", source=skewed
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    salted_df = lookup_join(skewed, lookup_df, "key", how, source=skewed)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert (
        salted_df.toArrow().sort_by("id").to_pydict()
        == unsalted_df.toArrow().sort_by("id").to_pydict()
    )


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert (
        max_partition_fraction(
            lookup_join(skewed, lookup_df, "key"), spark_partition_id()
        )
        > 1 / 3
    )
    joined_df = lookup_join(skewed, lookup_df, "key", source=skewed).withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert (
        min(partitions_per_key[7], partitions_per_key[-1], partitions_per_key[None])
        >= 4
    )
    assert partitions_per_key[8] == 1


def test_find_orphans_ignores_null_keys(spark):
    child_df = create_small_df(spark, [("a",), ("b",), ("b",), (None,)], "key string")
    assert rows_of(
        find_orphans(
            child_df, create_small_df(spark, [("a",), (None,)], "key string"), "key"
        )
    ) == [("b", 2)]


def test_attach_scalars(spark):
    df = spark.range(3)
    result_df = attach_scalars(
        df, df.agg(F.max("id").alias("top"), F.count("*").alias("n"))
    )
    assert rows_of(result_df) == [(0, 2, 3), (1, 2, 3), (2, 2, 3)]


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 64, 1001])
def test_global_ntile_matches_window_functions(spark, count):
    df = create_df_with_ties(spark, count)
    order_by = [desc("coarse"), "id"]
    global_window = Window.orderBy(*order_by)
    expected_df = df.select(
        "*", row_number().over(global_window), ntile(5).over(global_window)
    )
    assert rows_of(ranking.global_ntile(df, order_by)) == rows_of(expected_df)


@pytest.mark.parametrize("within", [[], ["part"]])
@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 5), (1, 5), (4, 5), (13, 5), (500, 5), (500, 7), (9, 1)]
)
def test_add_ntiles_matches_window_function(spark, count, tiles, within):
    df = create_df_with_ties(spark, count)
    sort_exprs = {"a": -col("coarse"), "b": col("fine")}
    windows = [
        Window.partitionBy(*within).orderBy(expr.asc_nulls_last(), "id")
        for expr in sort_exprs.values()
    ]
    expected_df = df.select("*", *[ntile(tiles).over(window) for window in windows])
    assert rows_of(ranking.add_ntiles(df, sort_exprs, "id", tiles, within)) == rows_of(
        expected_df
    )


def test_duplicate_rows_are_distributed_across_blocks_with_unique_positions(spark):
    duplicates_df = spark.range(40_000, numPartitions=16).select(
        lit("same").alias("value")
    )
    assert (
        max_partition_fraction(
            ranking.sort_into_blocks(duplicates_df, ["value"]), col("_block")
        )
        <= 0.25
    )
    assert [
        position
        for _, position in rows_of(ranking.add_position(duplicates_df, ["value"]))
    ] == list(range(1, 40_001))


def test_running_totals_match_window_sum(spark):
    df = create_df_with_ties(spark, 300).withColumn("block", floor(col("fine") * 10))
    expected_df = df.withColumn(
        "sum",
        F.sum(nvl("coarse", lit(0))).over(Window.partitionBy("part").orderBy("fine")),
    )
    totals_df = ranking.add_running_totals(
        df, {"sum": col("coarse")}, "block", ["fine"], within=["part"]
    )
    assert rows_of(totals_df.select(expected_df.columns)) == rows_of(expected_df)


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(
    spark, configure
):
    df = create_df_with_ties(spark, 2000)
    keyed_rows = rows_of(ranking.add_surrogate_key(df, "id", "key", after=10))
    assert [row[0] for row in keyed_rows] == list(range(11, 2011))
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        rows_of(
            ranking.add_surrogate_key(df.repartition(7, "fine"), "id", "key", after=10)
        )
        == keyed_rows
    )


def test_top_k_overall_and_per_group(spark):
    df = spark.range(100).withColumn("part", when(col("id") < 99, 0))
    assert rows_of(ranking.top_k(df, [desc("id")], 2)) == [(98, 0, 2), (99, None, 1)]
    assert rows_of(ranking.top_k(df, [desc("id")], 2, ["part"])) == [
        (97, 0, 2),
        (98, 0, 1),
        (99, None, 1),
    ]


def test_exact_median(spark):
    rng = random.Random(1)
    groups = {
        size: [Decimal(rng.randrange(-300, 300)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 10, 999, 1000)
    }
    groups |= {
        0: [Decimal("0.10")] * 4,
        4: [Decimal("-0.01")] * 2 + [Decimal("2.00")] * 2,
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "g int, v decimal(5,2)",
    )
    expected = sort_rows(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
    assert rows_of(exact_median(df, ["g"], "v", Decimal("0.1"))) == expected


def test_histogram_percentiles(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(30) for _ in range(size))
        for size in (1, 2, 10, 100, 777)
    }
    df = create_small_df(
        spark,
        [(key, value, 1) for key in groups for value in groups[key]],
        "g int, v int, n int",
    )
    expected = [
        (n, n, values[ceil(n / 2) - 1], values[ceil(n * 9 / 10) - 1])
        for n, values in groups.items()
    ]
    assert (
        rows_of(histogram_percentiles(df, ["g"], "v", "n", {"p50": 50, "p90": 90}))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1400)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    for node, component in rows_of(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ):
        actual[component].add(node)
    assert {frozenset(nodes) for nodes in actual.values()} == set(expected.values())
    assert all(component in nodes for component, nodes in actual.items())


def test_detect_changes_uses_null_safe_equality(spark):
    current_df = create_small_df(
        spark,
        [("a", None, 1), ("b", "x", 2), ("c", "x", 3)],
        "id string, value string, key int",
    )
    incoming_df = create_small_df(
        spark, [("a", None), ("b", "X"), ("d", None)], "id string, value string"
    )
    changes_df = detect_changes(current_df, incoming_df, "id")
    assert rows_of(changes_df) == [
        ("b", "X", 2, "updated"),
        ("d", None, None, "inserted"),
    ]


def test_z_order_limits_files_per_value_for_both_keys(spark, configure):
    configure({"spark.sql.shuffle.partitions": 64})
    grid_df = (
        spark.range(300 * 100)
        .select(col("id") % 300 + 1, floor(col("id") / 300) + 1)
        .toDF("x", "y")
    )
    clustered_rows = rows_of(
        cluster_by(grid_df, z_order("x", 300, "y", 100)).select(
            "*", spark_partition_id()
        )
    )
    for axis in (0, 1):
        files_per_value = Counter(
            value for value, _ in {(row[axis], row[2]) for row in clustered_rows}
        )
        assert max(files_per_value.values()) <= 20
