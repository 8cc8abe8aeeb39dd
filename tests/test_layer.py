from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, isnull, lit, raise_error, when

from tests.comparison import rows_of
from tillmart.frames import create_small_df
from tillmart.session import run_in_parallel
from tillmart.sources.files import Journal
from tillmart.sources.layer import ConcurrentLoadError, Layer, TableNotLoaded
from tillmart.sources.metastore import register_layer
from tillmart.sources.scratch import materialize, make_scratch_path, scratch_scope

JAN, FEB, MAR = (date(2018, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "id string, value int")


@pytest.fixture
def dated(spark):
    return lambda *values: create_small_df(spark, values, "day date, value int")


def test_staged_rows_are_invisible_until_published(spark, layer, rows):
    staged_a = layer.stage("a", rows(("x", 1)))
    staged_b = layer.stage("b", rows(("y", 2)))
    with pytest.raises(TableNotLoaded):
        layer.read("a")
    layer.publish(staged_a, staged_b)
    assert {
        name: rows_of(table)
        for name, table in Layer(spark, layer.path).tables().items()
    } == {
        "a": [("x", 1)],
        "b": [("y", 2)],
    }


def test_self_overwrite_preserves_snapshot_isolation(layer, rows):
    before_df = layer.refresh("t", rows(("x", 1)))
    after_df = layer.refresh("t", before_df.withColumn("value", col("value") + 1))
    assert (rows_of(before_df), rows_of(after_df)) == ([("x", 1)], [("x", 2)])


def test_refresh_overwrites_only_target_table(layer, rows):
    layer.publish(
        layer.stage("t", rows(("old", 1))), layer.stage("other", rows(("x", 1)))
    )
    other_version = layer.version("other")
    layer.refresh("t", rows(("new", 2)))
    assert (
        rows_of(layer.read("t")) == [("new", 2)]
        and layer.version("other") == other_version
    )


def test_failed_write_leaves_table_unchanged(spark, layer, rows):
    layer.refresh("t", rows(("x", 1)))
    failing_df = spark.range(8).select(
        lit("y"), when(col("id") == 7, raise_error("disk full")).otherwise(0)
    )
    with pytest.raises(Exception, match="disk full"):
        layer.refresh("t", failing_df.toDF("id", "value"))
    assert rows_of(layer.read("t")) == [("x", 1)]


def test_declared_schema_is_enforced(layer, rows):
    layer.create({"t": "id string, value bigint"})
    assert layer.open(layer.version("t")).dtypes == [
        ("id", "string"),
        ("value", "bigint"),
    ]
    assert layer.open(layer.version("t")).isEmpty()
    with pytest.raises(ValueError, match="value"):
        layer.stage("t", rows(("x", 1)))


def test_conflicting_concurrent_write_is_rejected(layer, rows):
    slow_write = layer.stage("t", rows(("slow", 1)))
    fast_write = layer.stage("t", rows(("fast", 2)))
    layer.publish(fast_write)
    with pytest.raises(ConcurrentLoadError):
        layer.publish(slow_write)
    assert rows_of(layer.read("t")) == [("fast", 2)]


def test_appends_accumulate_rows(layer, rows):
    for value in (1, 1, 2):
        layer.publish(layer.stage_append("t", rows(("x", value))))
    assert rows_of(layer.read("t")) == [("x", 1), ("x", 1), ("x", 2)]


def test_merge_recent_does_not_rewrite_larger_base_load(layer, rows):
    expected = {f"k{number}": number for number in range(5000)}
    layer.refresh("t", rows(*expected.items()))
    (base_folder,) = layer.version("t").folders
    layer.publish(
        layer.stage_changes(
            "t", rows(("k1", -1), ("k2", None)), "id", removed=isnull("value")
        )
    )
    layer.publish(layer.stage_append("t", rows(("new", 1), ("newer", 1))))
    layer.publish(layer.stage_changes("t", rows(("new", 2)), "id"))
    layer.merge_recent("t", 3)
    del expected["k2"]
    assert (
        layer.version("t").folders[:-1] == [base_folder]
        and len(layer.version("t").changes) == 1
    )
    assert rows_of(layer.read("t")) == sorted(
        {**expected, "k1": -1, "new": 2, "newer": 1}.items()
    )


def test_appended_rows_are_not_overridden_by_earlier_changes(layer, rows):
    layer.refresh("t", rows(("a", 1), ("b", 1)))
    layer.publish(layer.stage_changes("t", rows(("a", 2)), "id", key_is_unique=False))
    layer.publish(layer.stage_append("t", rows(("a", 3), ("b", 3))))
    layer.publish(layer.stage_changes("t", rows(("b", 4)), "id", key_is_unique=False))
    assert rows_of(layer.read("t")) == [("a", 2), ("a", 3), ("b", 4)]
    assert register_layer(layer, "appended") and rows_of(
        layer.spark.table("appended.t")
    ) == rows_of(layer.read("t"))


def test_transaction_is_atomic_across_layers(spark, tmp_path, rows):
    layers = [
        Layer.of_warehouse(spark, str(tmp_path), name) for name in ("first", "second")
    ]

    def get_visibility_from_other_threads() -> list[bool]:
        with ThreadPoolExecutor() as pool:
            return list(pool.map(lambda layer: bool(layer.versions()), layers))

    with pytest.raises(OSError, match="lost the machine"), layers[0].transaction():
        layers[1].refresh("t", rows(("x", 1)))
        raise OSError("lost the machine")
    with layers[0].transaction():
        run_in_parallel(spark, lambda layer: layer.refresh("t", rows(("x", 2))), layers)
        assert rows_of(layers[1].read("t")) == [("x", 2)]
        assert get_visibility_from_other_threads() == [False, False]
    assert get_visibility_from_other_threads() == [True, True]


def test_superseded_load_is_removed_only_by_its_writer(spark, layer, rows):
    Layer(spark, layer.path).refresh("t", rows(("x", 1)))
    for value in (2, 3):
        layer.refresh("t", rows(("x", value)))
    other_run_path, own_path = layer.superseded_paths()
    layer.remove_own_superseded()
    assert layer.superseded_paths() == [other_run_path] and not Path(own_path).exists()
    assert rows_of(layer.read("t")) == [("x", 3)]


def test_registered_views_match_changed_partitioned_and_empty_tables(
    spark, layer, rows
):
    layer.refresh("changed", rows(("x", 1), ("y", 2)))
    layer.publish(layer.stage_changes("changed", rows(("x", 3)), rows().columns[0]))
    days_df = create_small_df(
        spark,
        [(1, date(2018, 1, 1)), (2, date(2018, 2, 1)), (3, None)],
        "n int, day date",
    )
    layer.publish(
        layer.stage("by_day", days_df, "day"),
        layer.stage("no_days", days_df.limit(0), "day"),
    )
    layer.publish(
        layer.stage_partitions("by_day", days_df.limit(0), "day", [date(2018, 1, 1)])
    )

    published_versions = layer.versions()
    assert register_layer(layer, "shown") == [
        "shown.changed",
        "shown.by_day",
        "shown.no_days",
    ]
    assert layer.versions() == published_versions
    for name, table_df in layer.tables().items():
        view_df = spark.table(f"shown.{name}")
        assert (view_df.dtypes, rows_of(view_df)) == (
            table_df.dtypes,
            rows_of(table_df),
        )
    assert rows_of(spark.table("shown.by_day")) == [(2, date(2018, 2, 1)), (3, None)]


def test_changes_upsert_delete_and_reinsert_keys(layer, rows):
    layer.refresh("t", rows(("a", 1), ("b", 1), ("c", 1), ("d", 1)))
    for batch in [("a", 2), ("b", None), ("c", None), ("e", 2)], [("a", 3), ("c", 3)]:
        layer.publish(
            layer.stage_changes("t", rows(*batch), "id", removed=isnull("value"))
        )
    expected = [("a", 3), ("c", 3), ("d", 1), ("e", 2)]
    assert rows_of(layer.read("t")) == expected

    layer.compact("t")
    assert rows_of(layer.read("t")) == expected
    assert len(layer.version("t").load_folders()) == 1
    assert len(layer.superseded_paths()) == 3 and all(
        Path(path).is_dir() for path in layer.superseded_paths()
    )


def test_changes_replace_all_rows_for_non_unique_key(layer, rows):
    layer.refresh("t", rows(("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)))
    for batch in [("a", 2), ("a", 2), ("a", 2)], [("a", 3), ("a", 3)]:
        layer.publish(layer.stage_changes("t", rows(*batch), "id", key_is_unique=False))
    assert rows_of(layer.read("t")) == [
        (None, 1),
        ("a", 3),
        ("a", 3),
        ("b", 1),
        ("b", 1),
    ]


def test_partition_overwrite_clears_listed_partitions_and_preserves_other_files(
    layer, dated
):
    layer.publish(
        layer.stage(
            "t", dated((JAN, 1), (FEB, 1), (MAR, 1), (None, 1)), partition_by="day"
        )
    )
    march_files = [path for path in layer.read("t").inputFiles() if str(MAR) in path]
    layer.publish(layer.stage_partitions("t", dated((JAN, 2)), "day", [JAN, FEB, None]))
    assert rows_of(layer.read("t")) == [(JAN, 2), (MAR, 1)]
    assert set(march_files) < set(layer.read("t").inputFiles())


def test_partition_overwrite_rejects_unpartitioned_table(layer, dated):
    layer.refresh("t", dated((JAN, 1)))
    with pytest.raises(ValueError, match="not partitioned"):
        layer.stage_partitions("t", dated((JAN, 2)), "day", [JAN])


def test_in_progress_load_is_not_listed_as_superseded(layer, rows):
    layer.refresh("t", rows(("x", 1)))
    layer.stage("t", rows(("x", 2)))
    assert layer.superseded_paths() == []


def test_journal_preserves_concurrent_updates(spark, tmp_path):
    def increment(_):
        Journal(spark, str(tmp_path)).update(
            lambda state: {"count": state.get("count", 0) + 1}
        )

    run_in_parallel(spark, increment, range(37))
    assert Journal(spark, str(tmp_path)).read() == {"count": 37}


def test_materialize_prevents_recomputing_nondeterministic_values(spark):
    df = materialize(
        spark.range(5).select(
            expr("java_method('java.util.UUID', 'randomUUID')").alias("token")
        )
    )
    assert rows_of(df) == rows_of(df)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    def create_scratch_table(_=None) -> Path:
        return Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        ).parent

    unscoped_folder = create_scratch_table()
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_table(),
            *run_in_parallel(spark, create_scratch_table, range(2)),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and create_scratch_table().exists()


def mock_session(spark, master: str, settings: dict):
    context = SimpleNamespace(
        master=master, applicationId="test", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_path_uses_shared_checkpoint_dir(spark, tmp_path):
    path = make_scratch_path(
        mock_session(spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}), "rows"
    )
    assert Path(path).parents[1] == tmp_path


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(mock_session(spark, "yarn", {}), "rows")
