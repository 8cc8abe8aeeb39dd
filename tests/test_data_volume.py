"""Tests for the shuffle and write volume of warehouse steps when tables are too large to broadcast."""

import re
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_matches_expected_sql, rows_of
from tests.samples import write_landing_tables
from tillmart.operators.constraints import DUPLICATE_KEY, validate_constraints
from tillmart.operators.joins import (
    replace_ids_with_keys,
    prefilter_for_batch,
    exclude_keys,
)
from tillmart.plans.gold import facts
from tillmart.plans.gold.load import store_star
from tillmart.plans.gold.star import without_canceled
from tillmart.plans.incremental.payments import merge_payments
from tillmart.plans.quality.checks import key_checks
from tillmart.plans.reports.dashboard import CONTROL_COLUMNS, dashboard_reports
from tillmart.plans.segmentation.snapshot import (
    totals_with_customer_key,
    refresh_snapshot,
)
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.warehouse.run import Load, Warehouse
from tillmart.schemas import EXTRACTS, SNAPSHOT
from tillmart.sources.buckets import KeyIndex
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

NUM_ROWS = 40_000
ID_BYTES = 32


def create_synthetic_table(spark, *expressions: str, rows: int = NUM_ROWS):
    """Materialize a synthetic table from SQL expressions over a sequential ``id``."""
    return materialize(spark.range(rows, numPartitions=2).selectExpr(*expressions))


@pytest.fixture
def shuffled_by(spark, like_a_cluster):
    """Provide a function that runs a job and returns its result and the shuffle bytes written."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_shuffle(job):
        existing_files = list_shuffle_files()
        result = job()
        return result, sum(
            path.stat().st_size for path in list_shuffle_files() - existing_files
        )

    return measure_shuffle


@pytest.mark.parametrize("key_is_unique", [True, False])
def test_merge_on_read_does_not_shuffle_unchanged_rows(
    spark, layer, shuffled_by, key_is_unique
):
    layer.refresh(
        "table",
        create_synthetic_table(
            spark, "md5(string(nullif(id, 1000))) AS key", "0 AS edition"
        ),
    )
    for version, rows in ((1, 200), (2, 50)):
        changes_df = create_synthetic_table(
            spark, "md5(string(id)) AS key", f"{version} AS edition", rows=rows
        )
        layer.publish(
            layer.stage_changes("table", changes_df, "key", key_is_unique=key_is_unique)
        )
    version_counts_df = layer.read("table").groupBy("edition").count()
    actual, shuffle_bytes = shuffled_by(lambda: rows_of(version_counts_df))
    assert actual == [(0, NUM_ROWS - 200), (1, 150), (2, 50)]
    assert shuffle_bytes < NUM_ROWS * ID_BYTES / 8


def test_batch_join_does_not_shuffle_full_table(spark, shuffled_by):
    table_df, batch_df = (
        create_synthetic_table(
            spark, "md5(string(nullif(id DIV 2, 7))) AS key", rows=rows
        )
        for rows in (NUM_ROWS, 200)
    )
    result_dfs = prefilter_for_batch(table_df, batch_df, "key").join(
        batch_df, "key", "left_semi"
    ), exclude_keys(table_df, batch_df, "key")
    counts, shuffle_bytes = shuffled_by(lambda: [df.count() for df in result_dfs])
    assert counts == [198, NUM_ROWS - 198]
    assert shuffle_bytes < NUM_ROWS * ID_BYTES / 8


def test_stored_ids_are_smaller_than_raw_strings(spark, layer):
    layer.refresh("table", create_synthetic_table(spark, "md5(string(id)) AS key"))
    assert (
        sum(path.stat().st_size for path in Path(layer.path).rglob("*.parquet"))
        < NUM_ROWS * ID_BYTES * 0.7
    )


def test_key_validation_does_not_shuffle_key_strings(spark, shuffled_by):
    table = EXTRACTS["order_payments"].keys_only()
    key_exprs = (
        f"md5(string(nullif(id % {NUM_ROWS - 3}, 0))) AS order_id",
        "1 AS payment_sequential",
    )
    payments_df = create_synthetic_table(spark, *key_exprs)
    result, shuffle_bytes = shuffled_by(
        lambda: validate_constraints(payments_df, table)
    )
    assert (
        result.row_count,
        result.violating_rows,
        result.breaches[DUPLICATE_KEY],
    ) == (NUM_ROWS, 6, 3)
    assert shuffle_bytes < NUM_ROWS * ID_BYTES * 0.7


def test_order_item_key_checks_shuffle_each_order_id_once(
    spark, empty_dir, shuffled_by
):
    item_id_expr = "int(CASE id % 20 WHEN 0 THEN NULL WHEN 1 THEN NULL WHEN 2 THEN 8 ELSE id % 20 - 4 END) AS order_item_id"
    items_df = create_synthetic_table(
        spark,
        "md5(string(id DIV 20)) AS order_id",
        item_id_expr,
        "'p' AS product_id",
        "'s' AS seller_id",
    )
    result, shuffle_bytes = shuffled_by(
        key_checks(
            get_silver_tables(spark, empty_dir).replacing(order_items=items_df)
        ).first
    )
    assert (
        result.dup_order_items,
        result.orphan_order_items,
        result.orphan_items_sellers,
    ) == (NUM_ROWS // 10, NUM_ROWS, NUM_ROWS)
    assert shuffle_bytes < NUM_ROWS * ID_BYTES * 0.7


@pytest.mark.parametrize("lines_change", [False, True])
def test_resumed_star_load_reuses_staged_tables_unless_input_changed(
    spark, awkward_dir, tmp_path, monkeypatch, lines_change
):
    written_tables = []
    failing_tables = {"fact_payments"}
    original_stage = Layer.stage

    def mock_stage(layer, table, *args, **kwargs):
        if table in failing_tables:
            raise OSError("the disk is full")
        written_tables.append(table)
        return original_stage(layer, table, *args, **kwargs)

    monkeypatch.setattr(Layer, "stage", mock_stage)
    with pytest.raises(OSError):
        Warehouse(spark, str(tmp_path)).run(
            Load(landed_dir=awkward_dir, stages=("silver", "gold"))
        )
    restarted_warehouse = Warehouse(spark, str(tmp_path))
    silver = restarted_warehouse.layers["silver"]
    gold = restarted_warehouse.layers["gold"]
    assert not gold.versions()
    if lines_change:
        silver.refresh("order_items", silver.read("order_items").limit(3))

    written_tables.clear()
    failing_tables.clear()
    restarted_warehouse.resume()
    assert sorted(written_tables) == (
        sorted(gold.versions()) if lines_change else ["fact_payments"]
    )
    assert gold.read("fact_order_items").count() == silver.read("order_items").count()


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    """Build synthetic silver tables with five items per order, skewed so 75% of items reference at most 100 products."""
    ids = [md5(str(i).encode()).hexdigest() for i in range(NUM_ROWS // 5)]
    product_ids = [
        ids[i % 100 if i % 4 else i % len(ids)] for i in range(NUM_ROWS - 2)
    ] + [None, "unknown"]
    tables = {
        **dict.fromkeys(["customers", "products"], [(entity_id,) for entity_id in ids]),
        "orders": [
            (entity_id, entity_id, "delivered", "2018-01-01") for entity_id in ids
        ],
        "order_items": [
            (ids[i // 5], str(i % 5), product_ids[i], None, None, "2")
            for i in range(NUM_ROWS)
        ],
        "order_payments": [(entity_id, "1", "wallet", "1", "10") for entity_id in ids],
    }
    return get_silver_tables(
        spark, write_landing_tables(tmp_path_factory.mktemp("landed"), **tables)
    )


@pytest.fixture(scope="module")
def star(spark, typed):
    gold = Layer.temporary(spark, "gold")
    refresh_snapshot(store_star(typed, gold), gold)
    return gold.tables()


@pytest.mark.parametrize(
    "name",
    ["report_overview", "report_revenue_by_segment", "report_category_by_segment"],
)
def test_reports_on_stored_star_shuffle_surrogate_keys_instead_of_ids(
    star, like_a_cluster, capsys, name
):
    report_df = dashboard_reports(star, star[SNAPSHOT.name])[name]
    report_df.explain("formatted")
    assert not re.search(
        r"ReadSchema: .*(customer|product)_id", capsys.readouterr().out
    )
    assert report_df.agg(F.sum(CONTROL_COLUMNS[name])).first()[0] == 2 * NUM_ROWS


def test_excluding_canceled_orders_does_not_shuffle_remaining_items(star, shuffled_by):
    orders_df = star["fact_orders"].withColumn("is_canceled", col("customer_key") <= 10)
    count, shuffle_bytes = shuffled_by(
        without_canceled(star.replacing(fact_orders=orders_df))[
            "fact_order_items"
        ].count
    )
    assert count == NUM_ROWS - 50
    assert shuffle_bytes < NUM_ROWS


def test_order_item_batch_shuffles_only_matching_orders_and_products(
    typed, star, shuffled_by
):
    batch_df = materialize(typed["order_items"].limit(100))
    expected, baseline_bytes = shuffled_by(
        lambda: rows_of(facts.fact_order_items(batch_df, star))
    )
    actual, shuffle_bytes = shuffled_by(
        lambda: rows_of(facts.fact_order_items_for_batch(batch_df, star))
    )
    assert actual == expected and len(actual) == 100
    assert shuffle_bytes < baseline_bytes / 4


def test_payment_upsert_does_not_shuffle_unaffected_orders(
    spark, typed, layer, shuffled_by, configure
):
    configure({"spark.sql.shuffle.partitions": 2})
    existing_count = layer.refresh("order_payments", typed["order_payments"]).count()
    payment_exprs = (
        "md5('0')",
        "'1'",
        "'wallet'",
        "'1'",
        "'25'",
        "'new.csv'",
        "timestamp_ntz '2018-02-01'",
    )
    columns = [*EXTRACTS["order_payments"].raw_columns, "file_name", "arrived_at"]
    incoming_df = create_synthetic_table(
        spark,
        *[f"{expr} AS {name}" for expr, name in zip(payment_exprs, columns)],
        rows=1,
    )
    _, shuffle_bytes = shuffled_by(lambda: merge_payments(incoming_df, layer))
    assert rows_of(layer.read("order_payments").groupBy("payment_value").count()) == [
        (10, existing_count - 1),
        (25, 1),
    ]
    assert shuffle_bytes < existing_count * ID_BYTES / 2


def test_batches_with_keys_in_every_bucket_do_not_copy_the_table(
    spark, like_a_cluster, written_plans
):
    table_df, batch_df = (
        create_synthetic_table(spark, "md5(string(id)) AS key", rows=rows)
        for rows in (NUM_ROWS, 500)
    )
    index = KeyIndex(table_df, "key")
    written_plans.clear()
    for _ in range(3):
        assert index.rows_for(batch_df).join(batch_df, "key").count() == 500
    assert not written_plans


def test_broadcasting_hot_product_keys_reduces_shuffle(spark, configure, shuffled_by):
    products_df = create_synthetic_table(
        spark, "md5(string(id)) AS product_id", "id + 1 AS product_key", rows=2000
    )
    skewed_id_expr = "if(id % 5 = 0, nullif(id DIV 5 % 2100, 0), id % 50)"
    items_df = create_synthetic_table(
        spark,
        "md5(string(id)) AS order_id",
        f"md5(string({skewed_id_expr})) AS product_id",
    )

    def resolve_product_keys():
        keyed_df, restore_ids = replace_ids_with_keys(
            items_df, products_df, "product_id", "product_key", source=items_df
        )
        return rows_of(
            restore_ids(keyed_df).select("order_id", "product_id", "product_key")
        )

    expected, baseline_bytes = shuffled_by(resolve_product_keys)
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    actual, shuffle_bytes = shuffled_by(resolve_product_keys)
    assert actual == expected and len(actual) == NUM_ROWS
    assert shuffle_bytes < baseline_bytes / 2


@pytest.mark.parametrize("threshold", ["200", "2k", "20k"])
def test_fact_order_items_is_correct_at_any_broadcast_threshold(
    spark, medium_dir, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    star_tables = store_star(
        get_silver_tables(spark, medium_dir), Layer.temporary(spark, "gold")
    )
    assert_matches_expected_sql(
        star_tables["fact_order_items"], "fact_order_items", medium_dir
    )


def test_order_items_and_totals_shuffle_customer_ids_only_once(
    typed, star, like_a_cluster, capsys
):
    for df in (
        facts.fact_order_items(typed["order_items"], star),
        totals_with_customer_key(star),
    ):
        df.explain("formatted")
        assert (
            len(re.findall(r"Exchange\nInput .*customer_id", capsys.readouterr().out))
            == 1
        )
