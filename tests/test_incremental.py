"""Test that incremental refreshes match a full load, are idempotent, and do not rewrite unchanged data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.comparison import rows_of
from tests.samples import read_landing_tables, update, write_landing_tables
from tillmart.frames import create_small_df
from tillmart.operators.constraints import enforce_foreign_keys
from tillmart.plans.bronze.deliveries import land_new_files
from tillmart.plans.gold.load import store_star
from tillmart.plans.incremental.customers import merge_customers
from tillmart.plans.incremental.deliveries import apply_deliveries
from tillmart.plans.incremental.orders import land_updates, upsert_orders
from tillmart.plans.incremental.star import apply_order_updates
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.silver.load import load_silver
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.schemas import EXTRACTS, STAR_TABLES
from tillmart.sources.landed import deliveries, order_updates, read_raw_tables
from tillmart.sources.layer import Layer


def collect_tables(tables) -> dict:
    with ThreadPoolExecutor() as pool:
        return dict(zip(tables, pool.map(rows_of, tables.values())))


def build_gold_layer(spark, data_dir: str, clustered: bool) -> Layer:
    gold = Layer.temporary(spark, "gold")
    refresh_snapshot(
        store_star(get_silver_tables(spark, data_dir), gold, clustered=clustered),
        gold,
        best_score=5,
    )
    return gold


@pytest.fixture(scope="module")
def merged_dir(awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case tables with their change log already applied and return the directory."""
    tables = read_landing_tables(awkward_dir)
    latest_updates = {
        row[3]: row[3:]
        for row in sorted(tables["order_updates"], key=lambda row: (row[1], row[0]))
    }
    orders = [row for row in tables["orders"] if row[0] not in latest_updates] + list(
        latest_updates.values()
    )
    return write_landing_tables(
        tmp_path_factory.mktemp("merged"), **{**tables, "orders": orders}
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_apply_order_updates_matches_full_load_and_is_idempotent(
    spark, awkward_dir, merged_dir, clustered
):
    gold = build_gold_layer(spark, awkward_dir, clustered)
    expected = collect_tables(build_gold_layer(spark, merged_dir, clustered).tables())
    assert collect_tables(gold.tables()) != expected
    for _ in range(2):
        assert (
            collect_tables(
                apply_order_updates(order_updates(spark, awkward_dir), gold).after
            )
            == expected
        )


def test_apply_deliveries_matches_full_load_and_is_idempotent(spark, awkward_dir):
    def collect_without_keys(tables) -> dict:
        return collect_tables(
            {name: df.drop("customer_key") for name, df in tables.items()}
        )

    bronze, silver, full_load = (
        Layer.temporary(spark, name) for name in ("bronze", "silver", "gold")
    )
    load_silver(read_raw_tables(spark, awkward_dir), silver)
    gold = build_gold_layer(spark, awkward_dir, clustered=True)
    first, second = (
        apply_deliveries(
            land_new_files(deliveries(spark, awkward_dir), bronze), silver, gold
        )
        for _ in range(2)
    )
    refresh_snapshot(
        store_star(silver.tables(), full_load, clustered=True), full_load, best_score=5
    )
    assert (
        collect_without_keys(first.before)
        != collect_without_keys(first.after)
        == collect_without_keys(full_load.tables())
    )
    assert collect_tables(second.after) == collect_tables(first.after)
    enforce_foreign_keys(second.after, STAR_TABLES.values())


def test_upsert_orders_is_idempotent(spark, layer, awkward_dir, merged_dir):
    layer.refresh("orders", get_silver_tables(spark, awkward_dir)["orders"])
    assert not upsert_orders(order_updates(spark, awkward_dir), layer).isEmpty()
    assert upsert_orders(order_updates(spark, awkward_dir), layer).isEmpty()
    assert rows_of(layer.read("orders")) == rows_of(
        get_silver_tables(spark, merged_dir)["orders"]
    )


def test_upsert_orders_handles_out_of_order_batches(
    spark, layer, awkward_dir, merged_dir
):
    layer.refresh("orders", get_silver_tables(spark, awkward_dir)["orders"])
    for batch_filter in (
        "update_id >= 40",
        "update_id < 20",
        "update_id BETWEEN 15 AND 45",
    ):
        upsert_orders(
            land_updates(order_updates(spark, awkward_dir).where(batch_filter), layer),
            layer,
        )
    assert rows_of(layer.read("orders")) == rows_of(
        get_silver_tables(spark, merged_dir)["orders"]
    )


def test_only_affected_month_partitions_are_rewritten_or_emptied(
    spark, layer, tmp_path
):
    orders = [
        ("stays", "c", None, "2018-01-05"),
        ("moves", "c", None, "2018-02-05"),
        ("undated", "c"),
    ]
    updates = [
        update(1, "moves", "c", "delivered", "0001-01-01"),
        update(2, "undated", "c", "canceled", "0001-01-31"),
    ]
    data_dir = write_landing_tables(
        tmp_path / "landed", customers=[("c",)], orders=orders, order_updates=updates
    )
    star = store_star(
        get_silver_tables(spark, data_dir),
        layer,
        ("dim_customer", "fact_orders"),
        clustered=True,
    )
    january_files = {
        path for path in star["fact_orders"].inputFiles() if "2018-01-01" in path
    }

    result = apply_order_updates(order_updates(spark, data_dir), layer)
    assert rows_of(result.by_month()) == [
        (None, 1, 0, 0, 0, 0, True),
        (date(1, 1, 1), 0, 2, 1, 1, 0, True),
        (date(2018, 1, 1), 1, 1, 0, 0, 0, False),
        (date(2018, 2, 1), 1, 0, 0, 0, 0, True),
    ]
    assert (
        set(star["fact_orders"].inputFiles())
        & set(result.after["fact_orders"].inputFiles())
        == january_files
    )
    rerun_result = apply_order_updates(order_updates(spark, data_dir), layer)
    assert collect_tables(rerun_result.after) == collect_tables(result.after)


def test_merge_customers_preserves_surrogate_keys_and_assigns_new_ones_sequentially(
    spark, layer, tmp_path
):
    data_dir = write_landing_tables(
        tmp_path / "landed",
        customers=[(name, "u", "1", "porto", "AA") for name in "abc"],
    )
    original_df = store_star(
        get_silver_tables(spark, data_dir), layer, ("dim_customer",)
    )["dim_customer"]
    original_keys = dict(rows_of(original_df.select("customer_id", "customer_key")))
    earlier_ts = datetime(2019, 1, 1)
    later_ts = datetime(2019, 1, 2)
    rows = [
        ("z.csv", earlier_ts, "a", "u", "1", "older", "AA"),
        ("y.csv", later_ts, "a", "u", "1", None, "AA"),
        ("y.csv", later_ts, "b", "u", "01", " porto", "AA"),
        ("y.csv", later_ts, "d", None, None, None, None),
        ("y.csv", later_ts, "e", None, None, None, None),
        ("y.csv", later_ts, None, "u", None, None, None),
    ]
    schema = f"file_name string, arrived_at timestamp_ntz, {EXTRACTS['customers'].raw_schema}"
    source_df = create_small_df(spark, rows, schema)

    merged = {
        row.customer_id: row for row in merge_customers(source_df, layer).collect()
    }
    change_kinds = [merged[name].change_kind for name in "abcde"]
    assert change_kinds == ["updated", "unchanged", "unchanged", "inserted", "inserted"]
    assert all(
        merged[name].customer_key == merged[name].previous_key == key
        for name, key in original_keys.items()
    )
    assert {
        (merged[name].customer_key, merged[name].previous_key) for name in "de"
    } == {(4, None), (5, None)}
    assert merged["a"].customer_city is None

    stored_rows = rows_of(layer.read("dim_customer"))
    assert {row.change_kind for row in merge_customers(source_df, layer).collect()} == {
        "unchanged"
    }
    assert rows_of(layer.read("dim_customer")) == stored_rows
