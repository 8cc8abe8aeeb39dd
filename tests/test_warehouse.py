"""End-to-end tests for loading from CSV files, resuming a failed load, and the CLI."""

import os

import pytest

from tests.comparison import assert_matches_sql, rows_of
from tests.samples import (
    format_csv,
    read_landing_tables,
    write_extracts,
    write_landing_tables,
)
from tillmart import cli
from tillmart.crosscheck import expected_sql
from tillmart.operators.constraints import ConstraintViolation
from tillmart.plans.bronze.load import extract_paths
from tillmart.plans.reports.queries import report_overview
from tillmart.plans.warehouse.run import Load, Warehouse
from tillmart.schemas import EXTRACTS, SNAPSHOT
from tillmart.sources.csv_files import MalformedCsv
from tillmart.sources.landed import order_updates, read_raw_tables
from tillmart.sources.layer import Layer, TableNotLoaded


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("extracts"), read_landing_tables(small_dir)
    )


@pytest.fixture(scope="module")
def loaded_path(spark, csv_dir, tmp_path_factory) -> str:
    """Return the path of a warehouse that has been loaded twice."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    for _ in range(2):
        Warehouse(spark, path).run(Load(extract_paths(csv_dir)))
    return path


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_csv_round_trip_preserves_raw_values(spark, loaded_path, small_dir):
    for name, expected_df in read_raw_tables(spark, small_dir).items():
        assert rows_of(
            Warehouse(spark, loaded_path).layers["bronze"].read(name)
        ) == rows_of(expected_df)


def test_malformed_extract_leaves_bronze_tables_unchanged(spark, csv_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    paths = extract_paths(csv_dir)
    warehouse.run(Load(paths, stages=["bronze"]))
    versions_before = warehouse.layers["bronze"].versions()
    with pytest.raises(MalformedCsv, match="sellers.csv"):
        warehouse.run(Load({**paths, "customers": paths["sellers"]}))
    assert warehouse.layers["bronze"].versions() == versions_before


def test_load_resumes_from_stored_state_after_gold_failure(
    spark, small_dir, tmp_path, monkeypatch
):
    original_stage = Layer.stage

    def fail_on_last_fact_table(layer, table, *args, **kwargs):
        if table == "fact_payments":
            raise OSError("lost the machine")
        return original_stage(layer, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(Layer, "stage", fail_on_last_fact_table)
        Warehouse(spark, str(tmp_path)).run(
            Load(landed_dir=small_dir, stages=["silver", "gold", "snapshot"])
        )

    warehouse = Warehouse(spark, str(tmp_path))
    silver_versions = warehouse.layers["silver"].versions()
    assert warehouse.remaining_stages() == ["gold", "snapshot"]
    with pytest.raises(TableNotLoaded):
        warehouse.layers["gold"].read("dim_customer")
    with pytest.raises(RuntimeError, match="resume"):
        warehouse.refresh(order_updates(spark, small_dir))

    warehouse.resume()
    assert warehouse.layers["silver"].versions() == silver_versions
    table_counts_df = (
        warehouse.status().groupBy("stage_name", "finished_in_run").count()
    )
    assert rows_of(table_counts_df) == [
        ("gold", 2, 7),
        ("silver", 1, 9),
        ("snapshot", 2, 1),
    ]
    snapshot_df = warehouse.layers["gold"].read(SNAPSHOT.name).drop("customer_key")
    assert_matches_sql(
        snapshot_df, expected_sql("rfm_snapshot_without_keys"), small_dir
    )

    gold_versions = warehouse.layers["gold"].versions()
    warehouse.resume()
    assert warehouse.layers["gold"].versions() == gold_versions


@pytest.mark.parametrize(
    "request_", [{"stages": ["platinum"]}, {}, {"landed_dir": "somewhere"}]
)
def test_invalid_load_config_is_rejected(request_):
    with pytest.raises(ValueError):
        Load(**request_)


def test_cli_loads_updates_and_compacts_warehouse(spark, command, small_dir, tmp_path):
    assert "report_at_risk_list" in command(
        "run", tmp_path, "--landed", small_dir, "--clustered"
    )
    assert "Champions" in command(
        "update", tmp_path, f"{small_dir}/raw_order_updates.parquet"
    )
    assert f"{tmp_path}/silver/orders/load_id=" in command(
        "tidy", tmp_path, "--loads", 2
    )

    layers = Warehouse(spark, str(tmp_path)).layers
    upsert_sql = (
        f"SELECT * EXCLUDE (change_kind) FROM ({expected_sql('orders_upsert')})"
    )
    assert_matches_sql(layers["silver"].read("orders"), upsert_sql, small_dir)
    assert (
        layers["reports"].read("report_overview").first().orders
        == layers["silver"].read("orders").count()
    )
    assert rows_of(report_overview(spark, str(tmp_path))) == rows_of(
        layers["reports"].read("report_overview")
    )


def test_strict_load_fails_on_duplicate_key_and_leaves_tables_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    valid_rows, duplicate_rows = (
        [("o", "1"), ("o", item_id)] for item_id in ("2", "01")
    )
    warehouse.run(
        Load(
            landed_dir=write_landing_tables(tmp_path / "sound", order_items=valid_rows),
            stages=["silver"],
            strict=True,
        )
    )
    versions_before = warehouse.layers["silver"].versions()
    with pytest.raises(ConstraintViolation, match="order_items: repeated key"):
        landed_dir = write_landing_tables(
            tmp_path / "repeated", order_items=duplicate_rows
        )
        warehouse.run(Load(landed_dir=landed_dir, stages=["silver"], strict=True))
    assert warehouse.layers["silver"].versions() == versions_before


def test_deliveries_propagate_to_reports_exactly_once_in_arrival_order(
    spark, command, tmp_path
):
    orders = [
        ("o1", "known", "delivered", "2018-01-01"),
        ("o2", "late", "delivered", "2018-02-01"),
    ]
    payments = [
        ("o1", "1", "wallet", "1", "10"),
        ("o1", "2", "wallet", "1", "1"),
        ("o2", "1", "wallet", "1", "200"),
    ]
    tables = {
        "customers": [("known",)],
        "orders": orders,
        "order_items": [("o2", "1")],
        "order_payments": payments,
    }
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    command(
        "run",
        warehouse,
        "--landed",
        write_landing_tables(tmp_path / "landed", **tables),
    )

    def write_inbox_file(dataset: str, name: str, arrival_time: int, *rows) -> None:
        path = inbox / dataset / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(format_csv(EXTRACTS[dataset].raw_columns, rows))
        os.utime(path, (arrival_time, arrival_time))

    write_inbox_file(
        "customers", "new", 2000, ("late", "u", "1", "porto", "AA"), ("too", "short")
    )
    write_inbox_file(
        "order_payments",
        "newer",
        2000,
        ("o1", "01", "wallet", "1", "30"),
        ("o2", "2", "voucher", "1", "4"),
    )
    command("deliver", warehouse, inbox)
    write_inbox_file("order_payments", "older", 1000, ("o1", "1", "wallet", "1", "20"))
    command("deliver", warehouse, inbox)

    bronze, _, _, gold, reports = Warehouse(spark, str(warehouse)).layers.values()
    customer_spend_df = gold.read(SNAPSHOT.name).select(
        "customer_key", "customer_id", "monetary_value"
    )
    assert rows_of(customer_spend_df) == [(1, "known", 31), (2, "late", 204)]
    assert rows_of(gold.read("fact_order_items").select("customer_key")) == [(2,)]
    assert rows_of(reports.read("report_overview").select("revenue", "customers")) == [
        (235, 2)
    ]
    assert bronze.read("delivered_order_payments").count() == 3
    assert rows_of(bronze.read("quarantine").select("file_name", "record")) == [
        ("customers/new.csv", "too,short")
    ]


def test_registered_tables_are_readable_from_new_session(
    spark, command, loaded_path, small_dir
):
    assert "shop_gold.fact_orders" in command(
        "register", loaded_path, "--prefix", "shop_"
    )
    assert_matches_sql(
        spark.newSession().table("shop_gold.dim_date"),
        expected_sql("dim_date"),
        small_dir,
    )


def test_sql_command_queries_stored_tables(command, loaded_path):
    assert "|Sunday" in command(
        "sql",
        loaded_path,
        "SELECT DISTINCT day_name FROM gold_dim_date WHERE is_weekend",
    )


@pytest.mark.parametrize(
    "name",
    ["seller_scorecard", "freight_by_distance", "report_segment_table", "enforce_keys"],
)
def test_named_query_runs_on_warehouse(
    spark, command, loaded_path, small_dir, tmp_path, name
):
    assert name in command("list")
    command("query", name, loaded_path, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), expected_sql(name), small_dir
    )


def test_failed_command_exits_with_error_message(command, tmp_path):
    with pytest.raises(SystemExit, match="no load has been started"):
        command("resume", tmp_path)
