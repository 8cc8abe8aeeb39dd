"""Test that incremental warehouse refreshes cause no data loss, duplicates, partial commits or stale reads."""

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.comparison import rows_of, run_sql
from tests.samples import format_csv, update, write_landing_tables
from tillmart.catalog import all_queries
from tillmart.crosscheck import expected_sql
from tillmart.frames import create_small_df
from tillmart.plans.bronze.deliveries import QUARANTINE, land_new_files, read_seen_files
from tillmart.plans.incremental.history import (
    HISTORY,
    extend_history,
    orders_as_of,
    initialize_history,
)
from tillmart.plans.incremental.payments import merge_payments
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.warehouse import run as warehouse_run
from tillmart.plans.warehouse.queries import warehouse_incremental_run
from tillmart.plans.warehouse.run import STAGES, Load, Warehouse
from tillmart.schemas import EXTRACTS, PAYMENT_LEDGER, SNAPSHOT
from tillmart.session import run_in_parallel
from tillmart.sources.landed import deliveries, read_inbox_files, order_updates
from tillmart.sources.layer import TableNotLoaded

STAGES_AFTER_BRONZE = list(STAGES)[1:]
MERGE_QUERIES = {
    "silver_orders": "orders_upsert",
    "silver_customers": "dim_customer_incremental_without_keys",
    "silver_order_payments": "payments_upsert",
    "silver_order_reviews": "reviews_upsert",
}
METRIC_PROJECTIONS = {
    "load_gold": "'star', table_name, row_count, amount",
    "dq_report": "'check', check_name, NULL, check_value",
    "rfm_snapshot_without_keys": "'segment', segment_name, count(*), coalesce(sum(monetary_value), 0)",
    "dashboard_refresh": "'report', report_name, row_count, control_total",
}


def compute_full_load_metrics(output_dir, tables: dict) -> list[tuple]:
    """Upsert incoming data into the silver tables using SQL, then compute full-load metrics on the merged tables."""
    data_dir = write_landing_tables(output_dir, **tables)
    connection = duckdb.connect()
    for path in list(output_dir.glob("*.parquet")):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    for table, merge_query in MERGE_QUERIES.items():
        merged = connection.sql(expected_sql(merge_query))
        merged.select(
            *[name for name in merged.columns if name != "change_kind"]
        ).to_parquet(f"{output_dir}/{table}.parquet")
        (output_dir / f"{table}.sql").write_text(
            f"SELECT * FROM '{output_dir}/{table}.parquet'"
        )
    statements = [
        f"SELECT {METRIC_PROJECTIONS[name]} FROM ({expected_sql(name, output_dir)}) GROUP BY ALL"
        for name in METRIC_PROJECTIONS
    ]
    return [row for sql in statements for row in run_sql(sql, data_dir)[1]]


def test_refresh_is_atomic_and_queries_read_persisted_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    incremental_inputs = order_updates(spark, small_dir), deliveries(spark, small_dir)
    warehouse.run(Load(landed_dir=small_dir, stages=STAGES_AFTER_BRONZE, best_score=5))
    warehouse.keep_order_history()
    bronze, silver, _, gold, reports = layers = warehouse.layers.values()

    def simulate_failure(*_):
        raise OSError("lost the machine")

    published_versions = [layer.versions() for layer in layers]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(warehouse_run, "refresh_dashboard", simulate_failure)
        warehouse.refresh(*incremental_inputs)
    assert [layer.versions() for layer in layers] == published_versions

    def refresh_and_collect() -> list:
        warehouse.refresh(*incremental_inputs)
        tables = (
            warehouse.control_figures(),
            silver.read(PAYMENT_LEDGER),
            silver.read(HISTORY),
            bronze.read(QUARANTINE),
        )
        return run_in_parallel(spark, rows_of, tables)

    assert refresh_and_collect() == refresh_and_collect()
    assert not silver.read(HISTORY).where("version_number > 1").isEmpty()

    for name, layer in [
        ("report_at_risk_list", reports),
        ("segment_distribution", reports),
        ("dim_customer", gold),
    ]:
        result_df = all_queries()[name](spark, str(tmp_path))
        assert rows_of(result_df) == rows_of(layer.read(name))
        assert all("/gold/" in path for path in result_df.inputFiles())
    with pytest.raises(TableNotLoaded, match="raw_order_updates"):
        all_queries()["orders_upsert"](spark, str(tmp_path))

    at_risk_rows = rows_of(reports.read("report_at_risk_list"))
    warehouse.run(Load(stages=["gold"]))
    assert SNAPSHOT.name not in gold.tables()
    assert (
        rows_of(all_queries()["report_at_risk_list"](spark, str(tmp_path)))
        == at_risk_rows
    )
    with pytest.raises(TableNotLoaded, match="no snapshot"):
        warehouse.report("report_overview")


def test_merge_payments_records_outcomes_for_existing_and_incoming_rows(
    spark, layer, tmp_path
):
    existing_rows = [
        ("o", "1", "voucher", "1", "70"),
        ("o", "2", "wallet", "1", "3"),
        *[("o", "3", "wallet", "1", "8")] * 2,
    ]
    layer.refresh(
        "order_payments",
        get_silver_tables(
            spark, write_landing_tables(tmp_path, order_payments=existing_rows)
        )["order_payments"],
    )
    batches_by_day = {
        2: [
            ("o", "1", "wallet", "1", "10"),
            ("n", "1", "voucher", "1", "5"),
            *[("n", "01", "wallet", "1", "500")] * 2,
        ],
        1: [("o", "1", "wallet", "1", "9"), ("o", "2", "wallet", "1", "3.00")],
    }
    schema = f"file_name string, arrived_at timestamp_ntz, {EXTRACTS['order_payments'].raw_schema}"
    for day in (2, 1, 2):
        incoming_rows = [
            (f"f{day}", datetime(2019, 1, day), *row) for row in batches_by_day[day]
        ]
        merge_payments(create_small_df(spark, incoming_rows, schema), layer)

    assert rows_of(layer.read("order_payments").select("payment_value")) == [
        (3,),
        (5,),
        (8,),
        (8,),
        (10,),
        (500,),
    ]
    assert rows_of(
        layer.read(PAYMENT_LEDGER).select(
            "payment_value", "file_name", "times_sent", "outcome"
        )
    ) == [
        (3, None, 1, "copy"),
        (3, "f1", 1, "kept"),
        (5, "f2", 1, "kept"),
        (9, "f1", 1, "displaced"),
        (10, "f2", 1, "kept"),
        (70, None, 1, "displaced"),
        (500, "f2", 2, "kept"),
    ]


def test_corrected_file_is_ingested_once_and_modified_file_is_quarantined(
    spark, layer, tmp_path
):
    path = tmp_path / "in box" / "customers" / "a file.csv"
    header = EXTRACTS["customers"].raw_columns
    path.parent.mkdir(parents=True)

    def write_and_ingest(mtime: int, columns: list[str], customer_id: str) -> bool:
        """Write the CSV file, run ingestion and return whether the file's contents were read."""
        path.write_text(format_csv(columns, [(customer_id, "u", "1", "porto", "AA")]))
        os.utime(path, (mtime, mtime))
        files_df = read_inbox_files(
            spark, str(tmp_path / "in box"), read_seen_files(layer)
        )
        land_new_files(files_df, layer)
        (file_row,) = files_df.collect()
        return file_row.file_text is not None

    attempts = [
        (1, header[::-1], "c"),
        (1, header, "c"),
        (1, header, "c"),
        (2, header, "c"),
        *[(3, header, "d")] * 2,
    ]
    assert [write_and_ingest(*attempt) for attempt in attempts] == [
        True,
        True,
        False,
        True,
        True,
        True,
    ]
    assert rows_of(layer.read("delivered_customers").select("customer_id")) == [("c",)]
    reasons_df = layer.read(QUARANTINE).where("record_number = 1").select("reason")
    assert rows_of(reasons_df) == [
        ("another file landed under this name",),
        ("wrong header",),
    ]


def test_late_update_is_inserted_between_versions_and_restores_deduplicated_version(
    spark, layer, tmp_path
):
    change_log = [
        update(3, "o", "c", " placed"),
        update(1, "o", "c", "shipped"),
        update(2, "o", "c", "held", changed_on=1),
    ]
    data_dir = write_landing_tables(
        tmp_path / "landed", orders=[("o", "c", "placed")], order_updates=change_log
    )
    initialize_history(get_silver_tables(spark, data_dir)["orders"], layer)

    def apply_updates(condition: str) -> list:
        extend_history(order_updates(spark, data_dir).where(condition), layer)
        return rows_of(layer.read(HISTORY).select("version_number", "order_status"))

    assert apply_updates("update_id = 3") == [(1, "placed")]
    assert (
        apply_updates("update_id = 2")
        == apply_updates("true")
        == [(1, "placed"), (2, "held"), (3, "placed")]
    )
    timestamps = [datetime(2019, 1, day) for day in (1, 2, 3, 4)]
    statuses = [
        rows_of(orders_as_of(layer.read(HISTORY), as_of).select("order_status"))
        for as_of in timestamps
    ]
    assert statuses == [[("placed",)], [("held",)], [("held",)], [("placed",)]]


def test_order_items_stay_clustered_by_customer_after_refresh_registration_and_compaction(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 16,
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    tables = {
        "customers": [(f"c{n}",) for n in range(40)],
        "products": [(f"p{n}",) for n in range(40)],
        "orders": [(f"o{n}", f"c{n}", None, "2018-01-01") for n in range(40)],
        "order_items": [
            (f"o{n % 40}", str(n), f"p{n // 40 % 40}") for n in range(4800)
        ],
        "order_updates": [update(1, "o1", "c2", None, "2018-01-01")],
    }
    landing_dir = write_landing_tables(tmp_path / "landed", **tables)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.run(
        Load(
            landed_dir=landing_dir,
            stages=["silver", "gold", "snapshot"],
            clustered=True,
        )
    )
    warehouse.refresh(order_updates(spark, landing_dir))
    gold = warehouse.layers["gold"]
    refreshed_version = gold.version("fact_order_items")
    warehouse.register_schemas("laid_out_")
    assert (
        refreshed_version.changes
        and gold.version("fact_order_items") == refreshed_version
    )
    rows_before_compaction = rows_of(spark.table("laid_out_gold.fact_order_items"))

    assert warehouse.tidy() == []
    items_df = gold.read("fact_order_items")
    file_counts_df = (
        items_df.select("customer_key", input_file_name())
        .distinct()
        .groupBy("customer_key")
        .count()
    )
    assert (
        len(items_df.inputFiles()) == 16
        and file_counts_df.agg(F.max("count")).first()[0] <= 8
    )
    assert rows_of(items_df) == rows_before_compaction
