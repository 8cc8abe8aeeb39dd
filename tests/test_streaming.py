"""Streaming job tests with manually supplied input, checking stored tables after each batch, restart and crash."""

import re
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparison import rows_of
from tests.samples import (
    SCHEMAS,
    generate_edge_case_tables,
    update,
    write_landing_tables,
    write_rows,
)
from tillmart.plans.bronze.deliveries import (
    QUARANTINE,
    audit_landed_files,
    stage_deliveries,
)
from tillmart.plans.gold.load import store_star
from tillmart.plans.gold.queries import fact_order_items
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.warehouse.run import Load, Warehouse
from tillmart.sources.landed import deliveries, order_updates
from tillmart.sources.layer import Layer
from tillmart.streaming import loads, measures, monitors
from tillmart.streaming.sink import LayerSink


class StreamInputDir:
    """A file stream source directory that receives raw rows for one table."""

    def __init__(self, spark, base_dir, table: str):
        self._folder = base_dir / table
        self._table = table
        self._files = 0
        self._folder.mkdir()
        schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self._folder))
        )

    def drop(self, *rows) -> None:
        self._files += 1
        staging_path = self._folder / "_being_written"
        write_rows(staging_path, self._table, rows)
        staging_path.rename(self._folder / f"{self._files}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamInputDir(spark, tmp_path, table)


@pytest.fixture
def sink(layer) -> LayerSink:
    return LayerSink(layer, compact_after=3)


class CrashingLayer(Layer):
    """A layer that fails just before or after publishing, in both cases before Spark commits the batch."""

    def __init__(self, layer: Layer, after_publishing: bool):
        super().__init__(layer.spark, layer.path)
        self._after_publishing = after_publishing

    @contextmanager
    def transaction(self):
        with super().transaction():
            yield
            if not self._after_publishing:
                raise OSError("lost the machine")
        raise OSError("lost the machine")


@pytest.mark.parametrize("after_publishing", [False, True])
def test_crashed_batch_is_applied_exactly_once(inbox, sink, after_publishing):
    change_log = inbox("order_updates")
    first = update(1, "o", "c", None, "2018-01-02", "2018-01-01")
    second = update(2, changed_on=1)
    change_log.drop(first, first)
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        monitors.monitor_update_quality(
            change_log.stream, LayerSink(CrashingLayer(sink.layer, after_publishing))
        ).awaitTermination()

    late_update = (
        3,
        datetime(2019, 1, 5),
        datetime(2019, 1, 6) + timedelta(seconds=1),
        "o",
        "c",
        None,
        "2018-01-02",
    )
    change_log.drop(first, second, late_update)
    monitors.monitor_update_quality(change_log.stream, sink).awaitTermination()
    assert rows_of(sink.layer.read(monitors.UPDATE_QUALITY)) == [
        (date(2019, 1, 2), 2, 0, 1, 1, 1, 1),
        (date(2019, 1, 5), 1, 1, 0, 0, 0, 0),
    ]


def test_retried_append_does_not_duplicate_rows(spark, inbox, sink, awkward_dir):
    store_star(
        get_silver_tables(spark, awkward_dir),
        sink.layer,
        ("dim_customer", "dim_seller", "dim_product", "fact_orders"),
    )
    order_items = inbox("order_items")
    rows = generate_edge_case_tables(seed=1)["order_items"]
    order_items.drop(*rows[:300])
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        loads.append_order_lines(
            order_items.stream, LayerSink(CrashingLayer(sink.layer, True))
        ).awaitTermination()
    order_items.drop(*rows[300:])
    loads.append_order_lines(order_items.stream, sink).awaitTermination()
    assert rows_of(sink.layer.read("fact_order_items")) == rows_of(
        fact_order_items(spark, awkward_dir)
    )


def test_order_items_reflect_customer_change_and_survive_gold_reload(
    spark, inbox, tmp_path, like_a_cluster
):
    tables = {
        "customers": [("a",), ("b",)],
        "orders": [("o", "a", None, "2018-01-01")],
        "order_items": [("o", "1")],
    }
    landed_dir = write_landing_tables(
        tmp_path / "landed",
        **tables,
        order_updates=[update(1, "o", "b", None, "2018-01-01")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    order_items = inbox("order_items")
    warehouse.run(Load(landed_dir=landed_dir, stages=["silver", "gold", "snapshot"]))
    gold = warehouse.layers["gold"]
    query = loads.append_order_lines(
        order_items.stream, LayerSink(gold, interval="50 milliseconds")
    )
    try:
        for item_id in "234":
            if item_id == "4":
                warehouse.refresh(order_updates(spark, landed_dir))
            order_items.drop(("o", item_id))
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(item_id, "b") for item_id in (1, 2, 3, 4)]
    assert (
        rows_of(gold.read("fact_order_items").select("order_item_id", "customer_id"))
        == expected
    )
    warehouse.run(Load(stages=["gold"]))
    assert (
        rows_of(gold.read("fact_order_items").select("order_item_id", "customer_id"))
        == expected
    )


def test_small_batch_prunes_partitions_by_key_bucket(
    spark, inbox, layer, tmp_path, configure, written_plans
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 500,
        }
    )
    order_rows = [(f"o{i}", f"c{i}", None, "2018-01-01") for i in range(300)]
    payments = [(row[0], "1", None, None, "5") for row in order_rows]
    tables = {"customers": [row[1:2] for row in order_rows], "order_payments": payments}
    silver = get_silver_tables(
        spark, write_landing_tables(tmp_path / "landed", **tables)
    )
    orders = inbox("orders")
    query = measures.maintain_customer_metrics(
        orders.stream, silver, LayerSink(layer, interval="50 milliseconds")
    )
    try:
        for batch in (order_rows[1:], order_rows[:1]):
            written_plans.clear()
            orders.drop(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    scans = re.findall(
        r"Location: .*/(index|owners_by_order|orders_by_customer)\b.*\n(.*)",
        "".join(written_plans),
    )
    assert {table for table, _ in scans} == {
        "index",
        "owners_by_order",
        "orders_by_customer",
    }
    assert all(
        re.match(r"PartitionFilters: .*\(key_bucket#\w+ = \d\)", filters)
        for _, filters in scans
    )
    assert rows_of(
        layer.read(measures.CUSTOMER_METRICS).groupBy("monetary_value").count()
    ) == [(5, 300)]


def test_upsert_ignores_stale_updates(inbox, sink):
    change_log = inbox("order_updates")

    def upsert_and_get_status(*updates):
        change_log.drop(*updates)
        loads.upsert_orders(change_log.stream, sink).awaitTermination()
        return rows_of(
            sink.layer.read(loads.CURRENT_ORDERS).select(
                "order_id", "order_status", "update_id"
            )
        )

    assert upsert_and_get_status(
        update(5, "o", "c", " shipped"), update(6, None, "c")
    ) == [("o", "shipped", 5)]
    stale_update = update(9, "o", "c", "placed", changed_on=1)
    assert upsert_and_get_status(stale_update, update(5, "o", "c", " shipped")) == [
        ("o", "shipped", 5)
    ]
    assert upsert_and_get_status(update(7, "o", "c", None, changed_on=5)) == [
        ("o", None, 7)
    ]


def test_streamed_reviews_match_batch_table_and_are_compacted(
    spark, inbox, sink, awkward_dir
):
    reviews = inbox("order_reviews")
    rows = generate_edge_case_tables(seed=1)["order_reviews"]
    for batch in range(4):
        reviews.drop(*rows[batch::4])
    loads.upsert_reviews(reviews.stream, sink).awaitTermination()
    assert rows_of(sink.layer.read("order_reviews")) == rows_of(
        get_silver_tables(spark, awkward_dir)["order_reviews"]
    )
    assert len(sink.layer.version("order_reviews").load_folders()) == 2


def test_streamed_deliveries_match_batch_load(spark, inbox, sink, awkward_dir):
    files = inbox("csv_drops")
    rows = generate_edge_case_tables(seed=1)["csv_drops"]
    for batch in (rows[::2], rows[1::2]):
        files.drop(*batch)
        loads.land_deliveries(files.stream, sink).awaitTermination()
    batch_layer = Layer.temporary(spark, "bronze")
    batch_layer.publish(*stage_deliveries(deliveries(spark, awkward_dir), batch_layer))
    for name, table in batch_layer.tables().items():
        assert rows_of(sink.layer.read(name)) == rows_of(table) != []
    assert (
        not audit_landed_files(sink.layer.tables()).isEmpty()
        and QUARANTINE in sink.layer.tables()
    )


def test_daily_revenue_is_updated_after_each_batch(spark, inbox, sink, tmp_path):
    orders = [
        ("kept", "c", "delivered", "2018-01-01"),
        ("dropped", "c", "Canceled", "2018-01-01"),
        ("undated", "c", "canceled"),
    ]
    orders_df = get_silver_tables(
        spark, write_landing_tables(tmp_path / "landed", orders=orders)
    )["orders"]
    payments = inbox("order_payments")

    def run_and_get_totals(**amounts_by_order):
        payments.drop(
            *[
                (order_id, "1", None, None, amount)
                for order_id, amount in amounts_by_order.items()
            ]
        )
        measures.maintain_daily_revenue(
            payments.stream, orders_df, sink
        ).awaitTermination()
        return rows_of(sink.layer.read(measures.DAILY_REVENUE))

    assert run_and_get_totals(kept="10", unknown=None) == [
        (None, 1, 0, 0),
        (date(2018, 1, 1), 1, 10, 0),
    ]
    assert run_and_get_totals(kept="10", dropped="3", undated="2") == [
        (None, 2, 2, 2),
        (date(2018, 1, 1), 3, 23, 3),
    ]


def test_customer_metrics_reflect_canceled_and_reassigned_orders(
    spark, inbox, sink, tmp_path
):
    payments = [("o1", "1", None, None, "10"), ("o2", "1", None, None, "5")]
    silver = get_silver_tables(
        spark,
        write_landing_tables(
            tmp_path / "landed", customers=[("a",), ("b",)], order_payments=payments
        ),
    )
    orders = inbox("orders")
    day1 = date(2018, 1, 1)
    day2 = date(2018, 1, 2)

    def run_and_get_metrics(*rows):
        orders.drop(*rows)
        measures.maintain_customer_metrics(
            orders.stream, silver, sink
        ).awaitTermination()
        return rows_of(sink.layer.read(measures.CUSTOMER_METRICS))

    initial_rows = (
        ("o1", "b", "shipped", str(day1)),
        ("o2", "b", "shipped", str(day2)),
        ("o3", "nobody", None, str(day1)),
    )
    assert run_and_get_metrics(*initial_rows) == [("b", day2, 2, Decimal(15))]
    assert run_and_get_metrics(("o2", "b", "canceled", str(day2))) == [
        ("b", day1, 1, Decimal(10))
    ]
    assert run_and_get_metrics(("o1", "a", "shipped", str(day1))) == [
        ("a", day1, 1, Decimal(10))
    ]
    assert run_and_get_metrics(*initial_rows) == [("a", day1, 1, Decimal(10))]


def test_reconciled_order_is_removed_from_unbalanced_orders(inbox, sink):
    order_items = inbox("order_items")
    payments = inbox("order_payments")

    def run_and_get_unbalanced_orders():
        monitors.monitor_order_balances(
            order_items.stream, payments.stream, sink
        ).awaitTermination()
        return rows_of(sink.layer.read(monitors.UNBALANCED_ORDERS))

    item = ("o", "1", None, None, None, "4", "1")
    payments.drop(("o", "1", None, None, "10"))
    assert run_and_get_unbalanced_orders() == [("o", 0, 10, 10)]
    order_items.drop(item, item)
    assert run_and_get_unbalanced_orders() == []
    order_items.drop(item)
    assert run_and_get_unbalanced_orders() == [("o", 15, 10, -5)]


def test_interval_trigger_keeps_query_active_and_preserves_session_config(
    spark, inbox, layer
):
    change_log = inbox("order_updates")
    original_conf = dict(spark.conf.getAll)
    change_log.drop(update(1, "o"))
    query = loads.upsert_orders(
        change_log.stream, LayerSink(layer, interval="50 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert query.isActive and layer.read(loads.CURRENT_ORDERS).count() == 1
        assert "rocksdb" in str(query.recentProgress[0].stateOperators[0].customMetrics)
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == original_conf
