"""Incremental jobs, run on a directory of landed tables. Each runs an initial load, then applies the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_date

from tillmart.operators.changes import label_changes
from tillmart.plans.bronze.deliveries import land_dataset, land_new_files
from tillmart.plans.gold.load import audit_star, store_star
from tillmart.plans.incremental.customers import merge_customers
from tillmart.plans.incremental.deliveries import apply_deliveries
from tillmart.plans.incremental.history import (
    HISTORY,
    extend_history,
    initialize_history,
)
from tillmart.plans.incremental.orders import upsert_orders
from tillmart.plans.incremental.payments import merge_payments
from tillmart.plans.incremental.star import apply_order_updates
from tillmart.plans.incremental.typed import latest_delivered, upsert
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.schemas import DELIVERED_DATASETS, PAYMENT_LEDGER
from tillmart.session import run_in_parallel
from tillmart.sources.landed import deliveries, order_updates
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize


def _land_deliveries(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return land_dataset(
        deliveries(spark, data_dir), dataset, Layer.temporary(spark, "bronze")
    )


def _stored_silver(spark: SparkSession, data_dir: str, *table_names: str) -> Layer:
    silver = Layer.temporary(spark, "silver")
    tables = get_silver_tables(spark, data_dir)
    silver.publish(
        *run_in_parallel(
            spark, lambda name: silver.stage(name, tables[name]), table_names
        )
    )
    return silver


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the silver orders and label each order with its change kind."""
    silver = _stored_silver(spark, data_dir, "orders")
    changes = upsert_orders(order_updates(spark, data_dir), silver)
    return label_changes(silver.read("orders"), changes, "order_id")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history, applying the change log in three batches split by arrival date."""
    layer = Layer.temporary(spark, "silver")
    updates = order_updates(spark, data_dir)
    initialize_history(get_silver_tables(spark, data_dir)["orders"], layer)
    day = unix_date(col("received_at").cast("date"))
    first_cutoff, second_cutoff = updates.agg(
        percentile_approx(day, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    for batch_filter in (
        day <= first_cutoff,
        (day > first_cutoff) & (day <= second_cutoff),
        day > second_cutoff,
    ):
        extend_history(updates.where(batch_filter), layer)
    return layer.read(HISTORY)


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered payment files into the silver payments without double-counting resent payments."""
    silver = _stored_silver(spark, data_dir, "order_payments")
    merge_payments(_land_deliveries(spark, data_dir, "order_payments"), silver)
    return silver.read("order_payments")


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered payment with its outcome: ``kept``, ``copy`` or ``displaced``."""
    silver = _stored_silver(spark, data_dir, "order_payments")
    merge_payments(_land_deliveries(spark, data_dir, "order_payments"), silver)
    return silver.read(PAYMENT_LEDGER)


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered review files into the silver reviews and label each review with its change kind."""
    silver = _stored_silver(spark, data_dir, "order_reviews")
    incoming = latest_delivered(
        _land_deliveries(spark, data_dir, "order_reviews"), "order_reviews"
    )
    changes = upsert(materialize(incoming), "order_reviews", silver)
    return label_changes(silver.read("order_reviews"), changes, "review_id")


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the order fact from the change log, rewriting only the affected month partitions."""
    gold = Layer.temporary(spark, "gold")
    store_star(
        get_silver_tables(spark, data_dir),
        gold,
        ("dim_customer", "fact_orders"),
        clustered=True,
    )
    return apply_order_updates(order_updates(spark, data_dir), gold).by_month()


def dim_customer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered customer files into the dimension, preserving existing surrogate keys."""
    gold = Layer.temporary(spark, "gold")
    store_star(get_silver_tables(spark, data_dir), gold, ("dim_customer",))
    return merge_customers(_land_deliveries(spark, data_dir, "customers"), gold)


def rfm_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored RFM segments from the change log and return them with each customer's previous segment."""
    gold = Layer.temporary(spark, "gold")
    table_names = ("dim_customer", "fact_orders", "fact_payments")
    refresh_snapshot(
        store_star(get_silver_tables(spark, data_dir), gold, table_names), gold
    )
    return apply_order_updates(order_updates(spark, data_dir), gold).by_customer()


def star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the whole star schema, including dates, order lines and payments, then audit it."""
    gold = Layer.temporary(spark, "gold")
    store_star(get_silver_tables(spark, data_dir), gold)
    return audit_star(apply_order_updates(order_updates(spark, data_dir), gold).after)


def deliveries_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delivered files to the silver layer and the star schema, then audit the result."""
    silver = _stored_silver(spark, data_dir, "orders", *DELIVERED_DATASETS)
    gold = Layer.temporary(spark, "gold")
    store_star(get_silver_tables(spark, data_dir).replacing(**silver.tables()), gold)
    delivered = land_new_files(
        deliveries(spark, data_dir), Layer.temporary(spark, "bronze")
    )
    return audit_star(apply_deliveries(delivered, silver, gold).after)
