"""Streaming jobs that maintain revenue and customer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillmart.frames import LazyTables
from tillmart.functions import orders as terms
from tillmart.functions.arithmetic import total
from tillmart.operators.dedupe import latest_by_key
from tillmart.operators.joins import lookup_join
from tillmart.plans.gold.amounts import amounts_per_order
from tillmart.plans.segmentation.metrics import account_totals, paid_per_order
from tillmart.plans.silver.tables import clean_table
from tillmart.schemas import EXTRACTS
from tillmart.sources.buckets import (
    BUCKET_COLUMN,
    KeyIndex,
    read_matching_buckets,
    assign_buckets,
)
from tillmart.sources.layer import Version
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import get_shuffle_partitions
from tillmart.streaming.sink import LayerSink

DAILY_REVENUE = "daily_revenue"
CUSTOMER_METRICS = "customer_metrics"
_CUSTOMERS_BY_ORDER = "owners_by_order"
_ORDERS_BY_CUSTOMER = "orders_by_customer"
_BUCKET_COUNT_KEY = "buckets of customer_metrics"


def maintain_daily_revenue(
    raw_payments: DataFrame, orders: DataFrame, sink: LayerSink
) -> StreamingQuery:
    """Maintain payment counts and revenue by purchase date of the typed ``orders`` (null for unmatched payments)."""
    order_columns = [
        terms.purchase_date().alias("purchase_date"),
        terms.is_canceled().alias("is_canceled"),
    ]
    order_index = KeyIndex(
        materialize(orders.select("order_id", *order_columns)), "order_id"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        payments = materialize(batch_df)
        order_totals = amounts_per_order(None, payments)
        enriched = order_totals.join(order_index.rows_for(payments), "order_id", "left")
        return enriched.groupBy("purchase_date").agg(
            F.sum("payment_count").alias("payments"),
            total("payments_total").alias("revenue"),
            total(when(col("is_canceled"), col("payments_total"))).alias(
                "canceled_revenue"
            ),
        )

    payments = clean_table(raw_payments, EXTRACTS["order_payments"])
    return sink.accumulate(payments, DAILY_REVENUE, "purchase_date", aggregate_batch)


def maintain_customer_metrics(
    raw_orders: DataFrame, silver: LazyTables, sink: LayerSink
) -> StreamingQuery:
    """Maintain each known customer's last purchase date, order count and payment total.

    An update can cancel an order or reassign it to another customer, and a max date cannot be retracted.
    The job therefore keeps two bucketed logs: customers by order and orders by customer. Each micro-batch reads
    only the buckets for its orders and the affected customers, then recomputes those customers' metrics.
    """
    layer = sink.layer
    customer_index = KeyIndex(
        materialize(silver["customers"].select("customer_id")), "customer_id"
    )
    payment_index = KeyIndex(
        materialize(paid_per_order(silver["order_payments"])), "order_id"
    )
    num_buckets = (
        layer.notes().get(_BUCKET_COUNT_KEY)
        or sink.state_partitions
        or get_shuffle_partitions(raw_orders)
    )
    layer.publish(notes={_BUCKET_COUNT_KEY: num_buckets})

    def append_to_log(table: str, df: DataFrame, key: str) -> tuple[Version, DataFrame]:
        """Stage materialized rows as a log append, and return the new version and all entries for their keys."""
        version = layer.stage_append(
            table, assign_buckets(df, key, num_buckets), BUCKET_COLUMN
        )
        candidates = read_matching_buckets(layer.open(version), df, key, num_buckets)
        return version, lookup_join(
            candidates, df.select(key).distinct(), key, "left_semi", source=candidates
        )

    def stage_batch(batch_df: DataFrame) -> list[Version]:
        updates = materialize(batch_df)
        owners_log, owners = append_to_log(
            _CUSTOMERS_BY_ORDER, updates.select("order_id", "customer_id"), "order_id"
        )

        # Log an entry for every past and current owner. The date is set only for the current owner of a valid order.
        current = updates.withColumnRenamed("customer_id", "owner").join(
            payment_index.rows_for(updates), "order_id", "left"
        )
        attributed_date = when(col("customer_id") == col("owner"), col("purchase_date"))
        entries = owners.dropna().distinct().join(current, "order_id")
        entries = materialize(
            entries.withColumns(
                {"purchase_date": attributed_date, "batch": lit(owners_log.load)}
            )
        )
        orders_log, orders = append_to_log(
            _ORDERS_BY_CUSTOMER, entries.drop("owner"), "customer_id"
        )

        totals = account_totals(
            latest_by_key(orders, ["customer_id", "order_id"], ["batch"])
        )
        affected = customer_index.rows_for(entries).join(
            entries.select("customer_id").distinct(), "customer_id"
        )
        changes = affected.join(totals, "customer_id", "left")
        metrics = layer.stage_changes(
            CUSTOMER_METRICS, changes, "customer_id", removed=isnull("frequency_orders")
        )
        return [owners_log, orders_log, metrics]

    valid_purchase_date = when(terms.is_valid(), terms.purchase_date()).alias(
        "purchase_date"
    )
    typed_orders = clean_table(
        raw_orders, EXTRACTS["orders"].up_to("order_purchase_timestamp")
    )
    return sink.write(
        typed_orders.select("order_id", "customer_id", valid_purchase_date),
        CUSTOMER_METRICS,
        stage_batch,
    )
