"""The six business measures, overall or grouped by any slicers.

``revenue`` sums payments and ``item_revenue`` sums order lines, including freight. ``orders`` counts orders and
``customers`` counts the known customers who placed them. ``aov`` and ``revenue_per_customer`` divide revenue by
those two counts. Rows with no slicer value are grouped under null, so slices always add up to the total.

To exclude canceled orders, apply :func:`tillmart.plans.gold.star.without_canceled` to the star schema first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    lower,
    row_number,
    trunc,
    upper,
    when,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import divide_money, zero_if_null, total
from tillmart.functions.dates import calendar_parts, date_from_key
from tillmart.operators.aggregates import combine_scalar_aggregates, union_by_name
from tillmart.operators.joins import lookup_join
from tillmart.plans.gold.amounts import amounts_per_order
from tillmart.plans.gold.star import is_resolved, get_join_key
from tillmart.schemas import STAR_TABLES

MEASURES = [
    "revenue",
    "orders",
    "customers",
    "aov",
    "revenue_per_customer",
    "item_revenue",
]
CALENDAR_SLICERS = (
    "purchase_date",
    "purchase_month",
    *STAR_TABLES["dim_date"].columns[2:],
)
CUSTOMER_SLICERS = ("customer_state", "customer_city", "segment_name")
SELLER_SLICERS = ("seller_id", "seller_city", "seller_state")


def _calendar_columns(names: Sequence[str]) -> list[Column]:
    """Derive calendar attributes from the date key to avoid a join to the date dimension."""
    purchase_date = date_from_key(col("purchase_date_key"))
    periods = {
        "purchase_date": purchase_date,
        "purchase_month": trunc(purchase_date, "month"),
    }
    return [
        (
            periods[name] if name in periods else calendar_parts(purchase_date)[name]
        ).alias(name)
        for name in names
    ]


def _normalize_locations(names: Sequence[str]) -> list[Column]:
    """Lowercase cities and uppercase states, since their casing is inconsistent in the data."""
    normalizers = {"city": lower, "state": upper}
    return [
        normalize(name).alias(name)
        for name in names
        for suffix, normalize in normalizers.items()
        if name.endswith(suffix)
    ]


def _additive_measures() -> list[Column]:
    return [
        *[total(name).alias(name) for name in ("revenue", "item_revenue")],
        *[zero_if_null(F.sum(name)).alias(name) for name in ("orders", "payments")],
    ]


def _with_ratios(totals: DataFrame) -> DataFrame:
    denominators = {"aov": "orders", "revenue_per_customer": "customers"}
    return totals.withColumns(
        {
            ratio: divide_money(col("revenue"), col(column))
            for ratio, column in denominators.items()
        }
    )


def _order_amounts(star: LazyTables, valid_only: bool, with_lines: bool) -> DataFrame:
    """Return one row per order with its amounts, aggregated before the join to avoid fan-out."""
    orders = star["fact_orders"].withColumn("orders", lit(1))
    if valid_only:
        orders = orders.where(isnotnull("purchase_date_key") & ~col("is_canceled"))
    amounts = amounts_per_order(
        star["fact_order_items"] if with_lines else None, star["fact_payments"]
    )
    renames = {
        "payments_total": "revenue",
        "items_total": "item_revenue",
        "payment_count": "payments",
    }
    return orders.join(
        amounts.withColumnsRenamed(renames),
        "order_id",
        "left" if valid_only else "full",
    )


def _union_customer_facts(
    star: LazyTables, join_key: str, with_lines: bool
) -> DataFrame:
    """Union the resolved fact tables, for slices that need no order-level attributes."""
    one = lit(1)
    fact_dfs = [
        star["fact_orders"].select(
            join_key, one.alias("orders"), lit(0).alias("item_revenue")
        ),
        star["fact_payments"].select(
            join_key, one.alias("payments"), col("payment_value").alias("revenue")
        ),
    ]
    if with_lines:
        fact_dfs.append(
            star["fact_order_items"].select(
                join_key, col("line_total").alias("item_revenue")
            )
        )
    return union_by_name(fact_dfs)


def _customer_join_key(star: LazyTables, snapshot: DataFrame | None = None) -> str:
    return get_join_key(
        "customer",
        star["fact_orders"],
        star["dim_customer"],
        *([] if snapshot is None else [snapshot]),
    )


def _per_customer(
    star: LazyTables,
    slicers: Sequence[str],
    snapshot: DataFrame | None,
    valid_only: bool,
    with_lines: bool,
) -> DataFrame:
    """Aggregate the additive measures per customer and slice, so counting customers needs no distinct count.

    Aggregating before the join to the customer dimension avoids skew from hot keys.
    """
    if unsupported := set(slicers) - {*CALENDAR_SLICERS, *CUSTOMER_SLICERS}:
        raise ValueError(f"cannot slice by {sorted(unsupported)}")
    join_key = _customer_join_key(star, snapshot)
    customers = star["dim_customer"].select(
        join_key, *_normalize_locations(slicers), lit(1).alias("customers")
    )
    if "segment_name" in slicers:
        if snapshot is None:
            raise ValueError("slicing by segment_name needs a snapshot")
        customers = customers.join(
            snapshot.select(join_key, "segment_name"), join_key, "left"
        )

    periods = _calendar_columns([name for name in slicers if name in CALENDAR_SLICERS])
    if periods or valid_only or not is_resolved(star):
        facts = _order_amounts(star, valid_only, with_lines)
    else:
        facts = _union_customer_facts(star, join_key, with_lines)
    return (
        facts.groupBy(join_key, *periods)
        .agg(*_additive_measures())
        .join(customers, join_key, "left")
    )


def measures(
    star: LazyTables,
    slicers: Sequence[str],
    snapshot: DataFrame | None = None,
    valid_only: bool = False,
    with_lines: bool = True,
) -> DataFrame:
    """Compute the measures and the ``payments`` count for each slice with at least one order, line or payment.

    ``valid_only`` excludes canceled, undated and unknown orders. ``with_lines=False`` avoids scanning
    the largest fact table when item revenue is not needed.
    """
    per_customer = _per_customer(star, slicers, snapshot, valid_only, with_lines)
    per_slice = _with_ratios(
        per_customer.groupBy(*slicers).agg(
            *_additive_measures(), count("customers").alias("customers")
        )
    )
    return per_slice.select(
        *slicers,
        *[name for name in MEASURES if with_lines or name != "item_revenue"],
        "payments",
    )


def _seller_sales(star: LazyTables) -> DataFrame:
    """Sum item revenue per seller and order. Unknown seller, order and customer ids are null."""
    lines = (
        star["fact_order_items"]
        .groupBy("order_id", "seller_id")
        .agg(total("line_total").alias("item_revenue"))
    )
    orders = star["fact_orders"].select(
        "order_id", "customer_id", col("order_id").alias("known_order")
    )
    if not is_resolved(star):
        customers = star["dim_customer"].select(
            "customer_id", col("customer_id").alias("known")
        )
        orders = lookup_join(
            orders, customers, "customer_id", source=star.source("fact_orders")
        )
        orders = orders.withColumn("customer_id", col("known"))
    sellers = star["dim_seller"].select(
        "seller_id",
        *_normalize_locations(SELLER_SLICERS),
        col("seller_id").alias("known_seller"),
    )
    for lookup_df, join_key in ((orders, "order_id"), (sellers, "seller_id")):
        lines = lookup_join(
            lines, lookup_df, join_key, source=star.source("fact_order_items")
        )
    return lines.withColumn("seller_id", col("known_seller"))


def _seller_sums(sales: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    counts = count_distinct("known_order").alias("orders"), count_distinct(
        "customer_id"
    ).alias("customers")
    return sales.groupBy(*group_keys).agg(
        *counts, total("item_revenue").alias("item_revenue")
    )


def seller_measures(star: LazyTables, slicers: Sequence[str]) -> DataFrame:
    """Aggregate item revenue, orders and customers by seller slicers. Payments cannot be attributed to a seller."""
    if unsupported := set(slicers) - set(SELLER_SLICERS):
        raise ValueError(f"cannot slice by {sorted(unsupported)}")
    return _seller_sums(_seller_sales(star), slicers)


def measures_by_each_slicer(
    star: LazyTables, slicers: Sequence[str], snapshot: DataFrame | None = None
) -> DataFrame:
    """Compute the measures for each slicer separately, in rows keyed by ``slicer`` and ``slice_value``."""

    def unpivot_slicers(df: DataFrame, names: Sequence[str]) -> DataFrame:
        cast_df = df.withColumns({name: col(name).cast("string") for name in names})
        return cast_df.unpivot(
            [name for name in df.columns if name not in names], names, *group_keys
        )

    group_keys = ["slicer", "slice_value"]
    measure_dfs = []
    if order_slicers := [name for name in slicers if name not in SELLER_SLICERS]:
        unpivoted = unpivot_slicers(
            _per_customer(
                star, order_slicers, snapshot, valid_only=False, with_lines=True
            ),
            order_slicers,
        )
        per_customer = unpivoted.groupBy(
            _customer_join_key(star, snapshot), "customers", *group_keys
        ).agg(*_additive_measures())
        totals = per_customer.groupBy(*group_keys).agg(
            *_additive_measures(), count("customers").alias("customers")
        )
        measure_dfs.append(_with_ratios(totals))
    if seller_slicers := [name for name in slicers if name in SELLER_SLICERS]:
        measure_dfs.append(
            _seller_sums(
                unpivot_slicers(_seller_sales(star), seller_slicers), group_keys
            )
        )
    result = union_by_name(measure_dfs)
    return result.select(
        *group_keys, *[name for name in MEASURES if name in result.columns]
    )


def overview(star: LazyTables) -> DataFrame:
    """Compute the overall measures, which requires no joins between fact tables."""
    join_key = _customer_join_key(star)
    per_customer = star["fact_orders"].groupBy(join_key).agg(count("*").alias("orders"))
    known_customers = star["dim_customer"].select(join_key, lit(1).alias("customers"))
    customer_orders = per_customer.join(known_customers, join_key, "left")
    totals = combine_scalar_aggregates(
        [
            customer_orders.agg(
                zero_if_null(F.sum("orders")).alias("orders"),
                count("customers").alias("customers"),
            ),
            star["fact_payments"].agg(total("payment_value").alias("revenue")),
            star["fact_order_items"].agg(total("line_total").alias("item_revenue")),
        ]
    )
    return _with_ratios(totals).select(MEASURES)


def cube(star: LazyTables, snapshot: DataFrame) -> DataFrame:
    """Cube the measures by month, state and segment. ``rollup_level`` is a bitmask of the rolled-up slicers.

    A customer has one state and one segment, so distinct customer counts are additive across both. When months
    are rolled up, each customer is counted only in their first month. The cube can therefore sum rows that are
    pre-aggregated to the finest grain instead of expanding each order into eight rows.
    """
    slicers = ["purchase_month", "customer_state", "segment_name"]
    is_first_month = (
        row_number().over(
            Window.partitionBy(_customer_join_key(star, snapshot)).orderBy(
                "purchase_month"
            )
        )
        == 1
    )
    per_customer = _per_customer(
        star, slicers, snapshot, valid_only=False, with_lines=True
    )
    per_customer = per_customer.withColumn(
        "newcomers", when(is_first_month, col("customers"))
    )
    customer_counts = [count(name).alias(name) for name in ("customers", "newcomers")]
    pre_aggregated = per_customer.groupBy(*slicers).agg(
        *_additive_measures(), *customer_counts
    )

    customers = when(grouping("purchase_month") == 1, F.sum("newcomers")).otherwise(
        F.sum("customers")
    )
    rollup_level = grouping_id().cast("int").alias("rollup_level")
    cube_df = pre_aggregated.cube(*slicers).agg(
        rollup_level, *_additive_measures(), customers.alias("customers")
    )
    return _with_ratios(cube_df).select("rollup_level", *slicers, *MEASURES)
