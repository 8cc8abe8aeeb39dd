"""Category affinity and market basket analysis."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    product,
    size,
    sort_array,
    try_divide,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import total
from tillmart.operators.aggregates import union_by_name
from tillmart.operators.joins import attach_scalars, lookup_join
from tillmart.plans.relations import (
    PERSON,
    categorized_lines,
    person_lines,
    valid_orders,
)
from tillmart.sources.scratch import materialize


def category_affinity(silver: LazyTables) -> DataFrame:
    """Compute each category's share of a person's units, and its ``lift`` over the category's share of all units."""
    measures = [count("*").alias("units"), total("line_total").alias("item_revenue")]
    sales = materialize(person_lines(silver).groupBy(PERSON, "category").agg(*measures))

    category_units = sales.groupBy("category").agg(F.sum("units").alias("units"))
    market_shares = attach_scalars(
        category_units, category_units.agg(F.sum("units").alias("all_units"))
    )
    market_shares = market_shares.select(
        "category", (col("units") / col("all_units")).alias("market_share")
    )

    shares = sales.withColumn(
        "person_share", col("units") / F.sum("units").over(Window.partitionBy(PERSON))
    )
    lift = col("person_share") / col("market_share")
    return lookup_join(shares, market_shares, "category", source=sales).select(
        *shares.columns, lift.alias("lift")
    )


def baskets(silver: LazyTables) -> DataFrame:
    """Return the distinct ``categories`` of each valid order with at least one categorized line."""
    per_order = (
        categorized_lines(silver)
        .groupBy("order_id")
        .agg(collect_set("category").alias("categories"))
    )
    return per_order.join(valid_orders(silver), "order_id").select("categories")


def frequent_bundles(
    all_baskets: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find frequent itemsets of two or more categories, with their support and lift.

    Each iteration extends the itemsets by one category and prunes the infrequent ones. A row represents all
    baskets that contain an itemset and share the same suffix (``rest``) after it. Every iteration is an
    aggregation, so the work is distributed across the whole cluster even when there are few categories.
    """
    weighted = materialize(
        all_baskets.groupBy(sort_array("categories").alias("rest")).agg(
            count("*").alias("n")
        )
    )
    basket_count = weighted.agg(F.sum("n")).first()[0] or 0
    min_count = max(min_orders, ceil(basket_count * min_support))

    prefixes = weighted.withColumn("categories", array().cast("array<string>"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        exploded = prefixes.select("*", posexplode("rest").alias("place", "next"))
        suffix = F.slice("rest", col("place") + 2, size("rest")).alias("rest")
        extended = exploded.groupBy(
            array_append("categories", col("next")).alias("categories"), suffix
        )
        candidates = materialize(extended.agg(F.sum("n").alias("n")))
        counts = candidates.groupBy("categories").agg(F.sum("n").alias("orders"))
        levels.append(materialize(counts.where(col("orders") >= min_count)))
        prefixes = lookup_join(
            candidates.where(size("rest") > 0), levels[-1], "categories", "left_semi"
        )

    item_counts = levels[0].select(
        col("categories")[0].alias("category"), col("orders").alias("alone")
    )
    items = (
        union_by_name(levels)
        .where(size("categories") > 1)
        .withColumn("category", explode("categories"))
    )
    support = try_divide("orders", lit(basket_count))
    expected_support = product(try_divide("alone", lit(basket_count)))
    return (
        lookup_join(items, item_counts, "category")
        .groupBy("categories", "orders")
        .agg(support.alias("support"), (support / expected_support).alias("lift"))
        .select(
            "categories",
            size("categories").alias("bundle_size"),
            "orders",
            "support",
            "lift",
        )
    )
