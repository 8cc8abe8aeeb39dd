"""The star schema as lazy query plans over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmart.frames import LazyTables
from tillmart.operators.joins import exclude_keys
from tillmart.plans.gold import dimensions, facts
from tillmart.schemas import STAR_TABLES

_DIMENSIONS = {
    "dim_customer": dimensions.dim_customer,
    "dim_seller": dimensions.dim_seller,
    "dim_product": dimensions.dim_product,
}

# Fact name -> (silver table, builder for the columns that need no lookup, full builder).
_FACTS = {
    "fact_orders": ("orders", facts.describe_orders, facts.fact_orders),
    "fact_order_items": ("order_items", facts.describe_lines, facts.fact_order_items),
    "fact_payments": ("order_payments", lambda payments: payments, facts.fact_payments),
}

# Topological order: every table comes after its dependencies.
BUILD_ORDER = (*_DIMENSIONS, *_FACTS, "dim_date")


def build_table(name: str, silver: LazyTables, star: LazyTables) -> DataFrame:
    """Build the query plan for one table, reading its dependencies from ``star``."""
    if name in _DIMENSIONS:
        return _DIMENSIONS[name](silver)
    if name == "dim_date":
        return dimensions.dim_date(dimensions.purchase_date_range(star["fact_orders"]))
    silver_name, _, build_fact = _FACTS[name]
    return build_fact(silver[silver_name], star, silver.source(silver_name))


def star_tables(silver: LazyTables) -> LazyTables:
    """Return all seven tables lazily, without writing them."""
    star = LazyTables(STAR_TABLES, lambda name: build_table(name, silver, star))
    return star


def is_resolved(star: LazyTables) -> bool:
    """Return whether order lines and payments already include the customer, so no join to orders is needed."""
    return "customer_id" in star["fact_payments"].columns


def get_join_key(entity: str, *tables: DataFrame) -> str:
    """Return the join key for tables of one star schema: the compact surrogate key if all have it, else the ID."""
    key = f"{entity}_key"
    return key if all(key in table.columns for table in tables) else f"{entity}_id"


def without_canceled(star: LazyTables) -> LazyTables:
    """Exclude canceled orders from the fact tables. Orphaned order lines and payments are kept."""

    def filter_table(name: str) -> DataFrame:
        if name == "fact_orders":
            return star[name].where(~col("is_canceled"))
        if name not in _FACTS:
            return star[name]
        canceled_ids = star["fact_orders"].where("is_canceled").select("order_id")
        return exclude_keys(star[name], canceled_ids, "order_id", star.source(name))

    return LazyTables(star, filter_table, star.source)


def unresolved_star(silver: LazyTables) -> LazyTables:
    """Return a star schema whose facts keep their source IDs and have no surrogate keys.

    Segments and reports join to the dimensions themselves, mostly after aggregating. They therefore return the
    same results as on a stored star schema, and a standalone report avoids the row-level key lookups.
    """

    def build_unresolved_table(name: str) -> DataFrame:
        if name not in _FACTS:
            return build_table(name, silver, star)
        silver_name, derive_columns, _ = _FACTS[name]
        return derive_columns(silver[silver_name])

    star = LazyTables(
        STAR_TABLES,
        build_unresolved_table,
        source=lambda fact: silver.source(_FACTS[fact][0]),
    )
    return star
