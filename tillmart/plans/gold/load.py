"""Write the star schema to the gold layer.

Every load regenerates the surrogate keys, so its tables are published together. The snapshot references the old
keys and is unpublished in the same step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, count, count_distinct, lit

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, total
from tillmart.operators.aggregates import union_with_label
from tillmart.operators.constraints import (
    ValidationResult,
    enforce_foreign_keys,
    validate_constraints,
)
from tillmart.plans.gold import layout
from tillmart.plans.gold.star import BUILD_ORDER, build_table
from tillmart.schemas import SNAPSHOT, STAR_TABLES, Table
from tillmart.session import job_pool
from tillmart.sources.layer import Layer, Version

log = logging.getLogger(__name__)

_AMOUNTS = {"fact_order_items": "line_total", "fact_payments": "payment_value"}

# Takes a table name and a function that writes the table, and returns the staged version.
Staging = Callable[[str, Callable[[str], Version]], Version]


def _stage_from_scratch(name: str, write: Callable[[str], Version]) -> Version:
    return write(name)


def _stage_star(
    silver: LazyTables,
    gold: Layer,
    names: Collection[str],
    clustered: bool,
    submit: Callable[..., Future],
    staging: Staging,
) -> tuple[list[Future], LazyTables]:
    """Submit a staging job for each table in ``names``. Reading a returned table blocks until it is written.

    Each table therefore starts as soon as its dependencies are staged, and reads its keys from their files.
    """
    gold.create({name: STAR_TABLES[name].schema for name in names})
    futures: dict[str, Future] = {}
    star = LazyTables(names, lambda name: gold.open(futures[name].result()))

    def stage_table(name: str) -> Version:
        df = build_table(name, silver, star)
        if clustered and name == "fact_orders":
            return gold.stage(
                name, layout.with_month(df), layout.MONTH, layout.ORDER_LAYOUT
            )
        if clustered and name == "fact_order_items":
            return gold.stage(name, df, order_by=layout.line_layout(star))
        return gold.stage(name, df)

    for name in sorted(names, key=BUILD_ORDER.index):
        futures[name] = submit(staging, name, stage_table)
    return list(futures.values()), star


def store_star(
    silver: LazyTables,
    gold: Layer,
    names: Collection[str] = tuple(STAR_TABLES),
    clustered: bool = False,
) -> LazyTables:
    """Write and return the named star schema tables without validating them."""
    with job_pool(gold.spark) as submit:
        futures, star = _stage_star(
            silver, gold, names, clustered, submit, _stage_from_scratch
        )
    gold.publish(*[future.result() for future in futures], withdraw=[SNAPSHOT.name])
    return star


def load_gold(
    silver: LazyTables,
    gold: Layer,
    clustered: bool = False,
    staging: Staging = _stage_from_scratch,
) -> DataFrame:
    """Replace the star schema and return its audit. ``clustered`` speeds up lookups at the cost of a sort.

    Primary and unique key violations are logged and recorded in the layer's notes. A foreign key violation fails
    the load and leaves the previous tables in place. ``staging`` may reuse tables written by an interrupted load
    of the same silver tables; these are validated like the others.
    """

    def validate_keys(name: str) -> ValidationResult:
        return validate_constraints(star[name], STAR_TABLES[name].keys_only())

    with job_pool(gold.spark) as submit:
        futures, star = _stage_star(
            silver, gold, STAR_TABLES, clustered, submit, staging
        )
        validation_futures = [submit(validate_keys, name) for name in STAR_TABLES]
    validation_results = [future.result() for future in validation_futures]
    violations = {
        result.table: result.reason for result in validation_results if result.breaches
    }
    for name, reason in violations.items():
        log.warning("%s breaks its declaration: %s", name, reason)
    enforce_foreign_keys(star, STAR_TABLES.values(), validation_results)
    gold.publish(
        *[future.result() for future in futures],
        notes={"breaches": violations},
        withdraw=[SNAPSHOT.name],
    )
    return audit_star(star)


def audit_star(star: LazyTables) -> DataFrame:
    """Report each table's row count, distinct customers, rows with an unresolved entity key, and total amount."""

    def audit_table(table: Table) -> DataFrame:
        entity_keys = [
            fk.column for fk in table.foreign_keys if fk.parent != "dim_date"
        ]
        resolved_count = (
            call_function("count", *entity_keys) if entity_keys else count("*")
        )
        customer_count = (
            count_distinct("customer_key")
            if "customer_key" in table.columns
            else lit(None)
        )
        amount = total(_AMOUNTS[table.name]) if table.name in _AMOUNTS else lit(None)
        return star[table.name].agg(
            count("*").alias("row_count"),
            customer_count.cast("bigint").alias("customers"),
            (count("*") - resolved_count).alias("unresolved_rows"),
            amount.cast(MONEY_TOTAL).alias("amount"),
        )

    return union_with_label(
        {name: audit_table(table) for name, table in STAR_TABLES.items()}, "table_name"
    )
