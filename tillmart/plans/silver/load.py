"""Load the silver layer and reconcile its row counts against the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillmart.frames import LazyTables, create_small_df
from tillmart.operators.aggregates import union_with_label
from tillmart.operators.constraints import (
    DUPLICATE_KEY,
    ValidationResult,
    validate_constraints,
)
from tillmart.plans.silver.tables import clean_table, has_valid_key
from tillmart.schemas import EXTRACTS, PAYMENT_LEDGER, Table
from tillmart.session import job_pool
from tillmart.sources.layer import Layer, Version

log = logging.getLogger(__name__)

AUDIT = "load_audit"
_AUDIT_SCHEMA = (
    "table_name string, raw_rows bigint, invalid_key_rows bigint, duplicate_rows bigint, row_count bigint, "
    "null_cells bigint, repeated_keys bigint, breaches string"
)


def _count_raw_and_invalid_rows(raw_tables: LazyTables) -> dict[str, tuple[int, int]]:
    """Return the total row count and the invalid-key row count for each extract."""
    counts = {
        name: raw_tables[table.raw_name].agg(
            count("*").alias("rows"), count_if(~has_valid_key(table)).alias("invalid")
        )
        for name, table in EXTRACTS.items()
    }
    return {
        name: (raw_count, invalid_count)
        for name, raw_count, invalid_count in union_with_label(
            counts, "extract"
        ).collect()
    }


def _build_audit_row(
    result: ValidationResult, raw_count: int, invalid_count: int
) -> tuple:
    dropped_counts = (invalid_count, raw_count - invalid_count - result.row_count)
    table_stats = (
        result.row_count,
        result.null_cells,
        result.breaches.get(DUPLICATE_KEY, 0),
        result.reason,
    )
    return (result.table, raw_count, *dropped_counts, *table_stats)


def load_silver(
    raw_tables: LazyTables, silver: Layer, strict: bool = False
) -> DataFrame:
    """Atomically replace all nine silver tables, and store and return an audit with one row per table.

    Duplicate keys and strings over their maximum length are logged and listed in the audit's ``breaches``
    column, but the rows are kept. With ``strict``, these constraint violations fail the load, as they would in a
    database, and nothing is replaced. The payment ledger is reset because it refers to the replaced payments.
    """
    silver.create({table.name: table.schema for table in EXTRACTS.values()})

    def stage_and_validate(table: Table) -> tuple[Version, ValidationResult]:
        version = silver.stage(
            table.name, clean_table(raw_tables[table.raw_name], table)
        )
        return version, validate_constraints(
            silver.open(version), table, known_unique=table.deduplicated
        )

    with job_pool(silver.spark) as submit:
        futures = [submit(stage_and_validate, table) for table in EXTRACTS.values()]
        raw_counts = _count_raw_and_invalid_rows(raw_tables)
    versions, validation_results = zip(*[future.result() for future in futures])
    for result in validation_results:
        if strict:
            result.enforce()
        elif result.breaches:
            log.warning("%s breaks its declaration: %s", result.table, result.reason)

    audit_rows = [
        _build_audit_row(result, *raw_counts[result.table])
        for result in validation_results
    ]
    audit_version = silver.stage(
        AUDIT, create_small_df(silver.spark, audit_rows, _AUDIT_SCHEMA)
    )
    silver.publish(*versions, audit_version, withdraw=[PAYMENT_LEDGER])
    return silver.read(AUDIT)
