"""Strict load mode: a table is overwritten only if the new data satisfies all of its constraints."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmart.frames import LazyTables, create_small_df
from tillmart.operators.constraints import ValidationResult, validate_constraints
from tillmart.schemas import EXTRACTS, Table
from tillmart.session import run_in_parallel
from tillmart.sources.layer import Layer

log = logging.getLogger(__name__)

OUTCOMES = "refresh_outcomes"
_OUTCOME_SCHEMA = (
    "table_name string, offered_rows bigint, violating_rows bigint, accepted boolean, stored_load int, "
    "stored_rows bigint, reason string"
)


def refresh_if_valid(df: DataFrame, table: Table, layer: Layer) -> ValidationResult:
    """Stage the data, validate the staged files, and publish them only if no constraint is violated."""
    version = layer.stage(table.name, df)
    result = validate_constraints(layer.open(version), table)
    if result.breaches:
        log.warning(
            "%s is refused and keeps its previous rows: %s", table.name, result.reason
        )
    else:
        layer.publish(version)
    return result


def refresh_valid_tables(
    incoming: LazyTables, layer: Layer, table_defs: Mapping[str, Table] = EXTRACTS
) -> DataFrame:
    """Validate and refresh each table independently. Write and return the outcomes, with any rejection ``reason``."""
    layer.create({name: table_defs[name].schema for name in incoming})

    def refresh_table(name: str) -> tuple:
        result = refresh_if_valid(incoming[name], table_defs[name], layer)
        current_version = layer.version(name)
        summary = (result.row_count, result.violating_rows, not result.breaches)
        return (
            name,
            *summary,
            current_version.load,
            layer.open(current_version).count(),
            result.reason,
        )

    outcomes = run_in_parallel(layer.spark, refresh_table, incoming)
    return layer.refresh(
        OUTCOMES, create_small_df(layer.spark, outcomes, _OUTCOME_SCHEMA)
    )
