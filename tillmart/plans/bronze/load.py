"""Load the nine CSV extracts into the bronze layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tillmart.frames import LazyTables
from tillmart.operators.aggregates import (
    characters,
    alias_columns,
    null_cells,
    union_with_label,
)
from tillmart.schemas import EXTRACTS, Table
from tillmart.session import run_in_parallel
from tillmart.sources.csv_files import read_csv
from tillmart.sources.layer import Layer, Version


def extract_paths(csv_dir: str, pattern: str = "{name}.csv") -> dict[str, str]:
    """Build each extract's path from ``pattern``. A path can be a file, a directory or a glob."""
    return {name: f"{csv_dir}/{pattern.format(name=name)}" for name in EXTRACTS}


def load_bronze(paths: Mapping[str, str], bronze: Layer) -> DataFrame:
    """Overwrite the nine raw tables and return their audit report.

    An invalid header or a malformed record in any extract fails the load and leaves all nine tables unchanged.
    """
    bronze.create({table.raw_name: table.raw_schema for table in EXTRACTS.values()})

    def stage_extract(table: Table) -> Version:
        return bronze.stage(
            table.raw_name, read_csv(bronze.spark, paths[table.name], table.raw_columns)
        )

    bronze.publish(*run_in_parallel(bronze.spark, stage_extract, EXTRACTS.values()))
    return audit_raw_tables(bronze.tables())


def text_control_totals(columns: Sequence[str]) -> list[Column]:
    """Build control totals that the sender can also compute, to verify that every row and character arrived."""
    return alias_columns(
        {
            "row_count": count("*"),
            "null_cells": null_cells(columns),
            "characters": characters(columns),
        }
    )


def audit_raw_tables(raw_tables: LazyTables) -> DataFrame:
    """Return the :func:`text_control_totals` of each of the nine raw tables."""
    control_totals = {
        table.raw_name: raw_tables[table.raw_name].agg(
            *text_control_totals(table.raw_columns)
        )
        for table in EXTRACTS.values()
    }
    return union_with_label(control_totals, "table_name")
