"""Register stored layers in the Spark catalog so that SQL clients and BI tools can query them."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tillmart.sources.files import Folder
from tillmart.sources.layer import (
    LOAD_ID_COLUMN,
    NULL_PARTITION,
    TOMBSTONE_COLUMN,
    Layer,
    Version,
)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_load_query(layer: Layer, version: Version, load: str, columns: str) -> str:
    """Build the SQL that reads one load, excluding partitions that later loads have replaced."""
    path = Folder(layer.spark, f"{layer.path}/{version.table}/{load}").full_path()
    query = f"SELECT {columns}, '{load}' AS {LOAD_ID_COLUMN} FROM parquet.{_quote_identifier(path)}"
    if not version.partition_by:
        return query
    values = ", ".join(
        f"'{folder.rpartition('=')[2]}'" for folder in version.of_loads([load]).folders
    )
    return f"{query} WHERE coalesce(string({_quote_identifier(version.partition_by)}), '{NULL_PARTITION}') IN ({values})"


def _build_view_query(layer: Layer, table: str) -> str:
    """Build a SQL view definition equivalent to :meth:`Layer.open`."""
    version = layer.version(table)
    dtypes = {
        _quote_identifier(field.name): field.dataType.simpleString()
        for field in StructType.fromDDL(version.schema)
    }
    if not version.load_folders():
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in dtypes.items())} LIMIT 0"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    loads_query = " UNION ALL ".join(
        _build_load_query(layer, version, load, columns)
        + (f" WHERE NOT {TOMBSTONE_COLUMN}" if load in version.changes else "")
        for load in sorted(version.load_folders())
    )
    query = f"SELECT {', '.join(dtypes)} FROM ({loads_query})"
    if not version.changes:
        return query
    key = _quote_identifier(version.key)
    changes_query = " UNION ALL ".join(
        _build_load_query(layer, version, load, key) for load in version.changes
    )
    latest_changes = f"SELECT {key}, max({LOAD_ID_COLUMN}) AS _last FROM ({changes_query}) GROUP BY {key}"
    return f"{query} LEFT JOIN ({latest_changes}) USING ({key}) WHERE _last IS NULL OR {LOAD_ID_COLUMN} >= _last"


def register_layer(layer: Layer, schema: str) -> list[str]:
    """Create ``schema`` if needed, register a view for each published table, and return the qualified view names.

    No data is copied. Each view stays pinned to the current table version until it is registered again.
    """
    spark = layer.spark
    location = Folder(spark, f"{layer.path}/_schema").full_path()
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :location",
        {"location": location},
    )
    tables = list(layer.versions())
    for table in tables:
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{_quote_identifier(table)} AS {_build_view_query(layer, table)}"
        )
    return [f"{schema}.{table}" for table in tables]
