"""Write-time clustering, so that lookups can skip most files using Parquet min/max statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

_GRID_BITS, _CURVE_BITS = 20, 30


def cluster_by(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort by SQL expressions, one range per output file. A hot key can span several files."""
    derived_columns = {
        f"_place{index}": F.expr(expr)
        for index, expr in enumerate(order_by)
        if expr not in df.columns
    }
    sort_columns = [
        expr if expr in df.columns else f"_place{index}"
        for index, expr in enumerate(order_by)
    ]
    partitioned_df = df.withColumns(
        {**derived_columns, "_origin": spark_partition_id()}
    ).repartitionByRange(*sort_columns, "_origin")
    return partitioned_df.sortWithinPartitions(*sort_columns).select(df.columns)


def z_order(first_key: str, first_max: int, second_key: str, second_max: int) -> str:
    """Return a SQL expression for the Z-order (Morton) index of two dense keys, treating null as 0.

    With F files range-partitioned by this index, a value of either key appears in about sqrt(F) files. The curve
    extends past the given maxima, so it remains effective when the keys grow up to a thousandfold.
    """

    def spread_bits(key: str, max_value: int) -> str:
        grid_cell = f"least(bigint(coalesce({key}, 0)) * {2**_GRID_BITS} DIV {max_value + 1}, {2**_CURVE_BITS - 1})"
        # Parsing binary digits as base 4 inserts a zero bit above each one, leaving room for interleaving.
        return f"bigint(conv(bin({grid_cell}), 4, 10))"

    return f"{spread_bits(first_key, first_max)} * 2 + {spread_bits(second_key, second_max)}"
