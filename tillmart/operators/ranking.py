"""Exact global row numbers, ntiles and running totals, without moving the table into a single partition.

An unpartitioned window runs on one core. These operators split the table into ordered blocks instead. Each
block is ranked independently, and only one summary row per block is brought together to compute the block
offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillmart.functions.arithmetic import zero_if_null, integer_divide
from tillmart.operators.joins import attach_scalars
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import get_shuffle_partitions

Ordering = Sequence[Column | str]

POSITION = "sort_position"
_BLOCKS_PER_PARTITION = 16
_HASH_BITS = 32


def add_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    block_col: str,
    order_by: Ordering,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums ordered by ``block_col`` and then ``order_by``, restarting for each ``within`` group.

    ``block_col`` is a non-null column that splits each group into blocks small enough for one task.
    """
    partition_cols = [*within, block_col]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = df.groupBy(*partition_cols).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = struct(
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        ]
    )

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(
            block_totals.select(*partition_cols, offsets.alias("_carried")),
            partition_cols,
            "left",
        )
        .withColumns(
            {name: zero_if_null(name) + col("_carried")[name] for name in amounts}
        )
        .drop("_carried")
    )


def add_surrogate_key(
    df: DataFrame, business_id: str, key_col: str, after: Column | int = 0
) -> DataFrame:
    """Assign consecutive keys from ``after + 1`` to rows with unique ids. The same set of ids gets the same keys.

    Rows are ordered by a hash of their id, whose ranges form evenly sized blocks. Nothing needs to be sampled or
    materialized, and the optimizer prunes the whole step from a query that does not use the key.
    """
    id_hash = shiftrightunsigned(xxhash64(business_id), 64 - _HASH_BITS)
    block_id = shiftright(
        id_hash * (get_shuffle_partitions(df) * _BLOCKS_PER_PARTITION), _HASH_BITS
    )
    numbered = add_running_totals(
        df.withColumn("_block", block_id),
        {key_col: lit(1)},
        "_block",
        [id_hash, business_id],
    )
    return numbered.select((col(key_col) + after).alias(key_col), *df.columns)


def sort_into_blocks(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and sort a table, adding a ``_block`` id and a ``_serial`` that is consecutive within it.

    The result is materialized because Spark resamples the range boundaries each time it runs a plan.
    The input partition id breaks ties, so even a large number of identical rows is spread over several blocks.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    sorted_df = partitioned.drop("_origin").sortWithinPartitions(*order_by)
    position_cols = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _block_offsets(blocks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the serial range, serial-to-position offset (``_shift``) and group ``_size`` per block and group.

    The result has at most one row per shuffle partition plus one per group, so it can be broadcast at any scale.
    """
    partition_cols = [*within, "_block"]
    serial_ranges = blocks.groupBy(*partition_cols).agg(
        F.min("_serial").alias("_first"), F.max("_serial").alias("_last")
    )
    row_count = F.sum(col("_last") - col("_first") + 1)
    running_window = Window.partitionBy(*within).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return serial_ranges.withColumns(
        {
            "_shift": row_count.over(running_window) - col("_last"),
            "_size": row_count.over(group_window),
        }
    )


def _add_position_and_size(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Add each row's global position, and the table's row count as ``_size``."""
    blocks = sort_into_blocks(df, order_by)
    with_offsets = blocks.join(broadcast(_block_offsets(blocks)), "_block")
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(POSITION), "_size"
    )


def _ntile_for_position(position: Column, num_tiles: int) -> Column:
    """Return the ntile of a position when ``_size`` rows are split into ``num_tiles`` tiles, larger tiles first."""
    index = position - 1
    base_size = integer_divide(col("_size"), num_tiles)
    num_large_tiles = col("_size") % num_tiles
    in_large_tile = index < num_large_tiles * (base_size + 1)
    tile_index = when(in_large_tile, integer_divide(index, base_size + 1))
    return (
        tile_index.otherwise(
            integer_divide(index - num_large_tiles, greatest(base_size, lit(1)))
        )
        + 1
    ).cast("int")


def _ntile_boundaries(
    df: DataFrame, order_by: Ordering, num_tiles: int, within: Sequence[str]
) -> DataFrame:
    """Return the first row of every tile after the first, per group."""
    blocks = sort_into_blocks(df, [*within, *order_by])
    preceding_tiles = col("_earlier_tiles")
    group_size = col("_size")
    position = (
        preceding_tiles * integer_divide(group_size, num_tiles)
        + least(preceding_tiles, group_size % num_tiles)
        + 1
    )
    boundary_serials = (
        _block_offsets(blocks, within)
        .withColumn("_earlier_tiles", explode(sequence(lit(1), lit(num_tiles))))
        .withColumn("_serial", position - col("_shift"))
        .where(col("_serial").between(col("_first"), col("_last")))
    )
    # Safe to broadcast: fewer than ``num_tiles`` rows per group.
    return blocks.join(broadcast(boundary_serials), "_serial", "left_semi")


def add_position(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Add ``sort_position``, a 1-based global row number in the given order."""
    return _add_position_and_size(df, order_by).drop("_size")


def global_ntile(df: DataFrame, order_by: Ordering, num_tiles: int = 5) -> DataFrame:
    """Add ``sort_position`` and ``tile``, equivalent to ``row_number`` and ``ntile`` over the whole table."""
    return (
        _add_position_and_size(df, order_by)
        .withColumn("tile", _ntile_for_position(col(POSITION), num_tiles))
        .drop("_size")
    )


def add_ntiles(
    df: DataFrame,
    values: Mapping[str, Column],
    tiebreaker: str,
    num_tiles: int = 5,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add one ``ntile`` column per numeric value, ordered ascending, nulls last, then by a unique ``tiebreaker``.

    A single sort of the unpivoted values finds the tile boundaries for all columns. Each row's tile is derived
    from the number of boundaries at or before it, so the rows themselves are never shuffled.
    ``df`` is read several times. ``within`` ranks a small number of groups, such as snapshot dates, separately.
    """
    entries = [
        struct(lit(name).alias("_column"), value.alias("_value"))
        for name, value in values.items()
    ]
    unpivoted = df.select(*within, tiebreaker, inline(array(*entries)))
    boundary_rows = _ntile_boundaries(
        unpivoted,
        [asc_nulls_last("_value"), tiebreaker],
        num_tiles,
        [*within, "_column"],
    )
    boundary_struct = struct(col("_value").alias("value"), col(tiebreaker).alias("id"))
    boundary_lists = [
        collect_list(when(col("_column") == name, boundary_struct)).alias(f"_{name}")
        for name in values
    ]
    boundaries = boundary_rows.groupBy(*within).agg(*boundary_lists)
    # Safe to broadcast: one row per group, with fewer than ``num_tiles`` entries per column.
    with_boundaries = (
        df.join(broadcast(boundaries), list(within), "left")
        if within
        else attach_scalars(df, boundaries)
    )

    def ntile_column(name: str) -> Column:
        value = values[name]

        def is_at_or_after(boundary: Column) -> Column:
            is_tied = value.eqNullSafe(boundary["value"])
            return when(is_tied, col(tiebreaker) >= boundary["id"]).otherwise(
                value.isNull() | (value > boundary["value"])
            )

        return (
            zero_if_null(array_size(F.filter(f"_{name}", is_at_or_after))) + 1
        ).alias(name)

    return with_boundaries.select(*df.columns, *map(ntile_column, values))


def top_k(
    df: DataFrame, order_by: Ordering, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows, overall or per group, numbered as ``sort_position``.

    Each task emits only its local top ``k`` per group, so a large group is never shuffled in full to one task.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    numbered = df.withColumn(
        POSITION, row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    return numbered.where(col(POSITION) <= k)
