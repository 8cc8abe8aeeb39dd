"""Deduplicate to one complete row per key.

Both operators use aggregations rather than windows. Partial aggregation removes duplicates before the shuffle,
so a hot key costs no more than any other, and the same code runs on streams. The optimizer also knows that the
key is unique afterwards, so it reads only that column for an existence check and prunes unused lookup joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_expr: str
) -> DataFrame:
    aggregated = df.groupBy(*key_cols).agg(expr(f"{agg_expr} AS _chosen"))
    return aggregated.selectExpr(
        *[
            f"`{name}`" if name in key_cols else f"_chosen.`{name}`"
            for name in df.columns
        ]
    )


def dedupe_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the row per key whose non-key columns sort first (nulls last), regardless of input order."""
    ordering = ", ".join(
        f"`{name}` IS NULL, `{name}`" for name in df.columns if name not in key_cols
    )
    return _select_row_per_key(df, key_cols, f"min(struct({ordering}))")


def latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row per key with the greatest values in the ``order_by`` columns."""
    other_cols = [name for name in df.columns if name not in [*key_cols, *order_by]]
    ordering = ", ".join(f"`{name}`" for name in [*order_by, *other_cols])
    return _select_row_per_key(df, key_cols, f"max(struct({ordering}))")
