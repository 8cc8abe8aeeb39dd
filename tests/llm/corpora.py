"""Helpers for building small synthetic corpora, and reference implementations of logic the operators share."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillmart.frames import create_small_df
from tillmart.llm.shards import PartitionLayout

# Small enough that a few rows span many blocks and shards and require multi-hop routing.
SMALL_LAYOUT = PartitionLayout(block_bytes=2_000, shard_bytes=3_000, fan_out=5)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "block",
    "key",
    "label",
    "lot",
    "score",
    "matches",
    "component_id",
    "set_id",
    "tokens",
    "value",
    "found",
)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ba ke di lo mu ra sé ti no vu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 2))
    return words


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that have edge-case names and types."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(None).cast("int"))
    }
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def to_sorted_tuples(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.select(*columns).collect() if columns else rows), key=repr
    )
