"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node picks the lowest-hash node in its neighbourhood as its representative, and the graph is
contracted to the edges between representatives. Reseeding the hash on each pass removes a constant fraction of the
nodes on average, so even a long chain needs only a logarithmic number of passes. No step collects a node's full
adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

# The first passes order by node ID instead of hash, which contracts a star centred on its smallest node in one pass.
_ORDERED_PASSES = 2


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        endpoint: xxhash64(lit(seed), endpoint) if seed >= _ORDERED_PASSES else lit(0)
        for endpoint in "ab"
    }
    endpoints = [
        struct(priority.alias("lot"), col(endpoint).alias("node"))
        for endpoint, priority in priorities.items()
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(
    df: DataFrame, columns: Iterable[str], representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` of a materialized DataFrame with its representative, if it has one."""
    relabelled_df = df
    for column in columns:
        lookup_df = representatives.select(
            col("node").alias(column), col("component").alias("_leader")
        )
        relabelled_df = lookup_join(
            relabelled_df, lookup_df, column, source=df
        ).withColumn(column, coalesce("_leader", column))
        relabelled_df = relabelled_df.select(df.columns)
    return relabelled_df


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    remaining_edges = _relabel_nodes(edges, ["a", "b"], representatives).where(
        col("a") != col("b")
    )
    return remaining_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its member nodes."""
    edges = materialize(edges.toDF("a", "b"))
    representatives_by_pass: list[DataFrame] = []
    while not representatives_by_pass or not edges.isEmpty():
        representatives_by_pass.append(
            materialize(
                _choose_representatives(edges, seed=len(representatives_by_pass))
            )
        )
        edges = materialize(_contract_edges(edges, representatives_by_pass[-1]))

    labels = representatives_by_pass.pop()
    for representatives in reversed(representatives_by_pass):
        labels = _relabel_nodes(representatives, ["component"], labels)
    return labels
