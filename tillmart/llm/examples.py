"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``lot``, ``label`` and ``text`` by lowest ``lot``, a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, labels with no matching document
    and conflicting labels are ignored. If an id has several texts, the lexicographically smallest is used. With
    ``balanced``, each label is capped at half of ``max_examples``.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("lot"))
    )
    strata = (
        [valid_labels.where(col("label") == label) for label in (0, 1)]
        if balanced
        else [valid_labels]
    )
    sampled_labels = reduce(
        DataFrame.union,
        (df.orderBy("lot").limit(max_examples // len(strata)) for df in strata),
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("lot", "label").agg(
        coalesce(F.min("text"), lit("")).alias("text")
    )
