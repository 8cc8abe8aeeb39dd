"""Convert raw documents to token ids: quality filtering, deduplication, decontamination, pseudonymization, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. All stages except the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm.decontamination import decontaminate
from tillmart.llm.jaccard import drop_near_duplicates
from tillmart.llm.pseudonyms import pseudonymize
from tillmart.llm.quality import quality_score
from tillmart.llm.queries import (
    GOOD_FROM,
    build_corpus_codec,
    get_pseudonym_secret,
    train_quality_model,
    read_table,
)
from tillmart.llm.tasks import temp_column_name
from tillmart.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality model rejects, including null and empty texts. Duplicate rows get the same result.

    If no document has a label, the model has no training data and all rows are kept.
    """
    model = train_quality_model(docs, sf_dir)
    return (
        docs.where(quality_score(docs, model) >= GOOD_FROM)
        if len(model.labels)
        else docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact or near duplicates. Null and empty texts never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers with pseudonyms, preserving every row and the length of its text."""
    count_column = temp_column_name(docs)
    return pseudonymize(
        docs, get_pseudonym_secret(spark), count_column=count_column
    ).drop(count_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, token count and digests for each row. Null and empty texts have no tokens."""
    encoded_df = docs.select(
        "doc_id", build_corpus_codec(docs).round_trip("text").alias("tokens")
    )
    return encoded_df.select("doc_id", "tokens.*")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_identifiers),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), release_shuffles=True)
    return docs
