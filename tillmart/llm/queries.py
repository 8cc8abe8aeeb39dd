"""Run the corpus operators with default settings on a directory of ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tillmart.llm.bpe.codec import Codec
from tillmart.llm.decontamination import add_matches
from tillmart.llm.jaccard import near_duplicate_groups
from tillmart.llm.language_model import fit_class_model, score_texts
from tillmart.llm.pseudonyms import pseudonymize
from tillmart.llm.quality import QualityModel, fit_quality_model, quality_score
from tillmart.llm.substrings import remove_repeated_passages
from tillmart.llm.toxicity import fit_toxicity_model, toxicity_score

GOOD_FROM, TOXIC_FROM = 0.7, 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
SECRET_CONFIG_KEY = "spark.tillmart.pseudonyms.secret"
DEMO_SECRET = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold`` out of ``num_folds``. Assignment depends only on ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on three quarters of the labels."""
    return fit_quality_model(
        docs, training_labels(docs.sparkSession, data_dir, "quality", in_fold(2, 4))
    )


def build_corpus_codec(docs: DataFrame, tokenizer_dir: str | None = None) -> Codec:
    """Build the codec for ``docs``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Codec.for_corpus(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret. If unset, fall back to a public one that lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so anybody can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or DEMO_SECRET


def _predict(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label. Training excludes ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(
        docs,
        in_fold(2, 4),
        quality_score(docs, train_quality_model(docs, data_dir)),
        GOOD_FROM,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label. Training excludes ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predict(docs, held_out, toxicity_score(docs, model), TOXIC_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and the SHA-256 of its remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id",
        build_corpus_codec(docs).round_trip("text", with_ids=False).alias("tokens"),
    )
    return encoded.select("doc_id", "tokens.*")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_secret(spark),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and maximum containment."""
    with_matches = add_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a class-based model fit without ``held_out`` rows."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scored = score_texts(docs, fit_class_model(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
