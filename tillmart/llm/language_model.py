"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Exact word counts are materialized in a table that grows with the corpus. Classes are learned by exchange
clustering over *units*: each frequent word is its own unit, and all other words, including out-of-vocabulary
ones, are bucketed by suffix and assigned to a class together. Rare words have too little context to be clustered
individually, and bucketing them keeps the unit bigram table at a fixed size while still counting every bigram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillmart.llm.arrays import GOLDEN, RaggedArray, mix_hash
from tillmart.llm.shards import DocumentBlocks, PartitionLayout, count_keys
from tillmart.llm.tasks import CorpusSize, measure_corpus_size, fit_on_executor
from tillmart.llm.word_classes import count_class_bigrams, exchange_classes
from tillmart.llm.words import Words
from tillmart.sources.scratch import materialize

# A word's key is its hash, with its suffix bucket in the low bits.
_ENDING_BYTES, _ENDING_BITS = 3, 10
_NUM_SUFFIX_BUCKETS = 2**_ENDING_BITS
_BOUNDARY = 0
_SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps word keys to unit ids: 0 is the text boundary, followed by the suffix buckets, then the frequent words."""

    frequent: pd.Index

    def __len__(self) -> int:
        return 1 + _NUM_SUFFIX_BUCKETS + len(self.frequent)

    def of(self, keys: np.ndarray) -> np.ndarray:
        positions = self.frequent.get_indexer(keys.view(np.int64))
        return 1 + np.where(
            positions >= 0,
            _NUM_SUFFIX_BUCKETS + positions,
            keys.view(np.int64) & (_NUM_SUFFIX_BUCKETS - 1),
        )


@dataclass(frozen=True)
class ClassTables:
    """The fixed-size parameters of a model. Probabilities and weights are stored as log10."""

    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_weights: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def scores(self, texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
        keys = word_keys(texts)
        codes, distinct_keys = pd.factorize(keys.values, sort=True)
        classes = self.classes[self.units.of(distinct_keys)]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return RaggedArray(word_values[codes], keys.bounds).sums()

        n_tokens = keys.sizes + 1
        word_weights = sum_per_text(np.log10(word_counts + 1))
        previous, current = _steps(RaggedArray(classes[codes], keys.bounds))
        transitions = RaggedArray(
            self.transitions[previous, current.values], current.bounds
        ).sums()
        score = transitions + word_weights - sum_per_text(self.class_weights[classes])
        log_normalizer = np.log10(self.tokens + self.distinct_tokens + 1)
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(word_counts > 0) + (self.documents > 0),
            "train_tokens": np.full(len(texts), self.tokens),
            "base_score": word_weights
            + np.log10(self.documents + 1)
            - n_tokens * log_normalizer,
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the materialized vocabulary (``count`` per word ``key``) and the class tables."""

    vocabulary: DataFrame
    tables: ClassTables


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    frequent_words: int = 1023,
    max_sweeps: int = 8,
    layout: PartitionLayout = PartitionLayout(),
) -> ClassModel:
    """Fit a model on all texts. Tokens are words (split on ASCII whitespace, A to Z lowercased) plus an end token.

    Both distributions use add-one smoothing. For emissions, each suffix bucket has one extra word that represents
    its out-of-vocabulary words. When selecting the frequent words, ties are broken by lowest hash.
    Exchange clustering operates on ``(frequent_words + 1025)²`` counts, regardless of corpus size.
    """
    if classes < 2:
        raise ValueError(
            "the end of a text needs a class, and the words at least one more"
        )
    corpus_size = measure_corpus_size(docs)
    counts = count_keys(
        docs, lambda texts: word_keys(texts).values, corpus_size, layout
    )
    vocabulary = materialize(counts, release_shuffles=True)
    frequent_keys = (
        vocabulary.orderBy(desc("count"), "key")
        .limit(frequent_words)
        .toArrow()["key"]
        .to_numpy()
    )
    suffix_counts = (
        vocabulary.groupBy(
            col("key").bitwiseAND(_NUM_SUFFIX_BUCKETS - 1).alias("ending")
        )
        .count()
        .toArrow()
    )
    units = UnitVocabulary(pd.Index(frequent_keys))

    words_per_unit = np.ones(len(units))
    words_per_unit[1 + suffix_counts["ending"].to_numpy()] += suffix_counts[
        "count"
    ].to_numpy()
    np.subtract.at(words_per_unit, 1 + (frequent_keys & (_NUM_SUFFIX_BUCKETS - 1)), 1)
    vocab_size = int(suffix_counts["count"].to_numpy().sum()) + (
        corpus_size.documents > 0
    )

    def fit_tables(bigram_counts: pa.Table) -> ClassTables:
        bigrams = np.zeros((len(units), len(units)))
        bigrams.flat[bigram_counts["cell"].to_numpy()] = bigram_counts[
            "count"
        ].to_numpy()
        unit_classes = exchange_classes(bigrams, classes, max_sweeps)
        weights = np.bincount(
            unit_classes, bigrams.sum(axis=1) + words_per_unit, classes
        )
        transitions = count_class_bigrams(bigrams, unit_classes, classes) + 1
        transitions /= transitions[:, weights > 0].sum(axis=1, keepdims=True)
        log_params = np.log10(transitions), np.log10(np.maximum(weights, 1))
        return ClassTables(
            units,
            unit_classes,
            *log_params,
            corpus_size.documents,
            int(bigrams.sum()),
            vocab_size,
        )

    return ClassModel(
        vocabulary,
        fit_on_executor(
            _count_unit_bigrams(docs, units, corpus_size, layout), fit_tables
        ),
    )


def score_texts(
    docs: DataFrame, model: ClassModel, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the full text's log10 probability ``score`` and ``perplexity``.

    ``base_score`` is the score under an add-one smoothed unigram model. ``n_known`` counts how many of the
    ``n_tokens`` appeared among the ``train_tokens``. A null or empty text is scored as a single end token. Ids do
    not affect scores and may be null or duplicated. Other columns are ignored.
    """
    tables = model.tables
    blocks = DocumentBlocks(docs.select(col("doc_id").cast("long"), "text"), layout)
    counts = blocks.look_up(lambda texts: word_keys(texts).values, model.vocabulary)

    def score_block(block: pa.Table, word_counts: np.ndarray) -> pa.Table:
        return pa.table(
            {"doc_id": block["doc_id"], **tables.scores(block["text"], word_counts)}
        )

    return blocks.each(score_block, f"doc_id long, {_SCORES_SCHEMA}", counts)


def word_keys(texts: pa.Array) -> RaggedArray:
    """Tokenize each text and return the key of each word."""
    words = Words.lower_case(texts)
    lengths = np.minimum(words.lengths, _ENDING_BYTES)
    suffix_buckets = mix_hash(
        words.packed(words.starts + words.lengths - lengths, lengths), seed=1
    ) >> (64 - _ENDING_BITS)
    return RaggedArray(
        words.hashes().values >> _ENDING_BITS << _ENDING_BITS | suffix_buckets,
        words.bounds,
    )


def _steps(tokens: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return bigrams as (previous tokens, current tokens), after appending an end token to each text."""
    terminated = np.insert(tokens.values, tokens.bounds[1:], _BOUNDARY)
    return np.roll(terminated, 1), RaggedArray(
        terminated, tokens.bounds + np.arange(len(tokens.bounds))
    )


def _count_unit_bigrams(
    docs: DataFrame,
    units: UnitVocabulary,
    corpus_size: CorpusSize,
    layout: PartitionLayout,
) -> DataFrame:
    """Count unit bigrams. Each key holds the matrix cell index in its low bits and a sharding hash in its high bits."""
    num_units = len(units)

    def extract_bigram_keys(texts: pa.Array) -> np.ndarray:
        keys = word_keys(texts)
        previous, current = _steps(RaggedArray(units.of(keys.values), keys.bounds))
        cell = (previous * num_units + current.values).view(np.uint64)
        return cell * np.uint64(GOLDEN) >> 32 << 32 | cell

    cell = col("key").bitwiseAND(2**32 - 1).cast("int").alias("cell")
    return count_keys(docs, extract_bigram_keys, corpus_size, layout).select(
        cell, "count"
    )
