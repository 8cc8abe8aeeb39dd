"""Scoring toxicity with a bidirectional recurrent network that reads every text in overlapping windows.

A word enters the network as its own embedding beside the pooled embeddings of its character n-grams and of its
possible stems, so new forms of a known insult are recognised. A text is as toxic as its worst window.

Labels belong to whole documents, of which only a few words may be toxic. So training alternates between finding
each example's worst window and fitting the network to those windows. The first search, and the first coordinate
of each embedding, start from how much more often a word, n-gram or stem occurs in toxic examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillmart.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    count_by_key,
)
from tillmart.llm.examples import labelled_sample
from tillmart.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from tillmart.llm.tasks import make_arrow_udf, fit_on_executor, iter_slices
from tillmart.llm.words import Words, shingles

WINDOW, STRIDE = 64, 48
_GRAM_BYTES = 5
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_EMBEDDING_TABLES = ("words", "grams", "stems")
_TABLE_ROWS, _EMBEDDING, _HIDDEN = 4096, 8, 8
_SEARCHES = 3
_STEPS_PER_SEARCH = 100
_TRAINING_BATCH = 128
_SCORING_BATCH = 1024
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.001
_PADDING = -1


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts as windows over their distinct words, and the rows of each embedding table that those words pool."""

    windows: RaggedArray
    rows: dict[str, RaggedArray]


@dataclass(frozen=True)
class ToxicityModel:
    """The words, n-grams and stems that have an embedding, and all weights. Its size is fixed, at under 1 MB."""

    known: dict[str, pd.Index]
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        reading = self._read(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            reading.windows.owners(),
            sigmoid(self._logits(reading).astype(np.float64)),
        )
        return scores

    def _read(self, texts: pa.Array) -> _EncodedTexts:
        tokens, keys = _extract_word_features(texts)
        found = {
            name: self.known[name].get_indexer(keys[name].values)
            for name in _EMBEDDING_TABLES
        }
        rows = {
            name: RaggedArray(found[name], keys[name].bounds).where(found[name] >= 0)
            for name in _EMBEDDING_TABLES
        }
        return _EncodedTexts(overlapping_windows(tokens), rows)

    def _embed(self, rows: dict[str, RaggedArray]) -> np.ndarray:
        """The input vector of each word, followed by zeros for padding."""
        pooled = [
            RaggedArray(
                self.weights[name][own.values] * _pooling_weights(own), own.bounds
            ).sums()
            for name, own in rows.items()
        ]
        return np.pad(np.hstack(pooled), ((0, 1), (0, 0)))

    def _run(
        self, vectors: np.ndarray, windows: np.ndarray, training: bool = False
    ) -> ForwardPass:
        return ForwardPass(
            self.weights,
            vectors.take(windows.T, axis=0).transpose(0, 2, 1),
            windows.T != _PADDING,
            training,
        )

    def _logits(self, reading: _EncodedTexts) -> np.ndarray:
        vectors = self._embed(reading.rows)
        windows = reading.windows.values
        batches = np.array_split(windows, len(windows) // _SCORING_BATCH + 1)
        return np.concatenate([self._run(vectors, batch).logits for batch in batches])

    def _gradients(
        self, reading: _EncodedTexts, chosen: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """The gradient of the mean log loss over the chosen windows."""
        windows = reading.windows.values[chosen]
        filled = windows != _PADDING
        windows[filled], words = pd.factorize(windows[filled])
        rows = {name: own.take(words) for name, own in reading.rows.items()}
        vectors = self._embed(rows)
        run = self._run(vectors, windows, training=True)
        gradients, by_input = run.gradients(
            (sigmoid(run.logits) - labels.astype(np.float32)) / len(labels)
        )
        by_vector = _sum_by_group(
            windows.T.ravel(),
            by_input.transpose(0, 2, 1).reshape(windows.size, -1),
            len(vectors),
        )
        for (name, own), part in zip(
            rows.items(), np.hsplit(by_vector, len(rows)), strict=True
        ):
            gradients[name] = _sum_by_group(
                own.values,
                part[own.owners()] * _pooling_weights(own),
                len(self.weights[name]),
            )
        return gradients


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from documents that ``labels`` marks with a ``label`` of 1 if toxic, else 0.

    The sample has at most ``max_examples`` whole texts, half for either label, and at most ``max_bytes`` of text.
    Without any example that has words, the model scores every window 0.5.
    """

    def fit(examples: pa.Table) -> ToxicityModel:
        examples = examples.sort_by("lot")
        return train(
            examples["text"].combine_chunks(), examples["label"].to_numpy(), seed
        )

    sample = labelled_sample(docs, labels, max_examples, balanced=True).where(
        octet_length("text") <= max_bytes // 2
    )
    spent = F.sum(octet_length("text")).over(Window.partitionBy("label").orderBy("lot"))
    examples = sample.withColumn("spent", spent).where(col("spent") <= max_bytes // 2)
    return fit_on_executor(examples, fit)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """A column with each text's score from 0 to 1: the highest of all its windows, however many there are.

    A null text or one without words scores 0. Rows are scored by their text alone, so repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return make_arrow_udf(
        docs.sparkSession, lambda texts: pa.array(shared.value.scores(texts)), "double"
    )("text")


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to labelled texts."""
    random = np.random.default_rng(seed)
    unlike = _deduplicate_examples(texts, labels)
    texts, labels = texts.take(unlike), labels[unlike]
    model = _init_model(texts, labels, random)
    if not len(labels):
        model.weights["output"][:] = 0
        return model

    reading = _concat_encoded_texts([model._read(part) for part in iter_slices(texts)])
    windows = reading.windows
    window_labels = labels[windows.owners()]
    rates = {
        name: _EMBEDDING_RATE if name in _EMBEDDING_TABLES else _NETWORK_RATE
        for name in model.weights
    }
    optimiser = Adam(model.weights, rates)
    evidence = model._embed(reading.rows)[:, ::_EMBEDDING].sum(axis=1)
    for search in range(_SEARCHES):
        suspicion = (
            model._logits(reading) if search else evidence[windows.values].max(axis=1)
        )
        worst = np.lexsort((suspicion, windows.owners()))[windows.bounds[1:] - 1]
        any_clean = random.integers(windows.bounds[:-1], windows.bounds[1:])[
            labels == 0
        ]
        for chosen in random.choice(
            np.append(worst, any_clean), (_STEPS_PER_SEARCH, _TRAINING_BATCH)
        ):
            optimiser.step(model._gradients(reading, chosen, window_labels[chosen]))
        optimiser.rates = {name: rate / 2 for name, rate in optimiser.rates.items()}
    return model


def overlapping_windows(tokens: RaggedArray) -> RaggedArray:
    """For each text, windows that cover all of its tokens. Only a text shorter than a window is padded."""
    sizes = tokens.sizes
    beyond = np.maximum(sizes - WINDOW, 0)
    counts = np.where(sizes > 0, -(-beyond // STRIDE) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    places = np.minimum(concat_ranges(0, counts) * STRIDE, beyond[text])[
        :, None
    ] + np.arange(WINDOW)
    found = tokens.values.take(tokens.bounds[text, None] + places, mode="clip")
    return RaggedArray(
        np.where(places < sizes[text, None], found, _PADDING).astype(np.int32),
        sizes_to_offsets(counts),
    )


def _extract_word_features(
    texts: pa.Array,
) -> tuple[RaggedArray, dict[str, RaggedArray]]:
    """Each text as numbers of distinct words, and for each of those its hash, its n-grams and its shorter starts."""
    words = Words.terms(texts)
    numbers, hashes = pd.factorize(words.hashes().values)
    example = np.empty(len(hashes), np.int64)
    example[numbers] = np.arange(len(numbers))
    starts = words.starts[example]
    lengths = words.lengths[example]
    n_grams = np.maximum(lengths + 2 - _GRAM_BYTES + 1, 1)
    grams = words.packed(
        concat_ranges(starts - 1, n_grams),
        np.repeat(np.minimum(lengths + 2, _GRAM_BYTES), n_grams),
    )
    n_stems = np.clip(lengths, _SHORTEST_STEM, _LONGEST_STEM + 1) - _SHORTEST_STEM
    stems = words.packed(
        np.repeat(starts, n_stems), concat_ranges(_SHORTEST_STEM, n_stems)
    )
    keys = {
        "words": RaggedArray(hashes, np.arange(len(hashes) + 1)),
        "grams": RaggedArray(grams, sizes_to_offsets(n_grams)),
        "stems": RaggedArray(stems, sizes_to_offsets(n_stems)),
    }
    return RaggedArray(numbers, words.bounds), keys


def _concat_encoded_texts(readings: list[_EncodedTexts]) -> _EncodedTexts:
    def chained(parts: list[RaggedArray]) -> RaggedArray:
        sizes = np.concatenate([part.sizes for part in parts])
        return RaggedArray(
            np.concatenate([part.values for part in parts], dtype=np.int32),
            sizes_to_offsets(sizes),
        )

    offsets = sizes_to_offsets(
        [len(reading.rows["words"].sizes) for reading in readings]
    )
    for reading, offset in zip(readings, offsets[:-1].tolist(), strict=True):
        reading.windows.values[reading.windows.values != _PADDING] += offset
    rows = {
        name: chained([reading.rows[name] for reading in readings])
        for name in _EMBEDDING_TABLES
    }
    return _EncodedTexts(chained([reading.windows for reading in readings]), rows)


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """One example for each label and least shingle, or the words of a much copied text would pass for insults."""
    first: dict[tuple, int] = {}
    sets = (
        own
        for part in iter_slices(texts)
        for own in shingles(Words.terms(part).hashes(), 5).to_arrow()
    )
    for number, own in enumerate(sets):
        if len(own):
            first.setdefault((labels[number], own.values.to_numpy().min()), number)
    return np.array(list(first.values()), np.int64)


def _document_frequencies(texts: pa.Array) -> dict[str, pd.Series]:
    totals = dict.fromkeys(
        _EMBEDDING_TABLES, (np.empty(0, np.uint64), np.empty(0, np.int64))
    )
    for part in iter_slices(texts):
        tokens, keys = _extract_word_features(part)
        present = tokens.distinct()
        for name in _EMBEDDING_TABLES:
            found = keys[name].take(present.values)
            counted = count_by_key(
                RaggedArray(found.values, found.bounds[present.bounds])
                .distinct()
                .values
            )
            totals[name] = count_by_key(
                *map(np.concatenate, zip(totals[name], counted, strict=True))
            )
    return {
        name: pd.Series(counts, index=keys) for name, (keys, counts) in totals.items()
    }


def _init_model(
    texts: pa.Array, labels: np.ndarray, random: np.random.Generator
) -> ToxicityModel:
    """Give embeddings to the features whose odds of toxicity are surely highest: telling ones, then common ones."""
    clean, toxic = (
        _document_frequencies(texts.filter(pa.array(labels == label)))
        for label in (0, 1)
    )
    prior = np.log((np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1))
    known = {}
    weights = init_weights(len(_EMBEDDING_TABLES) * _EMBEDDING, _HIDDEN, random)
    for name in _EMBEDDING_TABLES:
        in_toxic, in_clean = (
            counts + 0.5 for counts in toxic[name].align(clean[name], fill_value=0)
        )
        log_odds = (
            np.log(in_toxic / in_clean)
            - prior
            - 2 * np.sqrt(1 / in_toxic + 1 / in_clean)
        )
        best = log_odds.nlargest(_TABLE_ROWS)
        known[name] = best.index
        weights[name] = random.normal(0, 0.02, (len(best), _EMBEDDING)).astype(
            np.float32
        )
        weights[name][:, 0] = best.clip(lower=0)
    return ToxicityModel(known, weights)


def _pooling_weights(rows: RaggedArray) -> np.ndarray:
    """The weight of each embedding in its word's vector."""
    return np.repeat(np.maximum(rows.sizes, 1).astype(np.float32) ** -0.5, rows.sizes)[
        :, None
    ]


def _sum_by_group(groups: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    groups = groups % max(count, 1)
    return np.stack(
        [np.bincount(groups, column, count) for column in vectors.T], axis=1
    ).astype(np.float32)
