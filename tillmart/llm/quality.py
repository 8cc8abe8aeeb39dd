"""Quality scoring with a k-nearest-neighbours vote over labelled documents in a latent semantic space.

Each text is represented as a bag of terms: hashed words, plus word shape, length and repetition features that
detect low-quality text in any language. Latent semantic analysis (Deerwester et al., 1990) reduces the TF-IDF
vectors to a few dimensions. The labelled vectors are broadcast for an exact, brute-force neighbour search.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillmart.llm.arrays import RaggedArray, hash_bucket
from tillmart.llm.examples import labelled_sample
from tillmart.llm.tasks import make_arrow_udf, fit_on_executor
from tillmart.llm.words import Words, rolling_hashes

NEUTRAL_SCORE = 0.5

# Character classes for the word shape feature. Any other byte is treated as a lowercase letter.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, ".,;:")
_CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for char in chars
}
_BYTE_TO_CLASS = np.array([_CHAR_TO_CLASS.get(chr(byte), 0) for byte in range(256)])
_WORD_BUCKETS = 768
_SHAPES = (len(_CHAR_CLASSES) + 1) ** 3
_LENGTHS = 24
_DISTANCES = 16
_NUM_TERMS = _WORD_BUCKETS + _SHAPES + _LENGTHS + _DISTANCES
_PRODUCTS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class QualityModel:
    """A projection from term vectors to the latent space, with the normalized embeddings of the labelled examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return L2-normalized embeddings. A text with no words maps to the zero vector."""
        return _l2_normalize(term_vectors(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        vectors = self.embed(texts)
        if not len(self.labels):
            return np.full(len(vectors), NEUTRAL_SCORE)
        batch_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        return np.concatenate(
            [
                self._vote(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], np.finfo(np.float32).tiny
        )
        doc_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= threshold), len(self.labels)
        )
        weights = similarities[doc_idx, neighbour_idx].astype(np.float64)
        positive, total = (
            np.bincount(doc_idx, w, len(vectors))
            for w in (weights * self.labels[neighbour_idx], weights)
        )
        return np.divide(positive, total, out=np.zeros(len(vectors)), where=total > 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents. In ``labels``, ``label`` is 1 for high quality, else 0.

    Fitting needs 4 KB per example, and the model stores ``dimensions`` values per example.
    """

    def serialize_term_vectors(texts: pa.Array) -> pa.Array:
        return RaggedArray(
            term_vectors(texts).ravel(), np.arange(len(texts) + 1) * _NUM_TERMS
        ).to_bytes()

    def fit(sample: pa.Table) -> QualityModel:
        sample = sample.sort_by("lot")
        tf = RaggedArray.from_bytes(sample["vector"], np.float32).values.reshape(
            -1, _NUM_TERMS
        )
        idf = (1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))).astype(
            np.float32
        )
        tfidf = _l2_normalize(tf * idf)
        _, singular_vectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = idf[:, None] * singular_vectors[:, -dimensions:]
        return QualityModel(
            projection,
            _l2_normalize(tf @ projection),
            sample["label"].to_numpy(),
            neighbours,
        )

    vector = make_arrow_udf(docs.sparkSession, serialize_term_vectors, "binary")(
        "text"
    ).alias("vector")
    return fit_on_executor(
        labelled_sample(docs, labels, max_examples).select("lot", "label", vector), fit
    )


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return a score column in [0, 1]: the fraction of high-quality neighbours, weighted by cosine similarity.

    Examples tied with the k-th neighbour also vote. Null or empty texts, and texts similar to no example, score 0.
    A model with no examples scores everything 0.5. Each row is scored independently from its text alone, whatever
    its length, so duplicate rows get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )("text")


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency (term count / word count) for each text."""
    words = Words.verbatim(texts)
    hashes = words.hashes()
    doc_idx = hashes.owners()
    shapes = np.zeros(len(doc_idx), np.int64)
    for offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = (
            shapes * (len(_CHAR_CLASSES) + 1)
            + _BYTE_TO_CLASS[words.data[words.starts + offset]]
        )
    feature_groups = (
        (hash_bucket(hashes.values, _WORD_BUCKETS), _WORD_BUCKETS),
        (shapes, _SHAPES),
        (np.minimum(words.lengths, _LENGTHS) - 1, _LENGTHS),
        (
            np.minimum(
                np.frexp(_repeat_distances(hashes.values, doc_idx))[1], _DISTANCES - 1
            ),
            _DISTANCES,
        ),
    )
    counts = [
        np.bincount(doc_idx * size + terms, minlength=len(texts) * size)
        for terms, size in feature_groups
    ]
    frequencies = (
        np.hstack([group.reshape(len(texts), -1) for group in counts])
        / np.maximum(hashes.sizes, 1)[:, None]
    )
    return np.sqrt(frequencies.astype(np.float32))


def _repeat_distances(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """For the bigram starting at each word, return the distance to its previous occurrence in the text, or 0."""
    positions = np.flatnonzero(doc_idx[:-1] == doc_idx[1:])
    bits = len(hashes).bit_length()
    bigram_hashes = (rolling_hashes(hashes, 2)[positions] >> 32).view(np.int64)
    packed = np.sort(bigram_hashes << bits | positions)
    positions = packed & (2**bits - 1)
    repeats = np.flatnonzero(
        (packed[1:] >> bits == packed[:-1] >> bits) & (np.diff(doc_idx[positions]) == 0)
    )
    distances = np.zeros(len(hashes), np.float32)
    distances[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
    return distances


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )
