"""Tests for the class-based language model, checked against counts computed in plain Python."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SMALL_LAYOUT, documents, generate_words, words_of
from tillmart.llm import queries
from tillmart.llm.language_model import fit_class_model, score_texts, word_keys
from tillmart.llm.word_classes import (
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)

END = None


def tokenize(text):
    return [*words_of(text, lower=True), END]


def test_exchange_recovers_known_classes_and_converges_to_local_optimum():
    rng = random.Random(16)
    bigrams = np.zeros((13, 13))
    for _ in range(500):
        sentence = [
            rng.randint(1, 4),
            *[rng.randint(5, 8)] * rng.randint(1, 2),
            rng.randint(9, 12),
        ]
        for pair in pairwise([0, *sentence, 0]):
            bigrams[pair] += 1
    classes = exchange_classes(bigrams, 4, max_sweeps=20)
    assert sorted(
        np.flatnonzero(classes == class_id).tolist() for class_id in range(4)
    ) == [[0], [1, 2, 3, 4], [5, 6, 7, 8], [9, 10, 11, 12]]
    classes = exchange_classes(bigrams, 6, max_sweeps=20)
    final_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 6))
    for word, target_class in np.ndindex(12, 5):
        candidate_classes = np.where(
            np.arange(13) == word + 1, target_class + 1, classes
        )
        assert (
            log_likelihood(count_class_bigrams(bigrams, candidate_classes, 6))
            <= final_log_likelihood + 1e-6
        )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(17)
    train_texts = [
        None,
        "",
        "The THE the É é",
        *(" ".join(generate_words(rng, rng.randint(1, 90))) for _ in range(60)),
    ] * 2
    model = fit_class_model(
        documents(spark, list(enumerate(train_texts))),
        classes=5,
        frequent_words=20,
        layout=SMALL_LAYOUT,
    )
    rows = [
        *enumerate(train_texts),
        (-1, "never seen ba"),
        (None, " ".join(generate_words(rng, 30_000))),
        (-1, "never seen ba"),
    ]

    words = sorted({word for _, text in rows for word in words_of(text, lower=True)})
    units = model.tables.units.of(word_keys(pa.array(words)).values)
    class_by_token = {
        END: 0,
        **dict(zip(words, model.tables.classes[units].tolist(), strict=True)),
    }
    counts = Counter(token for text in train_texts for token in tokenize(text))
    transitions = Counter(
        pair
        for text in train_texts
        for pair in pairwise(map(class_by_token.get, [END, *tokenize(text)]))
    )
    class_totals = Counter(model.tables.classes[1 : 1 + 1024].tolist())
    for token, count in counts.items():
        class_totals[class_by_token[token]] += count + 1

    def bigram_probability(prev_token, token):
        outgoing_total = sum(
            transitions[class_by_token[prev_token], next_class] + 1
            for next_class in class_totals
        )
        emission = (counts[token] + 1) / class_totals[class_by_token[token]]
        return (
            (transitions[class_by_token[prev_token], class_by_token[token]] + 1)
            / outgoing_total
            * emission
        )

    scored_rows = score_texts(documents(spark, rows), model, SMALL_LAYOUT).collect()
    texts = dict(rows)
    total = counts.total()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        tokens = tokenize(texts[row.doc_id])
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in pairwise([END, *tokens])
        )
        assert (row.base_score, row.score, row.perplexity) == pytest.approx(
            (base_score, score, 10 ** (-score / len(tokens)))
        )


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    held_out = (
        queries.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_handles_empty_input(spark):
    model = fit_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).isEmpty()
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0
