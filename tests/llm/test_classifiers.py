"""Tests for the quality and toxicity classifiers: numerical correctness, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, generate_words, to_sorted_tuples
from tillmart.frames import create_small_df
from tillmart.llm import queries
from tillmart.llm.arrays import RaggedArray, sizes_to_offsets
from tillmart.llm.examples import labelled_sample
from tillmart.llm.quality import fit_quality_model, quality_score
from tillmart.llm.recurrent import ForwardPass, init_weights
from tillmart.llm.toxicity import (
    STRIDE,
    WINDOW,
    fit_toxicity_model,
    overlapping_windows,
    toxicity_score,
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int").withColumn(
        "text", lit("extra")
    )


def scores(spark, score_fn, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        value
        for _, value in sorted(docs.select("doc_id", score_fn(docs, model)).collect())
    ]


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (6, "g"),
        ],
    )
    labels = create_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, 0),
            (3, 1),
            (4, None),
            (5, 7),
            (None, 1),
            (9, 1),
            (6, 1),
        ],
    )
    assert to_sorted_tuples(labelled_sample(docs, labels, 10), "label", "text") == [
        (0, ""),
        (1, "a"),
        (1, "g"),
    ]
    assert to_sorted_tuples(
        labelled_sample(docs, labels, 2, balanced=True), "label"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_held_out_accuracy_and_per_class_recall(
    spark, large_dir, query, label, least_recall
):
    predictions = query(spark, large_dir).toPandas()
    assert len(predictions) == queries.read_table(spark, large_dir, "documents").count()
    assert predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out].merge(
        queries.read_table(spark, large_dir, "labels").toPandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() >= 0.98
    # Low-quality texts labelled toxic often no longer contain the insults, so exclude them from toxicity recall.
    eval_mask = held_out.quality.eq(1) | (label == "quality")
    assert is_correct[eval_mask].groupby(held_out[label]).mean().min() >= least_recall


def test_training_labels_exclude_held_out_fold(spark, small_dir):
    train_df = queries.training_labels(
        spark, small_dir, "quality", queries.in_fold(2, 4)
    )
    assert (
        not train_df.isEmpty()
        and train_df.where("crc32(string(doc_id)) % 4 = 2").isEmpty()
    )


def test_quality_score_matches_weighted_knn_vote(spark):
    rng = random.Random(12)
    texts = [
        " ".join(
            word + "$$$" * (rng.random() < noise / 60)
            for word in generate_words(rng, 80)
        )
        for noise in range(60)
    ]
    labels = create_labels_df(
        spark, [(doc_id, int(rng.random() > doc_id / 60)) for doc_id in range(0, 60, 2)]
    )
    model = fit_quality_model(
        documents(spark, list(enumerate(texts))), labels, dimensions=10, neighbours=5
    )
    texts += [" ".join(generate_words(rng, 200_000)), texts[0]]
    expected = []
    for vector in model.embed(pa.array(texts)):
        nearest = sorted(zip(model.examples @ vector, model.labels, strict=True))[-5:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert scores(
        spark, quality_score, model, [*texts, None, "", " "]
    ) == pytest.approx([*expected, 0, 0, 0], abs=1e-5)


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(4)])
    model = fit_quality_model(
        docs, create_labels_df(spark, [(0, 1), (1, 1), (2, 1), (3, 0)]), neighbours=1
    )
    assert scores(spark, quality_score, model, ["the same text"]) == pytest.approx(
        [0.75]
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, quality_score), (fit_toxicity_model, toxicity_score)],
)
def test_handles_empty_and_single_class_training_sets(spark, fit, score):
    untrained_model = fit(documents(spark, []), create_labels_df(spark, []))
    assert scores(spark, score, untrained_model, ["some words"]) == [0.5]
    assert scores(spark, score, untrained_model, []) == []
    single_class_model = fit(
        documents(spark, [(1, "some words"), (2, None)]),
        create_labels_df(spark, [(1, 1), (2, 1)]),
    )
    assert scores(spark, score, single_class_model, ["some words"])[0] > 0.9


def test_toxicity_model_learns_words_too_short_to_stem(spark):
    # "zut" is an insult made up for the test.
    model = fit_toxicity_model(
        documents(spark, [(1, "oh zut"), (2, "oh hi")]),
        create_labels_df(spark, [(1, 1), (2, 0)]),
    )
    toxic_score, clean_score = scores(spark, toxicity_score, model, ["oh zut", "oh hi"])
    assert clean_score < 0.5 < toxic_score


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(np.float64)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 3, 5))
    mask = np.arange(4)[:, None] < np.array([4, 1, 2, 3, 4])
    grad_logits = rng.normal(size=5)
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(grad_logits)
    loss = ForwardPass(weights, inputs, mask).logits @ grad_logits
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits @ grad_logits - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def test_every_short_phrase_is_contained_in_a_window():
    sizes = [0, 1, WINDOW - 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500]
    tokens = RaggedArray(np.arange(sum(sizes)), sizes_to_offsets(sizes))
    windows = overlapping_windows(tokens)
    for index in np.arange(len(sizes))[:, None]:
        ids, window_sets = tokens.take(index).values.tolist(), [
            set(window) - {-1} for window in windows.take(index).values
        ]
        assert set().union(*window_sets) == set(ids)
        assert all(
            any({*ids[i : i + WINDOW - STRIDE]} <= window for window in window_sets)
            for i in range(len(ids))
        )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # "grumpf" with any suffix is an insult made up for the test.
    rng, rows = random.Random(13), []
    for doc_id in range(400):
        words = generate_words(rng, rng.randint(5, 150))
        words[rng.randrange(len(words))] = (
            "grumpf" * (doc_id % 2) + generate_words(rng, 1)[0]
        )
        rows.append((doc_id, " ".join(words)))
    model = fit_toxicity_model(
        documents(spark, rows),
        create_labels_df(spark, [(n, n % 2) for n in range(400)]),
    )
    clean_text = " ".join(generate_words(rng, 100_000))
    actual = scores(
        spark,
        toxicity_score,
        model,
        [
            clean_text,
            f"{clean_text} GRUMPFish!",
            "grumpfy",
            None,
            "",
            "...",
            clean_text,
        ],
    )
    assert actual[0] < 0.5 < min(actual[1:3])
    assert actual[3:] == pytest.approx([0, 0, 0, actual[0]], abs=1e-5)
