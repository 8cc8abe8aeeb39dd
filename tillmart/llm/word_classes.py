"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximise a class bigram model's likelihood."""

from __future__ import annotations

import numpy as np


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the corpus log likelihood that depends on the class assignments."""
    return (
        _x_log_x(class_bigrams).sum()
        - _x_log_x(class_bigrams.sum(axis=0)).sum()
        - _x_log_x(class_bigrams.sum(axis=1)).sum()
    )


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix. Class 0 is reserved for row 0, the text boundary.

    Words are initially assigned round-robin in frequency order. Each sweep then moves every word to the class that
    increases the likelihood most, until no assignment changes or ``max_sweeps`` is reached.
    """
    word_counts = bigrams.sum(axis=1)
    words = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[words] = 1 + np.arange(len(words)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    class_totals = class_bigrams.sum(axis=1)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in words[word_counts[words] > 0].tolist():
            old_class = classes[word]
            self_bigram_count = bigrams[word, word]
            word_count = word_counts[word]
            successor_counts, predecessor_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            successor_counts[old_class] -= self_bigram_count
            predecessor_counts[old_class] -= self_bigram_count
            _update_class_counts(
                class_bigrams,
                old_class,
                -successor_counts,
                -predecessor_counts,
                -self_bigram_count,
            )
            class_totals[old_class] -= word_count

            baseline = _x_log_x(class_bigrams)
            row_gains = _x_log_x(class_bigrams + successor_counts) - baseline
            column_gains = (
                _x_log_x(class_bigrams + predecessor_counts[:, None]) - baseline
            )
            gains = (
                row_gains.sum(axis=1)
                - row_gains.diagonal()
                + column_gains.sum(axis=0)
                - column_gains.diagonal()
            )
            gains += (
                _x_log_x(
                    class_bigrams.diagonal()
                    + successor_counts
                    + predecessor_counts
                    + self_bigram_count
                )
                - baseline.diagonal()
            )
            gains -= 2 * (_x_log_x(class_totals + word_count) - _x_log_x(class_totals))
            best_class = 1 + np.argmax(gains[1:])
            classes[word] = new_class = (
                best_class if gains[best_class] > gains[old_class] else old_class
            )
            _update_class_counts(
                class_bigrams,
                new_class,
                successor_counts,
                predecessor_counts,
                self_bigram_count,
            )
            class_totals[new_class] += word_count
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    successor_counts: np.ndarray,
    predecessor_counts: np.ndarray,
    self_bigram_count: float,
) -> None:
    class_bigrams[class_id] += successor_counts
    class_bigrams[:, class_id] += predecessor_counts
    class_bigrams[class_id, class_id] += self_bigram_count
