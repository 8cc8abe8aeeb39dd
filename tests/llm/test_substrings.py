"""Test substring deduplication against a single-pass reference implementation that tracks all windows in a set."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import (
    SMALL_LAYOUT,
    mutate_words,
    documents,
    generate_words,
    to_sorted_tuples,
    words_of,
)
from tests.test_executor_loss import run_with_shuffle_loss
from tillmart.llm import queries
from tillmart.llm.shards import PartitionLayout, row_hash
from tillmart.llm.substrings import estimated_repeated, remove_repeated_passages


def brute_force_deduplicate(rows, window):
    """Remove repeated word windows in id order. Rows with the same id are processed in input order."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text))
    return to_sorted_tuples(result)


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (20, PartitionLayout()),
        (20, SMALL_LAYOUT),
        (3, SMALL_LAYOUT),
        (1, PartitionLayout()),
    ],
)
def test_removes_all_but_first_occurrence(spark, window, layout):
    rng = random.Random(2)
    passage = generate_words(rng, 55)
    original = generate_words(rng, 90)
    texts = [mutate_words(rng, original, edits % 4) for edits in range(15)]
    texts += [
        generate_words(rng, rng.randint(0, 30))
        + passage[: rng.randint(18, 55)]
        + generate_words(rng, 5)
        for _ in range(15)
    ]
    texts += [
        ["la"] * 70,
        ["tick", "tock"] * 30,
        passage[:19],
        passage[:20],
        [word.upper() for word in passage],
    ]
    rows = list(
        zip(
            rng.sample(range(-50, 50), len(texts)),
            (" \n\t".join(words) for words in texts),
            strict=True,
        )
    )
    rows += [
        (60, None),
        (61, ""),
        (62, " \r\n"),
        rows[0],
        rows[20],
        (rows[1][0], rows[21][1]),
        (None, rows[3][1]),
    ]
    result = remove_repeated_passages(documents(spark, rows), window, layout)
    assert to_sorted_tuples(result, *result.columns) == brute_force_deduplicate(
        rows, window
    )


@pytest.mark.parametrize(
    "layout", [PartitionLayout(), SMALL_LAYOUT], ids=["roomy", "cramped"]
)
def test_handles_skewed_ids_and_duplicate_rows_in_any_partition_layout(spark, layout):
    rng = random.Random(21)
    passages = {doc_id: generate_words(rng, 30) for doc_id in (7, None)}
    rows = [
        (doc_id, " ".join(generate_words(rng, 9) + passage))
        for doc_id, passage in passages.items()
        for _ in range(40)
    ]
    rows += (
        [rows[5]] * 60
        + [rows[45]] * 2
        + [(3, " ".join(generate_words(rng, 25)))] * 60
        + [(4, "too short"), (5, None)] * 9
    )
    docs = documents(spark, rows)
    sorted_rows = docs.select("doc_id", "text").orderBy(row_hash()).collect()
    assert to_sorted_tuples(
        remove_repeated_passages(docs, layout=layout).collect()
    ) == brute_force_deduplicate(sorted_rows, 20)


def test_removes_repeated_suffix_from_very_long_text(spark):
    words = generate_words(random.Random(3), 200_000)
    result = remove_repeated_passages(
        documents(spark, [(1, " ".join(words + words[:25]))])
    ).first()
    assert (result.n_removed, result.text) == (25, " ".join(words))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == brute_force_deduplicate(rows, 20)


def test_full_sketch_shard_has_no_false_negatives_and_few_false_positives():
    cells = np.random.default_rng(1).integers(0, 2**32, 2_000_000, np.uint32)
    estimates = estimated_repeated(np.append(cells, cells[:1000]))
    assert estimates[:1000].all() and estimates[-1000:].all()
    assert estimates.mean() < 0.02


def test_lookup_results_stay_aligned_with_blocks_after_shuffle_loss(
    spark, configure, small_dir
):
    configure(
        {"spark.sql.shuffle.partitions": 4 * spark.sparkContext.defaultParallelism}
    )
    docs = queries.read_table(spark, small_dir, "documents")
    actual = []
    result = remove_repeated_passages(
        docs, layout=PartitionLayout(block_bytes=10_000, shard_bytes=15_000)
    )
    assert run_with_shuffle_loss(spark, lambda: actual.extend(result.collect()))
    assert to_sorted_tuples(actual) == brute_force_deduplicate(
        to_sorted_tuples(docs, "doc_id", "text"), 20
    )


def test_sample_corpus_matches_reference_with_single_file_scan(spark, small_dir):
    result = queries.repeated_passages(spark, small_dir)
    rows = to_sorted_tuples(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_deduplicate(rows, 20)
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
