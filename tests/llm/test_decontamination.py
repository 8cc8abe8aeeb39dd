"""Tests for the containment search, checked against a brute-force comparison of all items and documents."""

import random
import re
import string

import pytest

from tests.llm.corpora import mutate_words, documents, generate_words, to_sorted_tuples
from tillmart.frames import create_small_df
from tillmart.llm import queries
from tillmart.llm.decontamination import SearchConfig, add_matches, decontaminate


def shingle_set(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_matches(rows, items, min_containment=0.8):
    items = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := shingle_set(text))
    ]

    def find_matches(doc_shingles):
        scores = {
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in items
        }
        return to_sorted_tuples(
            [(item_id, score) for item_id, score in scores if score >= min_containment]
        )

    return to_sorted_tuples(
        [(doc_id, find_matches(shingle_set(text))) for doc_id, text in rows]
    )


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(min_containment=0.5),
        SearchConfig(benchmark_bytes_per_pass=12_000),
    ],
)
def test_finds_items_of_any_size_at_any_position(spark, search):
    rng = random.Random(8)
    items = [
        generate_words(rng, size)
        for size in (2, 5, 6, 12, 13, 20, 21, 36, 37, 60, 150, 700)
        for _ in range(2)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 3, 500]))
        + mutate_words(rng, item, num_edits)
        + generate_words(rng, rng.choice([0, 7, 300]))
        for item in items
        for num_edits in (0, 0, 1, 2, 5)
    ]
    texts += [
        generate_words(rng, 150_000) + items[6],
        [f"{word.upper()}," for word in items[10]],
        items[0],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (-1, None),
        (-2, ""),
        (None, " ".join(items[8] + items[9])),
    ]
    item_rows = [
        *enumerate(map(" ".join, items)),
        (8, " ".join(items[8])),
        (None, " ".join(items[9])),
    ]
    item_rows += [(50, None), (51, ""), (52, "?!")]
    actual = add_matches(
        documents(spark, rows + rows[30:32]), benchmark(spark, item_rows), search
    ).collect()
    expected = brute_force_matches(
        rows + rows[30:32], item_rows, search.min_containment
    )
    assert (
        to_sorted_tuples(
            [(row.doc_id, to_sorted_tuples(row.matches)) for row in actual]
        )
        == expected
    )


def test_preserves_uncontaminated_documents(spark):
    docs = documents(
        spark,
        [(1, "so one two three four five six"), (2, "one two three four"), (3, None)],
    )
    clean_df = decontaminate(docs, benchmark(spark, [(1, "One two three four five.")]))
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df, "doc_id", "matches") == [
        (2, "extra"),
        (3, "extra"),
    ]


def test_matches_despite_unicode_punctuation_and_whitespace(spark):
    item = 'Why didn\'t the "old" café - so they say - open at 9 am?'
    unicode_variant = (
        "¿Why didn’t the “old” CAFÉ—so they say—open at 9\N{NO-BREAK SPACE}am?"
    )
    docs = documents(
        spark,
        [(1, f"Asked: «{unicode_variant}»"), (2, unicode_variant.replace("É", "E"))],
    )
    assert to_sorted_tuples(
        decontaminate(docs, benchmark(spark, [(1, item)])), "doc_id"
    ) == [(2,)]


def test_handles_empty_input(spark):
    assert (
        decontaminate(documents(spark, [(1, "a b c")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, []), benchmark(spark, [(1, "a b c d e")])
        ).count()
        == 0
    )


def test_leak_counts_match_brute_force_on_sample_corpus(spark, medium_dir):
    rows = to_sorted_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    items = to_sorted_tuples(
        queries.read_table(spark, medium_dir, "benchmark"), "item_id", "text"
    )
    expected = [
        (doc_id, len(matches)) for doc_id, matches in brute_force_matches(rows, items)
    ]
    assert any(count for _, count in expected)
    assert to_sorted_tuples(
        queries.benchmark_leaks(spark, medium_dir), "doc_id", "n_items"
    ) == to_sorted_tuples(expected)
