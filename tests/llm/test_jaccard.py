"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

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
from tillmart.llm import queries, verification
from tillmart.llm.arrays import RaggedArray, sizes_to_offsets, mix_hash
from tillmart.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tillmart.llm.partenum import Signatures
from tillmart.llm.verification import spanning_links

COLUMNS = ("doc_id", "n_shingles", "component_id")


def is_similar(a, b, threshold=Fraction(4, 5)):
    return bool(a and b) and len(a & b) >= threshold * len(a | b)


def find_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def find_similar_pairs(sets, threshold=Fraction(4, 5)):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], threshold)
    ]


def shingle_sets(rows):
    texts = [words_of(text, lower=True) for _, text in rows]
    return [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in texts
    ]


def brute_force_groups(rows):
    sets = shingle_sets(rows)
    ids = [
        [rows[n][0] for n in group if rows[n][0] is not None]
        for group in find_components(len(rows), find_similar_pairs(sets))
    ]
    return to_sorted_tuples(
        [
            (row[0], len(sets[n]), min(ids[n], default=None))
            for n, row in enumerate(rows)
        ]
    )


def to_ragged_array(sets):
    values = mix_hash(
        np.array([element for elements in sets for element in elements], np.uint64)
    )
    return RaggedArray(
        values, sizes_to_offsets([len(elements) for elements in sets])
    ).distinct()


def required_signatures(sets, threshold):
    signatures = Signatures(to_ragged_array(sets), threshold)
    _, inverse, counts = np.unique(
        signatures.values[signatures.filled], return_inverse=True, return_counts=True
    )
    return [
        set(row)
        for row in signatures.needed(np.frexp(counts - 1)[1][inverse])
        .to_arrow()
        .to_pylist()
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
)
def test_pairs_at_threshold_share_a_required_signature(threshold):
    rng, sets = random.Random(4), []
    for union_size in [*range(1, 400)] * 8:
        elements = rng.sample(range(10**9 if rng.random() < 0.5 else 500), union_size)
        diff_size = int(union_size * (1 - threshold))
        split = rng.choice([0, diff_size // 2, rng.randint(0, diff_size)])
        sets += [set(elements[split:]), set(elements[:split] + elements[diff_size:])]
    signatures = required_signatures(sets, threshold)
    assert all(
        is_similar(a, b, threshold) for a, b in zip(sets[::2], sets[1::2], strict=True)
    )
    assert all(a & b for a, b in zip(signatures[::2], signatures[1::2], strict=True))


def test_sets_sharing_only_boilerplate_require_no_signatures():
    sets = [{*range(100), *range(1000 * n, 1000 * n + 400)} for n in range(1, 100)]
    assert not any(required_signatures(sets, Fraction(4, 5)))


def test_spanning_links_preserve_connected_components():
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(100), rng.randint(76, 86))) | {1000 + i}
        for i in range(120)
    ]
    edges = spanning_links(
        to_ragged_array(sets), np.ones(len(sets), bool), Fraction(4, 5)
    ).tolist()
    assert 0 < len(edges) < len(sets) - 1
    assert find_components(len(sets), edges) == find_components(
        len(sets), find_similar_pairs(sets)
    )


def edge_case_rows():
    rng = random.Random(6)
    base_words = generate_words(rng, 120)
    boilerplate = generate_words(rng, 80)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(chain[-1][8:] + generate_words(rng, 8))
    texts = [
        *chain,
        *[base_words] * 20,
        *(mutate_words(rng, base_words, rng.randint(1, 8)) for _ in range(70)),
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(2, 40)) for _ in range(40)]
    texts += [
        ["a", "b"],
        ["A", "B"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
        ["x"] * 5,
        ["x"] * 50,
        ["x"] * 4,
    ]
    rows = list(
        zip(rng.sample(range(-200, 200), len(texts)), map(" ".join, texts), strict=True)
    )
    return rows + [
        (300, None),
        (301, None),
        (302, ""),
        (303, " "),
        rows[0],
        (None, rows[1][1]),
        (None, "all alone"),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"layout": SMALL_LAYOUT, "tile_shingles": 900}],
    ids=["roomy", "tiled"],
)
def test_groups_match_brute_force(spark, options):
    rows = edge_case_rows()
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), **options), *COLUMNS
    ) == brute_force_groups(rows)


@pytest.mark.parametrize(
    "options", [{}, {"tile_shingles": 900}], ids=["roomy", "tiled"]
)
def test_link_counts_match_brute_force(spark, options):
    rows = edge_case_rows()
    degrees = Counter(
        node for pair in find_similar_pairs(shingle_sets(rows)) for node in pair
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), count_links=True, **options
    )
    assert to_sorted_tuples(groups_df, "doc_id", "n_links") == to_sorted_tuples(
        [(row[0], degrees[n]) for n, row in enumerate(rows)]
    )
    assert to_sorted_tuples(groups_df, *COLUMNS) == brute_force_groups(rows)


def test_large_near_duplicate_and_boilerplate_clusters_avoid_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(18)
    original_tiled = verification._tiled
    task_row_counts = []
    base_words = generate_words(rng, 150)
    boilerplate = generate_words(rng, 100)
    texts = [base_words, *(mutate_words(rng, base_words, 1) for _ in range(1500))]
    texts += [
        boilerplate + [f"own{n}-{pos}" for pos in range(rng.randint(14, 60))]
        for n in range(1500)
    ]

    def tiled_spy(*args):
        tasks_df = original_tiled(*args)
        task_row_counts.append(tasks_df.count())
        return tasks_df

    monkeypatch.setattr(verification, "_tiled", tiled_spy)
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(map(" ".join, texts)))), tile_shingles=5000
    )
    assert dict(to_sorted_tuples(groups_df, "doc_id", "component_id")) == {
        n: n * (n > 1500) for n in range(len(texts))
    }
    assert task_row_counts[0] < len(texts)


def test_groups_match_brute_force_on_sample_corpus(spark, small_dir):
    rows = to_sorted_tuples(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.near_duplicates(spark, small_dir).collect()
    ) == brute_force_groups(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    base_words = generate_words(rng, 100_000)
    texts = [
        base_words,
        mutate_words(rng, base_words, 500),
        base_words[:70_000] + generate_words(rng, 30_000),
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (5, "twice"),
        (5, "twice"),
        (None, "Twice"),
        (6, None),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "extra") for doc_id in (0, 2, 5, 6, 7)
    ]


def test_link_counts_include_duplicates_exceeding_block_size(spark):
    rng = random.Random(22)
    words = generate_words(rng, 100)
    rows = (
        [(5, " ".join(words))] * 40
        + [(9, " ".join(generate_words(rng, 50)))] * 30
        + [(2, " ".join(words[1:])), (3, "alone")]
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), layout=SMALL_LAYOUT, count_links=True
    )
    actual = Counter(to_sorted_tuples(groups_df, "doc_id", "component_id", "n_links"))
    assert actual == {(5, 2, 40): 40, (9, 9, 29): 30, (2, 2, 40): 1, (3, 3, 0): 1}


def test_drops_duplicate_rows_before_shuffling_text(spark, like_a_cluster):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "again")] * 50 + [(2, "Again"), (3, "once")])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert near_duplicate_groups(documents(spark, []), count_links=True).isEmpty()
