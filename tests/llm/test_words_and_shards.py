"""Tests for tokenization, word hashing and distributed word counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import SMALL_LAYOUT, documents, generate_words, words_of
from tillmart.llm.shards import DocumentBlocks, PartitionLayout, count_keys
from tillmart.llm.tasks import measure_corpus_size, iter_slices, iter_complete_groups
from tillmart.llm.words import Words, shingles

TEXTS = st.lists(
    st.none() | st.text("aAbÉ\x00\x1c\xa0😀 \t\n\x0b\r", max_size=60), max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_hashes_match_iff_words_match(texts, lower):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    hashes = (Words.lower_case if lower else Words.verbatim)(column).hashes()
    expected = [words_of(text, lower) for text in texts]
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    pairs = set(
        zip(
            (word for words in expected for word in words),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.text("ab ", max_size=40), max_size=6), st.integers(1, 7))
@settings(deadline=None)
def test_shingle_hashes_match_iff_ngrams_match(texts, length):
    hashes = shingles(Words.verbatim(pa.array(texts, pa.string())).hashes(), length)
    ngrams = [
        tuple(words[start : start + length])
        for words in map(words_of, texts)
        for start in range(max(len(words) - length + 1, bool(words)))
    ]
    assert (
        len(set(zip(ngrams, hashes.values.tolist(), strict=True)))
        == len(set(ngrams))
        == len(set(hashes.values.tolist()))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["x" * index + "y" + "x" * (40 - index) for index in range(41)] + [
        "x" * size for size in range(1, 42)
    ]
    assert len(
        set(Words.verbatim(pa.array([" ".join(words)])).hashes().values.tolist())
    ) == len(words)


def test_slices_preserve_row_boundaries_and_order():
    texts = pa.array([None, "a" * 5000, "", "b" * 300] * 5)
    slices = list(iter_slices(texts, limit=2000))
    assert len(slices) > 3 and pa.concat_arrays(slices).equals(texts)


def test_groups_spanning_batches_are_not_split():
    input_table = pa.table({"k": [None, None, 0, 0, 0, 0, 0, 1, 2, 2]})
    groups = [
        table["k"][start:end].to_pylist()
        for table, bounds in iter_complete_groups(
            iter(input_table.to_batches(2)), ["k"]
        )
        for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    assert groups == [[None, None], [0] * 5, [1], [2, 2]]


@pytest.mark.parametrize(
    "layout",
    [PartitionLayout(), SMALL_LAYOUT, PartitionLayout(shard_bytes=1_000, fan_out=3)],
)
def test_counts_are_exact_in_any_partition_layout(spark, layout):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(" ".join(["hot"] * 50 + generate_words(rng, 60)) for _ in range(40)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    counts_df = count_keys(
        docs,
        lambda batch: Words.verbatim(batch).hashes().values,
        measure_corpus_size(docs),
        layout,
    )
    expected = Counter(
        Words.verbatim(pa.array(texts)).hashes().values.view(np.int64).tolist()
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected.items())


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [("7", "string(id)"), ("7", "'again'"), ("null", "null")],
    ids=["one id", "one row", "null rows"],
)
def test_block_size_is_bounded_under_data_skew(spark, doc_id, text):
    is_hot = "id % 3 = 0"
    docs = spark.range(60_000).selectExpr(
        f"if({is_hot}, {doc_id}, id) doc_id", f"if({is_hot}, {text}, string(id)) text"
    )
    blocks = DocumentBlocks(docs, PartitionLayout(block_bytes=70_000))
    empty_counts_df = spark.range(0).selectExpr("id AS key", "id AS count")
    lookup_results = blocks.look_up(
        lambda texts: Words.verbatim(texts).hashes().values, empty_counts_df
    )

    def add_block_size(block, _):
        return block.select(["doc_id", "text"]).append_column(
            "size", pa.array([len(block)] * len(block))
        )

    rows = blocks.each(
        add_block_size, "doc_id long, text string, size long", lookup_results
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, docs.collect()))
    assert max(row.size for row in rows) < 1_200
