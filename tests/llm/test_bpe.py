"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import struct
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_words, to_sorted_tuples
from tillmart.frames import create_small_df
from tillmart.llm import queries
from tillmart.llm.arrays import RaggedArray
from tillmart.llm.bpe.codec import Codec, frequent_words
from tillmart.llm.bpe.transducer import Transducer, compile_lexicon

TEXT_FRAGMENTS = [
    *"'''strevmld aA1² \t\n\xa0\x85\x1c\x00!.<|>ΣİßǅÉ中😀́가Å",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


def empty_words_df(spark):
    return create_small_df(spark, [], "word binary")


def build_transducer(lexicon):
    return Transducer(np.frombuffer(compile_lexicon(lexicon), "<i8"))


WORDS = st.text("abc", min_size=1, max_size=5).map(str.encode)


@given(
    st.dictionaries(
        WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=4).map(tuple)
    ),
    st.lists(WORDS),
)
@settings(deadline=None)
def test_transducer_matches_dictionary_lookup(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    actual = build_transducer(lexicon).translate(
        RaggedArray.from_bytes(pa.array(words, pa.binary()))
    )
    assert actual.to_arrow().to_pylist() == [
        list(lexicon.get(word, ())) for word in words
    ]


def test_transducer_shares_suffix_states():
    stems = [b"walk", b"jump", b"hunt"]
    suffixes = [b"ing", b"ed", b"s"]
    lexicon = {
        stem + suffix: (i, 10 + j)
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    root = 1
    inside_stems = 9
    after_stem = 1
    inside_suffixes = 3
    after_word = 1
    final = 1
    assert (
        build_transducer(lexicon).states
        == root + inside_stems + after_stem + inside_suffixes + after_word + final
    )


@pytest.mark.parametrize("lexicon_size", [0, 300])
def test_encode_and_decode_match_reference_on_edge_cases(
    spark, tokenizer_file, lexicon_size
):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    texts += [None, "", "<|ENDOFTEXT|>", "a" * 50_001, "!" * 777]
    texts += ["".join(generate_words(rng, 9000)), " ".join(generate_words(rng, 50_000))]
    docs = documents(
        spark, [(i % 9 or None, text) for i, text in enumerate(texts + texts[:5])]
    )
    codec = Codec.for_corpus(docs, tokenizer_file, lexicon_size)
    reference = Tokenizer.from_file(tokenizer_file)
    rows = (
        docs.select("text", codec.encode("text").alias("ids"))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    assert len(rows) == len(texts) + 5
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, text
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_encode_matches_reference_across_unicode_planes(spark, tokenizer_file):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    samples = [f"a{chr(code_point)}!{chr(code_point)}" for code_point in code_points]
    texts = [
        "".join(samples[start : start + 500])
        for start in range(0, len(code_points), 500)
    ]
    docs = documents(spark, list(enumerate(texts))).repartition(16)
    encoded = docs.select(
        "doc_id",
        Codec(empty_words_df(spark), tokenizer_file).encode("text").alias("ids"),
    ).toArrow()
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded.sort_by("doc_id")["ids"].to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_decode_skips_invalid_token_ids(spark, tokenizer_file):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([320, None, -4, 10**6, 320],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        Codec(empty_words_df(spark), tokenizer_file).decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "a</w> a</w>"]


def test_lexicon_contains_most_frequent_words(spark, tokenizer_file):
    docs = documents(
        spark, [(1, "The cat, the dog"), (2, "the dog's"), (3, None)]
    ).coalesce(1)
    assert to_sorted_tuples(frequent_words(docs, tokenizer_file, 2), "word") == [
        (b"dog",),
        (b"the",),
    ]
    assert frequent_words(documents(spark, []), tokenizer_file, 2).isEmpty()


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="word ends"):
        Codec(
            empty_words_df(spark),
            str(Path(tokenizer_file).with_name("byte_bpe_50k.json")),
        )


def test_token_digests_match_reference_on_sample_corpus(
    spark, medium_dir, tokenizer_file
):
    reference = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in to_sorted_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert to_sorted_tuples(
        queries.token_digests(spark, medium_dir).collect()
    ) == to_sorted_tuples(expected)
