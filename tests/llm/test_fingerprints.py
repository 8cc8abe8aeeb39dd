"""Tests for I-Match fingerprints, checked against exact term sets."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, lit

from tests.llm.corpora import documents, generate_words, to_sorted_tuples
from tillmart.frames import create_small_df
from tillmart.llm.fingerprints import (
    MIN_TERMS,
    add_fingerprints,
    build_lexicon,
    estimate_similarity,
)

MIN_IDF, MAX_IDF = 0.8, 4.0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    texts = [["the", *generate_words(rng, rng.randint(0, 300))] for _ in range(150)]
    texts += [
        rng.sample(words, len(words)) + [f"typo{i}", "THE,"]
        for i, words in enumerate(texts[:20])
    ]
    texts += [generate_words(rng, 100_000), ["unheard"], ["unseen"]]
    rows = [*enumerate(map(" ".join, texts)), (None, None), (-1, ""), (-2, "?")]
    return rows + rows[:3]


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return build_lexicon(documents(spark, rows), MIN_IDF, MAX_IDF)


def extract_terms(text):
    return frozenset((text or "").lower().replace(",", " ").replace("?", " ").split())


def terms_in_idf_range(rows):
    doc_frequencies = Counter(term for _, text in rows for term in extract_terms(text))
    return {
        term
        for term, count in doc_frequencies.items()
        if MIN_IDF <= math.log(len(rows) / count) <= MAX_IDF
    }


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, rows, lexicon):
    lexicon_terms = terms_in_idf_range(rows)
    assert lexicon.count() == len(lexicon_terms)
    fingerprint_rows = (
        add_fingerprints(documents(spark, rows), lexicon)
        .select("text", "fingerprint")
        .collect()
    )
    pairs = {
        (
            terms & lexicon_terms if len(terms & lexicon_terms) >= MIN_TERMS else terms,
            tuple(fingerprint),
        )
        for terms, fingerprint in (
            (extract_terms(text), fingerprint) for text, fingerprint in fingerprint_rows
        )
    }
    assert len(fingerprint_rows) == len(rows)
    assert (
        len(pairs)
        == len({terms for terms, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
        < len(rows) - 15
    )


def test_join_fallback_matches_broadcast_lexicon(spark, rows, lexicon):
    docs = documents(spark, rows).withColumn("fingerprint", lit("replaced"))
    broadcast_df, joined_df = (
        add_fingerprints(docs, lexicon, max_broadcast_terms=limit)
        for limit in (10**6, 0)
    )
    assert to_sorted_tuples(
        joined_df, "doc_id", "key", "fingerprint"
    ) == to_sorted_tuples(broadcast_df, "doc_id", "key", "fingerprint")


def test_estimated_similarity_approximates_jaccard(spark, rows, lexicon):
    rng = random.Random(15)
    lexicon_terms = sorted(terms_in_idf_range(rows))
    pairs = []
    for num_shared in [0, 40, 100, 120] * 60:
        terms = rng.sample(lexicon_terms, 120)
        num_exclusive = (120 - num_shared) // 2
        pairs.append(
            (
                num_shared / 120,
                " ".join(terms[num_exclusive:]),
                " ".join(terms[: 120 - num_exclusive]),
            )
        )
    pairs_df = create_small_df(spark, pairs, "share double, a string, b string")
    fingerprints_df = add_fingerprints(pairs_df, lexicon, {"x": "a", "y": "b"})
    for jaccard, estimate in (
        fingerprints_df.groupBy("share")
        .agg(avg(estimate_similarity("x", "y")))
        .collect()
    ):
        assert estimate == pytest.approx(jaccard, abs=0.07 if 0 < jaccard < 1 else 0)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert add_fingerprints(docs, build_lexicon(docs)).isEmpty()
    assert (
        add_fingerprints(documents(spark, [(1, "word")]), build_lexicon(docs))
        .first()
        .fingerprint
    )
