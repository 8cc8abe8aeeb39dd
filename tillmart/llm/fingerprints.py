"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the mid-frequency terms of the corpus. A text's first signature hashes its distinct lexicon
terms, so it ignores word order, stop words and typos. Each additional signature does the same with a random
subset of the lexicon, and is unaffected by edits to terms outside that subset. Large subsets detect near
duplicates; small ones distinguish a partially rewritten text from an unrelated one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
    zip_with,
)

from tillmart.llm.arrays import RaggedArray, mix_hash, count_by_key
from tillmart.llm.shards import DocumentBlocks, count_keys
from tillmart.llm.tasks import make_arrow_udf, measure_corpus_size, temp_column_name
from tillmart.llm.words import Words
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

# Fraction of the lexicon sampled into each random subset, decaying from 2/3 to about 1/1000.
SHRINKAGE = 0.9
SUBSET_FRACTIONS = tuple(2 / 3 * SHRINKAGE**step for step in range(63))
EMPTY_SIGNATURE = 0
MIN_TERMS = 5


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
) -> DataFrame:
    """Return the hashed terms whose corpus-wide IDF, ln(documents / document frequency), is in the given range.

    Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times as many terms as an average text.
    """
    corpus_size = measure_corpus_size(docs)
    doc_frequencies = count_keys(
        docs, lambda texts: _distinct_terms(texts).values, corpus_size
    )
    min_count = corpus_size.documents * math.exp(-max_idf)
    max_count = corpus_size.documents * math.exp(-min_idf)
    return materialize(
        doc_frequencies.where(col("count").between(min_count, max_count)),
        release_shuffles=True,
    )


def add_fingerprints(
    df: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    max_broadcast_terms: int = 2**22,
) -> DataFrame:
    """Add fingerprint columns (arrays of signatures). ``columns`` maps each output column to its text column.

    Identical texts have identical fingerprints, and null text is treated as empty. A subset containing none of a
    text's terms yields ``EMPTY_SIGNATURE``. A text with fewer than ``MIN_TERMS`` lexicon terms is fingerprinted
    using all its terms, so that short texts do not all collide.

    A lexicon of up to ``max_broadcast_terms`` terms is broadcast. A larger one is joined, with the same result.
    """
    spark, columns = df.sparkSession, columns or {"fingerprint": "text"}
    if lexicon.count() > max_broadcast_terms:
        for output_column, text_column in columns.items():
            df = _add_fingerprints_by_join(df, lexicon, output_column, text_column)
        return df
    broadcast = spark.sparkContext.broadcast(
        _Fingerprinter(
            lexicon.select("key").toArrow()["key"].to_numpy().view(np.uint64)
        )
    )
    fingerprint_udf = make_arrow_udf(
        spark, lambda texts: broadcast.value.fingerprints(texts), "array<long>"
    )
    return df.withColumns(
        {
            output_column: fingerprint_udf(text_column)
            for output_column, text_column in columns.items()
        }
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of lexicon terms that two texts share, given their fingerprints.

    Signatures match when a subset is small enough to exclude all differing terms but large enough to include a
    shared one. The match count approximates the number of ``SHRINKAGE`` steps from all terms to the differing ones.
    """
    matches = array_remove(
        zip_with(left, right, lambda a, b: (a == b) & (a != EMPTY_SIGNATURE)), False
    )
    return when(get(left, 0) == get(right, 0), 1.0).otherwise(
        1 - F.pow(SHRINKAGE, size(matches))
    )


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, lambda signature: F.hex(signature)), "-")


def _distinct_terms(texts: pa.Array) -> RaggedArray:
    return Words.terms(texts).hashes().distinct()


def _subset_bitmasks(terms: np.ndarray) -> np.ndarray:
    """Return each term's subset membership bitmask. Sampling is deterministic and depends only on the term."""
    bitmasks = np.zeros(len(terms), np.uint64)
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        bitmasks |= (mix_hash(terms, subset) < np.uint64(fraction * 2**64)).astype(
            np.uint64
        ) << subset
    return bitmasks


@dataclass
class _Fingerprinter:
    lexicon: np.ndarray

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.lexicon), np.append(
            _subset_bitmasks(self.lexicon), np.uint64(0)
        )

    def fingerprints(self, texts: pa.Array) -> pa.ListArray:
        index, lexicon_bitmasks = self._index
        terms = _distinct_terms(texts)
        positions = index.get_indexer(terms.values)
        too_few_terms = RaggedArray(positions >= 0, terms.bounds).sums() < MIN_TERMS
        keep_mask = (positions >= 0) | np.repeat(too_few_terms, terms.sizes)
        terms, positions = terms.where(keep_mask), positions[keep_mask]
        bitmasks = lexicon_bitmasks[positions]
        bitmasks[positions < 0] = _subset_bitmasks(terms.values[positions < 0])

        # A set's hash is the sum of its term hashes, so zeroing a term's hash excludes it from the set.
        hashes = mix_hash(terms.values, len(SUBSET_FRACTIONS))
        subset_hashes = [
            RaggedArray(hashes * (bitmasks >> i & 1), terms.bounds).sums()
            for i in range(len(SUBSET_FRACTIONS))
        ]
        signatures = np.stack(
            [mix_hash(RaggedArray(hashes, terms.bounds).sums()), *subset_hashes], axis=1
        )
        return RaggedArray(
            signatures.ravel().view(np.int64),
            np.arange(len(texts) + 1) * signatures.shape[1],
        ).to_arrow()


def _add_fingerprints_by_join(
    df: DataFrame, lexicon: DataFrame, output_column: str, text_column: str
) -> DataFrame:
    """Fingerprint distinct texts using a per-block lexicon lookup, then join the results back on the text digest."""

    def fingerprint_block(block: pa.Table, counts: np.ndarray) -> pa.Table:
        terms, _ = count_by_key(_distinct_terms(block["text"]).values)
        return pa.table(
            {
                "digest": block["doc_id"],
                "found": _Fingerprinter(terms[counts > 0]).fingerprints(block["text"]),
            }
        )

    text = coalesce(text_column, lit(""))
    blocks = DocumentBlocks(
        df.select(sha2(text, 256).alias("doc_id"), text.alias("text")).distinct()
    )
    term_counts = blocks.look_up(lambda texts: _distinct_terms(texts).values, lexicon)
    join_key = temp_column_name(df)
    fingerprints = blocks.each(
        fingerprint_block, "digest string, found array<long>", term_counts
    ).toDF(join_key, output_column)
    return lookup_join(
        df.withColumn(join_key, sha2(text, 256)).drop(output_column),
        fingerprints,
        join_key,
    ).drop(join_key)
