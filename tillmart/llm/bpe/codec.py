"""Corpus encoding and decoding that matches the output of the ``tokenizers`` library.

The corpus's frequent words are encoded once and compiled into a transducer, which every executor memory-maps.
All other words fall back to the merge rules, so the lexicon affects performance but never the token ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets
from tillmart.llm.bpe.splitting import PATTERN, PreTokenizer
from tillmart.llm.bpe.transducer import Transducer, compile_lexicon
from tillmart.llm.bpe.vocabulary import FIRST_SPECIAL_BYTE, Vocabulary
from tillmart.llm.tasks import (
    make_arrow_udf,
    distribute_file,
    fit_on_executor,
    summarize_partitions,
)

_MAX_LEXICON_WORD_BYTES = 64
_MAX_WORDS_PER_TASK = 2**19
_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


class Codec:
    """Column expressions for encoding and decoding with a tokenizer.

    Values may be of any length and are processed independently, so duplicate rows encode identically. Null text is
    treated as empty and yields no tokens. Special tokens in the text map to their own ids; none are inserted.
    """

    def __init__(self, lexicon_words: DataFrame, tokenizer_file: str):
        """``lexicon_words`` must be bounded in size and have a binary ``word`` column; see :func:`frequent_words`."""
        spark = lexicon_words.sparkSession
        config = _read_tokenizer_config(tokenizer_file)
        vocabulary = Vocabulary(config)

        def build_lexicon(words: pa.Table) -> bytes:
            ids = (
                vocabulary.merge(RaggedArray.from_bytes(words["word"]))
                .to_arrow()
                .to_pylist()
            )
            return compile_lexicon(
                dict(zip(words["word"].to_pylist(), map(tuple, ids), strict=True))
            )

        lexicon_bytes = fit_on_executor(lexicon_words, build_lexicon)
        encoder = _Encoder(
            vocabulary,
            _special_tokens(config),
            distribute_file(spark, lexicon_bytes, ".lexicon"),
        )
        self._spark = spark
        self._encoder = spark.sparkContext.broadcast(encoder)

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_size: int = 100_000
    ) -> Codec:
        """Create a codec with a lexicon of up to ``lexicon_size`` frequent words from ``docs``."""
        return cls(frequent_words(docs, tokenizer_file, lexicon_size), tokenizer_file)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        encoder = self._encoder
        return make_arrow_udf(
            self._spark,
            lambda texts: encoder.value.encode(texts).to_arrow(),
            "array<int>",
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, like a tokenizer with no decoder. Unknown ids are skipped."""
        encoder = self._encoder
        return make_arrow_udf(
            self._spark,
            lambda id_lists: encoder.value.vocabulary.decode(id_lists),
            "string",
        )(ids)

    def round_trip(self, text: Column | str, with_ids: bool = True) -> Column:
        """Encode and decode in one pass, to a struct of ``token_ids``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

        The ids are hashed as little-endian 32-bit integers and the decoded text as UTF-8.
        """
        encoder = self._encoder
        fields = [
            name for name in _ROUND_TRIP_FIELDS if with_ids or name != "token_ids"
        ]
        result_type = f"struct<{', '.join(f'{name}: {_ROUND_TRIP_FIELDS[name]}' for name in fields)}>"
        return make_arrow_udf(
            self._spark,
            lambda texts: encoder.value.round_trip(texts, fields),
            result_type,
        )(text)


def frequent_words(docs: DataFrame, tokenizer_file: str, top_k: int) -> DataFrame:
    """Return the approximate ``top_k`` most frequent words, using a bounded summary of all texts in each partition."""
    special_tokens = _special_tokens(_read_tokenizer_config(tokenizer_file))

    def merge_top_counts(partial_counts: list[pa.Table], limit: int) -> pa.Table:
        merged = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("seen", "sum")])
        )
        merged = merged.rename_columns({"seen_sum": "seen"})
        return merged.take(np.argsort(-merged["seen"].to_numpy())[:limit])

    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Table]:
        pre_tokenizer = PreTokenizer(special_tokens)
        partial_counts = []
        for batch in batches:
            counts = pa.table(
                pc.value_counts(pre_tokenizer.split(batch)[0]).flatten(),
                ["word", "seen"],
            )
            partial_counts.append(
                counts.filter(
                    pc.less_equal(
                        pc.binary_length(counts["word"]), _MAX_LEXICON_WORD_BYTES
                    )
                )
            )
            if sum(map(len, partial_counts)) > 2 * top_k + _MAX_WORDS_PER_TASK:
                partial_counts = [merge_top_counts(partial_counts, 2 * top_k)]
        if partial_counts:
            yield merge_top_counts(partial_counts, top_k)

    word_counts = (
        summarize_partitions(docs, count_words, "word binary, seen long")
        .groupBy("word")
        .sum("seen")
    )
    return word_counts.orderBy(desc("sum(seen)"), "word").limit(top_k).select("word")


class _Encoder:
    """Executor-side encoder. Each worker loads the lexicon lazily."""

    def __init__(
        self, vocabulary: Vocabulary, special_tokens: list[str], lexicon_file: str
    ):
        self.vocabulary = vocabulary
        self._special_tokens = special_tokens
        self._lexicon_file = lexicon_file

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._special_tokens)

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.memory_mapped(SparkFiles.get(self._lexicon_file))

    def encode(self, texts: pa.Array) -> RaggedArray:
        words, text_offsets = self._splitter.split(texts)
        dict_encoded = pc.dictionary_encode(words)
        distinct_words = RaggedArray.from_bytes(dict_encoded.dictionary)
        cached = self._lexicon.translate(distinct_words)
        misses = np.flatnonzero(cached.sizes == 0)
        merged = self.vocabulary.merge(distinct_words.take(misses))
        word_to_row = np.arange(len(cached.sizes))
        word_to_row[misses] = len(word_to_row) + np.arange(len(misses))
        combined = RaggedArray(
            np.append(cached.values, merged.values),
            sizes_to_offsets(np.append(cached.sizes, merged.sizes)),
        )
        ids = combined.take(word_to_row[dict_encoded.indices.to_numpy()])
        return RaggedArray(ids.values, ids.bounds[text_offsets])

    def round_trip(self, texts: pa.Array, fields: list[str]) -> pa.StructArray:
        ids = self.encode(texts)
        columns = {
            "token_ids": ids.to_arrow(),
            "n_tokens": ids.sizes,
            "ids_sha256": _sha256_digests(
                RaggedArray(ids.values.astype("<u4"), ids.bounds).to_bytes()
            ),
            "decoded_sha256": _sha256_digests(self.vocabulary.decode(ids.to_arrow())),
        }
        return pa.StructArray.from_arrays([columns[name] for name in fields], fields)


def _sha256_digests(values: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
    )


def _special_tokens(config: dict) -> list[str]:
    return [token["content"] for token in config["added_tokens"]]


def _read_tokenizer_config(tokenizer_file: str) -> dict:
    """Read a ``tokenizer.json``, raising ``ValueError`` if its configuration is unsupported."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", ())
    ]
    split_patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", ())
    ]
    checks = {
        "plain BPE with word ends": model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "composed and in lower case": normalizer_types
        == ["NFC", "Replace", "Lowercase"],
        "split into letters, digits and the rest": split_patterns
        == [{"Regex": PATTERN}, None],
        "without a decoder": config["decoder"] is None,
        "with a few literal special tokens": len(added_tokens)
        <= 256 - FIRST_SPECIAL_BYTE
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if failed_checks := [
        requirement for requirement, passed in checks.items() if not passed
    ]:
        raise ValueError(f"{tokenizer_file} is not {', '.join(failed_checks)}")
    return config
