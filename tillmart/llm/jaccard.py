"""Exact Jaccard similarity self-join on word shingles, used to group near-duplicate documents.

1. Compute PartEnum signatures per document block and look up their corpus frequencies from the shards. Most
   shingle sets have only unique signatures in their prefix and are pruned here.
2. Deduplicate identical sets and verify the remaining candidates with :mod:`tillmart.llm.verification`.
3. Group documents by the connected components of the resulting links.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tillmart.llm.arrays import RaggedArray, mix_hash, run_offsets, count_by_key
from tillmart.llm.partenum import Signatures
from tillmart.llm.shards import DocumentBlocks, PartitionLayout, ShardRequest
from tillmart.llm.tasks import temp_column_name
from tillmart.llm.verification import TILE_SHINGLES, CandidateGroups
from tillmart.llm.words import Words, shingles
from tillmart.operators.components import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

_SIGNATURE_COUNT_DTYPE = np.dtype([("signature", "<u4"), ("count", "<u4")])
_SETS_SCHEMA = """
    doc_id long, text_hash long, n_shingles long, set_id binary, rank long, shingles binary, signatures array<long>
"""


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    layout: PartitionLayout = PartitionLayout(),
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates by linking documents whose shingle sets have Jaccard similarity >= ``threshold``.

    The join is exact, with no false negatives. Text is split on ASCII whitespace, and only A-Z is lowercased.
    Text shorter than a shingle yields one shingle; null or empty text yields none and never matches.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the
    connected component) and ``text_hash``, which distinguishes rows that share an ID. Such rows are matched
    independently on their own text. Rows with a null ID are linked normally but never supply the component ID.
    Other input columns are ignored.

    ``count_links`` adds ``n_links``, the exact number of other rows each row matches, including exact duplicates.
    Pairs are not materialized and exact duplicates add no cost, but runtime is quadratic in the size of a
    near-duplicate cluster.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    similarity_join = _SimilarityJoin(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    blocks = DocumentBlocks(
        docs.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        ),
        layout,
    )
    log_frequencies = blocks.ask(
        ShardRequest(
            similarity_join.sightings,
            _SIGNATURE_COUNT_DTYPE,
            _log_frequencies,
            np.dtype(np.uint8),
        )
    )
    sets_df = materialize(
        blocks.each(similarity_join.described, _SETS_SCHEMA, log_frequencies),
        release_shuffles=True,
    )

    candidates = CandidateGroups(
        sets_df.where(isnotnull("set_id")), similarity_join.threshold, tile_shingles
    )
    components_df = connected_components(candidates.links()).withColumnRenamed(
        "node", "set_id"
    )
    per_set_df = (
        sets_df.where(isnotnull("set_id"))
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"))
    )
    per_set_df = per_set_df.join(components_df, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    per_set_df = materialize(per_set_df)
    min_ids_df = per_set_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = lookup_join(
        per_set_df, min_ids_df, "component", source=per_set_df
    ).select("set_id", "component_id")
    if count_links:
        labels_df = labels_df.join(
            materialize(candidates.link_counts(), release_shuffles=True), "set_id"
        )

    doc_sets_df = sets_df.select("doc_id", "n_shingles", "text_hash", "set_id")
    singletons_df = doc_sets_df.where(isnull("set_id")).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    candidate_docs_df = doc_sets_df.where(isnotnull("set_id"))
    columns = ["doc_id", "n_shingles", *labels_df.drop("set_id").columns, "text_hash"]
    return singletons_df.select(columns).union(
        lookup_join(
            candidate_docs_df, labels_df, "set_id", source=candidate_docs_df
        ).select(columns)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    Rows with the same ID and text are deduplicated. Rows with a null ID are dropped if their group contains a
    non-null ID.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, threshold)
    key_col = temp_column_name(docs)
    should_keep = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays")
    keep_flags_df = groups_df.groupBy(struct("doc_id", "text_hash").alias(key_col)).agg(
        should_keep, count("*").alias("copies")
    )
    keep_flags_df = materialize(keep_flags_df, release_shuffles=True)

    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    keyed_df = docs.withColumn(key_col, join_key)
    if not keep_flags_df.where(col("copies") > 1).isEmpty():
        keyed_df = _deduplicate_by_key(keyed_df, key_col)
    return keyed_df.join(
        keep_flags_df.where("stays").select(key_col), key_col, "semi"
    ).drop(key_col)


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key.

    Spark also applies the window limit before the shuffle, so a hot key shuffles only one row per partition.
    """
    row_number_col = temp_column_name(df)
    tiebreaker = to_json(struct("*").dropFields("text"))
    numbered_df = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return numbered_df.where(col(row_number_col) == 1).drop(row_number_col)


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle_words: int
    threshold: Fraction

    def _sets(self, block: pa.Table) -> RaggedArray:
        return shingles(
            Words.lower_case(block["text"]).hashes(), self.shingle_words
        ).distinct()

    def sightings(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct signatures and their occurrence count records.

        Records store only the low 32 bits, which is enough within a shard because a collision can only overcount.
        """
        signatures = Signatures(self._sets(block), self.threshold)
        keys, counts = count_by_key(signatures.values[signatures.filled])
        return keys, np.rec.fromarrays(
            [keys.astype(np.uint32), counts], dtype=_SIGNATURE_COUNT_DTYPE
        )

    def described(self, block: pa.Table, shard_responses: np.ndarray) -> pa.Table:
        """Return one row per document, populating ``set_id``, shingles and signatures only for match candidates."""
        shingle_sets = self._sets(block)
        signatures = Signatures(shingle_sets, self.threshold)
        log_frequencies = shard_responses[
            np.unique(signatures.values[signatures.filled], return_inverse=True)[1]
        ]
        candidate_signatures = signatures.needed(log_frequencies)
        candidate_sets = shingle_sets.where(
            np.repeat(candidate_signatures.sizes > 0, shingle_sets.sizes)
        )
        set_hashes = [
            RaggedArray(mix_hash(candidate_sets.values, seed), candidate_sets.bounds)
            .sums()
            .view(np.int64)
            for seed in (0, 1)
        ]
        ranks = _rank_sets(signatures.mean_commonness(log_frequencies), set_hashes[0])
        # Set IDs sort in rank order, so links point to a component's minimum ID and it contracts in one step.
        set_ids = RaggedArray(
            np.stack([ranks, set_hashes[1]], axis=1).astype(">i8").ravel(),
            np.arange(len(block) + 1) * 2,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": shingle_sets.sizes,
                "set_id": pc.if_else(
                    candidate_signatures.sizes > 0, set_ids.to_bytes(), None
                ),
                "rank": ranks,
                "shingles": candidate_sets.to_bytes(),
                "signatures": RaggedArray(
                    candidate_signatures.values.view(np.int64),
                    candidate_signatures.bounds,
                ).to_arrow(),
            }
        )


def _log_frequencies(sightings: np.ndarray) -> np.ndarray:
    """Return the base-2 logarithm of each signature's corpus frequency, rounded up."""
    packed_keys = np.sort(
        sightings["signature"].astype(np.uint64) << 32
        | np.arange(len(sightings), dtype=np.uint64)
    )
    sort_indices = packed_keys.astype(np.uint32)
    counts = RaggedArray(
        sightings["count"][sort_indices], run_offsets(packed_keys >> 32)
    )
    log_frequencies = np.empty(len(sightings), np.uint8)
    log_frequencies[sort_indices] = np.repeat(
        np.frexp(counts.sums() - 1)[1], counts.sizes
    )
    return log_frequencies


def _rank_sets(mean_log_frequencies: np.ndarray, set_hashes: np.ndarray) -> np.ndarray:
    """Assign lower ranks to sets with more frequent signatures, so an original sorts before its near duplicates."""
    return ((64 - mean_log_frequencies) * 64).astype(np.int64) << 50 | set_hashes & (
        2**50 - 1
    )
