"""Jaccard similarity verification for sets that share a signature, without materializing all candidate pairs.

The best-ranked set with a given signature is its *leader*, and every set joins the group of each of its leaders.
Two sets that share a signature therefore share a group, while each set belongs to only a few groups. A group that
fits in one task is verified there and emits only the links needed to connect its similar sets.

Larger (*crowded*) groups consist of near-duplicates or texts dominated by the same boilerplate. Two linear passes
prune most comparisons. First, every member is verified against the leader, and members left outside the largest
component are marked *loose*. Second, a member is marked *distinctive* if it has too many unique shingles to be
similar to another distinctive member. The group is then partitioned into tiles, and only tile pairs that could
still add a link are compared.

Link counting uses the same tiling, with every member marked loose. Each pair is counted only in the first group
that contains both sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets
from tillmart.llm.tasks import make_arrow_udf, iter_complete_groups
from tillmart.operators.components import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

TILE_SHINGLES = 2**19
_SETS_PER_TILE = 1024
_LINKS_SCHEMA = "a binary, b binary"
_TASK_KEYS = ("leader", "first_tile", "second_tile")
_PLACEMENT_COLUMNS = (*_TASK_KEYS, "tile", "set_id", "loose")

# Tile types as (loose, distinctive), and the types that each must be compared with.
_MEMBER_TYPES = list(product((False, True), repeat=2))
_COMPARABLE_TYPES = [
    [n for n, b in enumerate(_MEMBER_TYPES) if (a[0] or b[0]) and not (a[1] and b[1])]
    for a in _MEMBER_TYPES
]


class CandidateGroups:
    """Sets that share a signature, grouped by leader.

    ``sets`` is a materialized table of ``set_id``, ``rank``, ``n_shingles``, ``shingles`` and ``signatures``. Rows
    with the same ``set_id`` are duplicates.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, tile_shingles: int = TILE_SHINGLES
    ):
        self._rows = sets
        self._threshold = threshold
        self._tile_shingles = tile_shingles
        weight = greatest("n_shingles", lit(tile_shingles // _SETS_PER_TILE)).alias(
            "weight"
        )
        weighted = sets.select(
            "set_id", "rank", "n_shingles", weight, "shingles", "signatures"
        )
        self._sets = materialize(
            weighted.dropDuplicates(["set_id"]), release_shuffles=True
        )
        members = materialize(_group_members(self._sets), release_shuffles=True)
        group_weights = members.groupBy("leader").agg(F.sum("weight").alias("total"))
        self._large = materialize(group_weights.where(col("total") > tile_shingles))
        self._crowded = None
        if not self._large.isEmpty():
            members = materialize(
                lookup_join(members, self._large, "leader", source=members)
            )
            self._crowded = materialize(
                _filter_candidates(
                    members.where(isnotnull("total")), self._sets, threshold
                )
            )
            members = members.where(isnull("total"))
        single_tile_columns = dict.fromkeys(
            ("first_tile", "second_tile", "tile"), lit(0)
        )
        self._untiled = members.withColumns(
            {**single_tile_columns, "loose": lit(True)}
        ).select(*_PLACEMENT_COLUMNS)

    def links(self) -> DataFrame:
        """Return links (``a``, ``b``) that connect all similar sets."""
        if self._crowded is None:
            return _links_within_tasks(self._untiled, self._sets, self._threshold)
        stars = _links_to_leaders(
            self._crowded, self._large, self._sets, self._threshold, self._tile_shingles
        )
        stars = materialize(stars, release_shuffles=True)
        tasks = _tiled(self._crowded, stars, self._tile_shingles).union(self._untiled)
        return stars.union(_links_within_tasks(tasks, self._sets, self._threshold))

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``set_id``: the links from any one row to its duplicates and to rows of similar sets."""
        tasks = self._untiled
        memberships = tasks.select("set_id", "leader")
        if self._crowded is not None:
            tasks = tasks.union(
                _assign_tile_pairs(
                    self._crowded.withColumn("loose", lit(True)), self._tile_shingles
                )
            )
            memberships = memberships.union(self._crowded.select("set_id", "leader"))
        # The collected list is bounded: a set has at most one leader per signature.
        leaders = memberships.groupBy("set_id").agg(
            collect_list("leader").alias("leaders")
        )
        row_counts = self._rows.groupBy("set_id").agg(count("*").alias("copies"))
        enriched_sets = (
            self._sets.select("set_id", "shingles")
            .join(leaders, "set_id")
            .join(row_counts, "set_id")
        )
        counts = _count_links_within_tasks(tasks, enriched_sets, self._threshold).union(
            row_counts.selectExpr("set_id", "copies - 1")
        )
        return counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))


def _group_members(sets: DataFrame) -> DataFrame:
    """Return memberships as ``leader``, ``set_id`` and ``weight``. Sets with tied ranks just join extra groups."""
    signatures = sets.select(explode("signatures").alias("signature"), "rank")
    signature_stats = signatures.groupBy("signature").agg(
        F.min("rank").alias("leader"), count("*").alias("holders")
    )
    leaders = signature_stats.where(col("holders") > 1).drop("holders")
    memberships = (
        lookup_join(signatures, leaders, "signature", "inner", source=signatures)
        .select("rank", "leader")
        .distinct()
    )
    return memberships.join(sets.select("rank", "set_id", "weight"), "rank").drop(
        "rank"
    )


def _filter_candidates(
    crowded: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members with enough shared shingles to possibly reach the threshold, and add the ``distinctive`` flag."""
    numerator, denominator = threshold.as_integer_ratio()
    decode_shingles = make_arrow_udf(
        sets.sparkSession,
        lambda packed: RaggedArray.from_bytes(packed, np.int64).to_arrow(),
        "array<long>",
    )
    join_keys = ["rank", "lot"]
    member_sets = sets.join(crowded, "set_id", "semi").withColumn(
        "lot", xxhash64("set_id")
    )
    exploded_shingles = member_sets.select(
        *join_keys, explode(decode_shingles("shingles")).alias("shingle")
    )
    shingle_counts = exploded_shingles.groupBy("shingle").agg(
        count("*").alias("n"), *[F.min(key).alias(key) for key in join_keys]
    )
    unique_counts = (
        shingle_counts.where(col("n") == 1)
        .groupBy(*join_keys)
        .agg(count("*").alias("own"))
    )

    n_unique = coalesce("own", lit(0))
    size = col("n_shingles")
    candidates = member_sets.join(unique_counts, join_keys, "left").where(
        (size - n_unique) * denominator >= size * numerator
    )
    distinctive = (
        n_unique * (denominator + numerator) > size * (denominator - numerator)
    ).alias("distinctive")
    return crowded.join(candidates.select("set_id", distinctive), "set_id")


def _links_to_leaders(
    crowded: DataFrame,
    large_groups: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_sets, leader_sets = (
                RaggedArray.from_bytes(batch[name], np.uint64)
                for name in ("shingles", "leader_shingles")
            )
            pairs = zip(
                np.split(member_sets.values, member_sets.bounds[1:-1]),
                np.split(leader_sets.values, leader_sets.bounds[1:-1]),
                strict=True,
            )
            overlaps = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs],
                np.int64,
            )
            yield batch.select(["a", "b"]).filter(
                _is_similar(overlaps, member_sets.sizes, leader_sets.sizes, threshold)
            )

    # Salt the join: replicate the leader's shingles once per tile-sized bucket of its group.
    n_salts = ceil(col("total") / tile_shingles)
    leaders = (
        sets.select("rank", "set_id", "shingles")
        .toDF("leader", "b", "leader_shingles")
        .join(large_groups, "leader")
    )
    leaders = leaders.withColumn("piece", explode(sequence(lit(0), n_salts - 1))).drop(
        "total"
    )
    members = crowded.select(
        "leader", pmod(xxhash64("set_id"), n_salts).alias("piece"), "set_id"
    )
    members = members.join(
        sets.select("set_id", "shingles"), "set_id"
    ).withColumnRenamed("set_id", "a")
    pairs = members.join(leaders, ["leader", "piece"])
    return pairs.mapInArrow(verify_pairs, _LINKS_SCHEMA)


def _tiled(crowded: DataFrame, stars: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tile pairs for large groups, marking members outside the group's largest ``stars`` component as loose."""
    labels = connected_components(stars).withColumnRenamed("node", "set_id")
    labelled = crowded.join(labels, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    labelled = materialize(labelled)
    component_weights = labelled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main")
    )
    loose = col("component") != col("main")
    flagged_members = lookup_join(
        labelled, largest_components, "leader", source=labelled
    ).withColumn("loose", loose)
    return _assign_tile_pairs(materialize(flagged_members), tile_shingles)


def _assign_tile_pairs(crowded: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member of a large group once for every tile pair it must appear in."""
    typed_members = crowded.withColumn(
        "kind", col("loose").cast("int") * 2 + col("distinctive").cast("int")
    )
    weights = [
        F.sum(when(col("kind") == member_type, col("weight")).otherwise(0))
        for member_type in range(len(_MEMBER_TYPES))
    ]
    tile_counts = array(
        *[ceil(weight / tile_shingles).cast("int") for weight in weights]
    )
    with_tile_counts = lookup_join(
        typed_members,
        typed_members.groupBy("leader").agg(tile_counts.alias("tiles")),
        "leader",
        source=typed_members,
    )

    def make_tile_id(member_type: Column, index: Column) -> Column:
        return index * len(_MEMBER_TYPES) + member_type

    def list_tile_ids(member_type: Column) -> Column:
        return transform(
            array_repeat(member_type, col("tiles")[member_type]), make_tile_id
        )

    tile_id = make_tile_id(
        col("kind"), pmod(xxhash64("set_id"), col("tiles")[col("kind")])
    )
    paired = with_tile_counts.withColumn(
        "rival",
        explode(flatten(transform(lit(_COMPARABLE_TYPES)[col("kind")], list_tile_ids))),
    )
    tile_columns = {
        "first_tile": least(tile_id, "rival"),
        "second_tile": greatest(tile_id, "rival"),
        "tile": tile_id,
    }
    return paired.withColumns(tile_columns).select(*_PLACEMENT_COLUMNS)


def _links_within_tasks(
    tasks: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in iter_complete_groups(batches, _TASK_KEYS):
            sets, loose = (
                RaggedArray.from_bytes(rows["shingles"], np.uint64),
                rows["loose"].to_numpy(),
            )
            task_links = [
                start
                + spanning_links(
                    sets.take(np.arange(start, end)), loose[start:end], threshold
                )
                for start, end in pairwise(offsets.tolist())
            ]
            set_ids = rows["set_id"].combine_chunks()
            yield pa.record_batch(
                [set_ids.take(endpoints) for endpoints in np.concatenate(task_links).T],
                ["a", "b"],
            )

    rows = tasks.drop("tile").join(sets_df.select("set_id", "shingles"), "set_id")
    return (
        rows.repartition(*_TASK_KEYS)
        .sortWithinPartitions(*_TASK_KEYS, "set_id")
        .mapInArrow(find_links, _LINKS_SCHEMA)
    )


def _count_links_within_tasks(
    tasks: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in iter_complete_groups(batches, _TASK_KEYS):
            counts = [
                _count_neighbours(rows[start:end], threshold)
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "set_id": rows["set_id"].combine_chunks(),
                    "n_links": np.concatenate(counts),
                }
            )

    rows = tasks.drop("loose").join(sets_df, "set_id").repartition(*_TASK_KEYS)
    return rows.sortWithinPartitions(*_TASK_KEYS, "tile").mapInArrow(
        count_links, "set_id binary, n_links long"
    )


def _count_neighbours(task: pa.Table, threshold: Fraction) -> np.ndarray:
    """Count each set's similar rows in the paired tile, in input order, skipping pairs counted by an earlier group."""
    leader, first_tile, second_tile = (task[name][0].as_py() for name in _TASK_KEYS)
    sets = RaggedArray.from_bytes(task["shingles"], np.uint64)
    leader_lists = task["leaders"].combine_chunks()
    leaders = RaggedArray(
        leader_lists.flatten().to_numpy(),
        sizes_to_offsets(leader_lists.value_lengths().to_numpy()),
    )
    (bitsets, _), (earlier_groups, _) = _build_bitsets(sets), _build_bitsets(
        leaders.where(leaders.values < leader)
    )

    sizes = sets.sizes
    tiles = task["tile"].to_numpy()
    row_counts = task["copies"].to_numpy()
    neighbour_counts = np.zeros(len(task), np.int64)
    second_tile_start = np.searchsorted(tiles, second_tile)
    for i in np.flatnonzero(tiles == first_tile):
        candidates = slice(max(i + 1, second_tile_start), None)
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        is_new_link = _is_similar(overlaps, sizes[candidates], sizes[i], threshold) & ~(
            earlier_groups[candidates] & earlier_groups[i]
        ).any(axis=1)
        neighbour_counts[i] += row_counts[candidates][is_new_link].sum()
        neighbour_counts[candidates] += is_new_link * row_counts[i]
    return neighbour_counts


def spanning_links(
    sets: RaggedArray, loose: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return index pairs linking each set to the root of its component in the similarity graph.

    Sets that are not ``loose`` are treated as already connected. The traversal never revisits a set. Intersections
    are counted with bitsets over the elements shared by at least two sets, and a set with too few shared elements
    is skipped entirely.
    """
    bitsets, shared_counts = _build_bitsets(sets)
    sizes, links = sets.sizes, []
    is_candidate = _is_similar(shared_counts, sizes, shared_counts, threshold)
    frontier = np.flatnonzero(is_candidate & ~loose).tolist()
    unvisited = np.flatnonzero(is_candidate & loose)
    root = frontier[0] if frontier else None
    while len(unvisited):
        if not frontier:
            root, frontier, unvisited = unvisited[0], [unvisited[0]], unvisited[1:]
        current = frontier.pop()
        overlaps = np.bitwise_count(bitsets[unvisited] & bitsets[current]).sum(
            axis=1, dtype=np.int64
        )
        similar = _is_similar(overlaps, sizes[unvisited], sizes[current], threshold)
        neighbours, unvisited = unvisited[similar].tolist(), unvisited[~similar]
        frontier += neighbours
        links += [(root, neighbour) for neighbour in neighbours]
    return np.array(links, np.int64).reshape(-1, 2)


def _build_bitsets(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitset over the elements shared by at least two sets, and its count of those elements."""
    element_ids, _ = pd.factorize(sets.values)
    is_shared = np.bincount(element_ids) > 1
    bit_indices = RaggedArray(np.cumsum(is_shared)[element_ids] - 1, sets.bounds).where(
        is_shared[element_ids]
    )
    bitsets = np.zeros(
        (len(sets.sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    flat_indices = bit_indices.owners() * bitsets.shape[1] + (bit_indices.values >> 6)
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices.values & 63).astype(np.uint64),
    )
    return bitsets, bit_indices.sizes


def _is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )
