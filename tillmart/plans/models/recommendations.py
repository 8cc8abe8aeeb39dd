"""Category recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004).

The model is a co-purchase matrix: for each pair of categories, the share of the first category's buyers who also
bought the second. A candidate's score is the mean of those shares, weighted by the units the person bought.

Training and scoring run as per-partition matrix products, which avoids exploding category pairs per person or
cross joining people with candidates. The matrix is processed in column blocks to bound memory use: one block
for up to 2,048 categories, with additional passes beyond that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    struct,
)

from tillmart.frames import LazyTables
from tillmart.operators.aggregates import union_by_name
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import POSITION, add_surrogate_key, top_k
from tillmart.plans.models.learning import HORIZON_DAYS, orders_with_age
from tillmart.plans.relations import (
    PERSON,
    categorized_lines,
    join_order_lines,
    with_person,
)
from tillmart.sources.scratch import materialize

# Maximum number of cells in any matrix that is collected, broadcast or built in a task: 32 MB of doubles.
MAX_CELLS = 2048**2

Batches = Iterator[pd.DataFrame]
Unpacker = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]


def _make_unpacker(num_categories: int, chunk_rows: int) -> Unpacker:
    """Return a function that converts profile batches to chunks of (person IDs, dense units-per-category matrix).

    Like the other executor-side functions here, it is a closure so that workers do not need this package installed.
    """

    def unpack(batches):
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.iloc[start : start + chunk_rows]
                row_idx = np.repeat(np.arange(len(chunk)), chunk["slots"].map(len))
                units = np.zeros((len(chunk), num_categories))
                units[row_idx, np.concatenate(chunk["slots"].to_numpy())] = (
                    np.concatenate(chunk["units"].to_numpy())
                )
                yield chunk[PERSON].to_numpy(), units

    return unpack


def _compute_copurchase_shares(
    profiles: DataFrame,
    vocabulary: DataFrame,
    unpack: Unpacker,
    num_categories: int,
    block: range,
) -> np.ndarray:
    """Compute the share of each category's buyers who also bought each category in ``block``."""

    def count_copurchases(batches):
        copurchases = np.zeros((num_categories, len(block)))
        for _, units in unpack(batches):
            purchased = np.sign(units)
            copurchases += purchased.T @ purchased[:, block.start : block.stop]
        source_idx, target_idx = copurchases.nonzero()
        yield pd.DataFrame(
            {
                "slot": source_idx,
                "target": target_idx,
                "shared": copurchases[source_idx, target_idx],
            }
        )

    partial_counts = profiles.mapInPandas(
        count_copurchases, "slot bigint, target bigint, shared double"
    )
    counts = (
        partial_counts.groupBy("slot", "target")
        .agg(F.sum("shared").alias("shared"))
        .join(vocabulary, "slot")
    )
    cells = counts.select(
        "slot", "target", (col("shared") / col("buyers")).alias("share")
    ).toArrow()
    shares = np.zeros((num_categories, len(block)))
    shares[cells["slot"].to_numpy(), cells["target"].to_numpy()] = cells[
        "share"
    ].to_numpy()
    return shares


def _top_k_in_block(
    profiles: DataFrame, shares: np.ndarray, unpack: Unpacker, block: range, k: int
) -> DataFrame:
    """Return each person's top ``k`` categories in ``block`` by score, excluding those already purchased."""
    broadcast_model = profiles.sparkSession.sparkContext.broadcast(shares)

    def score_partition(batches):
        for person_ids, units in unpack(batches):
            scores = units @ broadcast_model.value / units.sum(axis=1, keepdims=True)
            scores[units[:, block.start : block.stop] > 0] = -1
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top_scores = np.take_along_axis(scores, top_idx, axis=1).ravel()
            candidates = {
                PERSON: person_ids.repeat(top_idx.shape[1]),
                "slot": top_idx.ravel() + block.start,
                "score": top_scores,
            }
            yield pd.DataFrame(candidates)[top_scores >= 0]

    # Materialize the result so the broadcast can be destroyed, keeping only one block in memory at a time.
    block_top_k = materialize(
        profiles.mapInPandas(
            score_partition, f"{PERSON} string, slot bigint, score double"
        )
    )
    broadcast_model.destroy()
    return block_top_k


def recommend(history: DataFrame, k: int = 5, max_cells: int = MAX_CELLS) -> DataFrame:
    """Return each person's top ``k`` new categories from a materialized table of ``units`` per person and category."""
    buyer_counts = history.groupBy("category").agg(count("*").alias("buyers"))
    vocabulary = materialize(
        add_surrogate_key(buyer_counts, "category", "slot", after=-1)
    )
    num_categories = max(vocabulary.count(), 1)
    purchases = collect_list(struct("slot", "units"))
    grouped = lookup_join(history, vocabulary, "category", source=history).groupBy(
        PERSON
    )
    profiles = materialize(
        grouped.agg(purchases["slot"].alias("slots"), purchases["units"].alias("units"))
    )

    block_size = max(max_cells // num_categories, 1)
    unpack = _make_unpacker(num_categories, chunk_rows=block_size)
    blocks = [
        range(start, min(start + block_size, num_categories))
        for start in range(0, num_categories, block_size)
    ]
    candidates = union_by_name(
        _top_k_in_block(
            profiles,
            _compute_copurchase_shares(
                profiles, vocabulary, unpack, num_categories, block
            ),
            unpack,
            block,
            k,
        )
        for block in blocks
    )
    top_candidates = top_k(candidates, [desc("score"), "slot"], k, within=[PERSON])
    return lookup_join(top_candidates, vocabulary, "slot").select(
        PERSON, POSITION, "category", "score"
    )


def recommend_categories(
    silver: LazyTables, k: int = 5, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Recommend categories from purchases up to the cutoff, flagging holdout hits as ``bought_later``."""
    person_orders = with_person(orders_with_age(silver), silver).select(
        "order_id", PERSON, "age"
    )
    is_history = col("age") >= holdout_days
    purchases = materialize(
        join_order_lines(person_orders, categorized_lines(silver), silver)
        .groupBy(PERSON, "category")
        .agg(
            count_if(is_history).alias("units"),
            bool_or(~is_history).alias("bought_later"),
        )
    )
    recommendations = recommend(purchases.where(col("units") > 0), k)
    holdout_labels = purchases.where(col("units") == 0).drop("units")
    labeled = recommendations.join(holdout_labels, [PERSON, "category"], "left").fillna(
        {"bought_later": False}
    )
    return labeled.select(*recommendations.columns, "bought_later")


def evaluate_recommendations(recommendations: DataFrame) -> dict:
    """Count the recommendations and the hits (those purchased after the cutoff)."""
    metrics = recommendations.agg(
        count("*").alias("recommendations"), count_if("bought_later").alias("hits")
    )
    return metrics.first().asDict()
