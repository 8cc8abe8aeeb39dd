"""RFM quintile scoring and segment assignment.

By default 1 is the best score, although the segment names assume 5 is. This mismatch is kept so that
existing segment reports can be reproduced. Pass ``best_score=5`` to align the scores with the segment names.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, lit, percentile_approx

from tillmart.frames import LazyTables
from tillmart.operators.joins import attach_scalars
from tillmart.operators.ranking import add_ntiles
from tillmart.plans.segmentation.metrics import current_metrics, customer_totals
from tillmart.sources.scratch import materialize

TOP_SCORE = 5
SCORES = ["r_score", "f_score", "m_score"]


@dataclass(frozen=True)
class SegmentRule:
    """A rule that maps inclusive (min, max) ranges of R, F and M scores to a segment."""

    segment: str
    r: tuple[int, int] = (1, TOP_SCORE)
    f: tuple[int, int] = (1, TOP_SCORE)
    m: tuple[int, int] = (1, TOP_SCORE)

    def holds(self, scores: Sequence[int]) -> bool:
        """Return whether the recency, frequency and monetary scores all fall within this rule's ranges."""
        return all(
            low <= score <= high
            for score, (low, high) in zip(scores, (self.r, self.f, self.m))
        )


# Segment names and their score ranges, in priority order. The first matching rule applies.
RULES = (
    SegmentRule("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Loyal", r=(4, 5), f=(3, 5)),
    SegmentRule("Promising", r=(4, 5), f=(1, 2)),
    SegmentRule("At Risk", r=(1, 2), f=(4, 5)),
    SegmentRule("At Risk", r=(1, 2), m=(4, 5)),
    SegmentRule("Lost", r=(1, 1), f=(1, 2)),
    SegmentRule("Needs Attention"),
)
SEGMENTS = tuple(dict.fromkeys(rule.segment for rule in RULES))


def _score_sort_keys() -> dict[str, Column]:
    """Return the sort key for each score. Ascending order ranks the best customer first."""
    return dict(
        zip(
            SCORES,
            [col("recency_days"), -col("frequency_orders"), -col("monetary_value")],
        )
    )


def reverse_scores(scored: DataFrame) -> DataFrame:
    """Reverse the three score scales, so that 1 becomes 5."""
    return scored.withColumns(
        {name: (TOP_SCORE + 1 - col(name)).cast("smallint") for name in SCORES}
    )


def add_scores(
    metrics: DataFrame, entity_key: str = "customer_id", best_score: int = 1
) -> DataFrame:
    """Add exact quintile scores per snapshot date, breaking ties by ``entity_key``.

    ``metrics`` is scanned several times, so it should be materialized first.
    """
    if best_score not in (1, TOP_SCORE):
        raise ValueError(f"best_score must be 1 or {TOP_SCORE}, not {best_score}")
    quintiles = add_ntiles(
        metrics, _score_sort_keys(), entity_key, TOP_SCORE, within=["snapshot_date"]
    )
    scored = quintiles.withColumns(
        {name: col(name).cast("smallint") for name in SCORES}
    )
    return scored if best_score == 1 else reverse_scores(scored)


def add_approximate_scores(metrics: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Add approximate quintile scores with a relative rank error of at most ``1 / accuracy``. Ties get the same score.

    No sort is required: one scan estimates the quintile boundaries of all three metrics and a second applies them.
    """
    sort_keys = {
        name: coalesce(key.cast("double"), lit(float("inf")))
        for name, key in _score_sort_keys().items()
    }
    percentiles = [index / TOP_SCORE for index in range(1, TOP_SCORE)]
    boundaries = metrics.agg(
        *[
            percentile_approx(key, percentiles, accuracy).alias(name)
            for name, key in sort_keys.items()
        ]
    )

    def compute_score(name: str) -> Column:
        above_boundary = [
            (col(name)[index] < sort_keys[name]).cast("int")
            for index in range(len(percentiles))
        ]
        return (1 + sum(above_boundary)).cast("smallint")

    return attach_scalars(metrics, boundaries).withColumns(
        {name: compute_score(name) for name in SCORES}
    )


def add_segments(scored: DataFrame, rules: Sequence[SegmentRule] = RULES) -> DataFrame:
    """Add the three-digit ``rfm_code`` and the ``segment_name``, which is null if no rule matches.

    The rules are evaluated once for all 125 score combinations, so each row needs only an array lookup.
    """
    score_combinations = product(range(1, TOP_SCORE + 1), repeat=len(SCORES))
    segment_lookup = [
        next((rule.segment for rule in rules if rule.holds(scores)), None)
        for scores in score_combinations
    ]
    r, f, m = map(col, SCORES)
    lookup_index = ((r - 1) * TOP_SCORE + f - 1) * TOP_SCORE + m - 1
    segment_name = get(
        from_json(lit(json.dumps(segment_lookup)), "array<string>"), lookup_index
    )
    return scored.withColumns(
        {"rfm_code": r * 100 + f * 10 + m, "segment_name": segment_name}
    )


def segment(
    metrics: DataFrame, entity_key: str = "customer_id", best_score: int = 1
) -> DataFrame:
    """Score and label every row of ``metrics``."""
    return add_segments(add_scores(materialize(metrics), entity_key, best_score))


def customer_segments(star: LazyTables, best_score: int = 1) -> DataFrame:
    """Compute the snapshot rows without adding surrogate keys or writing the snapshot table."""
    return segment(current_metrics(customer_totals(star), star), best_score=best_score)
