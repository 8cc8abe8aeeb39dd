"""Check that approximate queries match exact results within their stated error bounds."""

from collections import Counter

import pytest

from tests.comparison import sort_rows, rows_of, run_sql
from tillmart.crosscheck import expected_sql
from tillmart.plans.customers.queries import approx_customers_by_slice
from tillmart.plans.quality.queries import approx_column_profile
from tillmart.plans.segmentation.queries import rfm_scores_approx


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_results(query_name: str, data_dir: str) -> list[tuple]:
    return sort_rows(run_sql(expected_sql(query_name), data_dir)[1])


@pytest.mark.parametrize(
    ("query", "exact_name"),
    [
        (approx_column_profile, "exact_column_profile"),
        (approx_customers_by_slice, "exact_customers_by_slice"),
    ],
)
def test_distinct_counts_are_within_three_percent(spark, data_dir, query, exact_name):
    approx_rows = rows_of(query(spark, data_dir))
    exact_rows = get_exact_results(exact_name, data_dir)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert [row[-1] for row in approx_rows] == pytest.approx(
        [row[-1] for row in exact_rows], rel=0.03
    )


def test_approximate_rfm_scores_match_quintiles_within_tolerance(spark, data_dir):
    rows = rows_of(rfm_scores_approx(spark, data_dir))
    assert [row[:4] for row in rows] == [
        row[:4] for row in get_exact_results("rfm_scores", data_dir)
    ]
    segment_by_code = dict(get_exact_results("segment_of_code", data_dir))
    assert all(
        row[7] == int("".join(map(str, row[4:7]))) and row[8] == segment_by_code[row[7]]
        for row in rows
    )

    tolerance = len(rows) / 1000 + 1
    for metric_idx, sign in enumerate([1, -1, -1], start=1):
        value_score_counts = Counter(
            (
                float("inf") if row[metric_idx] is None else sign * row[metric_idx],
                row[metric_idx + 3],
            )
            for row in rows
        )
        assert len({value for value, _ in value_score_counts}) == len(
            value_score_counts
        ), "equal values must score alike"
        rank = 0
        for (_, score), count in sorted(value_score_counts.items()):
            assert (
                (score - 1) * len(rows) / 5 - tolerance
                <= rank
                <= score * len(rows) / 5 + tolerance
            )
            rank += count
