from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.comparison import rows_of
from tests.samples import write_landing_tables
from tillmart.frames import create_small_df
from tillmart.operators.constraints import ConstraintViolation
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.reports.measures import measures
from tillmart.plans.segmentation.history import backfill_history, quarter_ends
from tillmart.plans.segmentation.scoring import SegmentRule, add_scores, add_segments
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.segmentation.summaries import get_segment_distribution


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a star schema with five customers who have valid orders.

    Customer ``e`` has no payments. A sixth, ``f``, has only a canceled order. Two orders have no known customer.
    """
    orders = [
        (f"{name}1", name, "delivered", f"2018-01-{day:02d}")
        for name, day in zip("abcde", (20, 15, 10, 5, 1))
    ]
    orders += [
        ("a2", "a", None, "2018-01-02"),
        ("f1", "f", "CANCELED", "2018-01-31"),
        ("b2", "b", "delivered", "soon"),
    ]
    orders += [
        ("x1", "stranger", "delivered", "2018-01-03"),
        ("x2", None, "delivered", "2018-01-03"),
    ]
    amounts = {
        "a1": ["10", "5"],
        "a2": ["0.01"],
        "b1": ["9"],
        "b2": ["99"],
        "c1": ["8"],
        "d1": ["8"],
        "f1": ["7"],
    }
    payments = [
        (order_id, "1", "wallet", "1", value)
        for order_id, values in amounts.items()
        for value in values
    ]
    order_items = [
        ("a1", "1", "p", "s", None, "6", "1"),
        ("a1", "2", "p", "s", None, "7", "1"),
    ]
    data_dir = tmp_path_factory.mktemp("buyers")
    customers = [(name,) for name in "abcdef"]
    return get_unresolved_star(
        spark,
        write_landing_tables(
            data_dir,
            customers=customers,
            orders=orders,
            order_payments=payments,
            order_items=order_items,
        ),
    )


def test_snapshot_matches_manually_computed_values(star, layer):
    snapshot_df = refresh_snapshot(star, layer)
    assert rows_of(snapshot_df.select("snapshot_date").distinct()) == [
        (date(2018, 1, 31),)
    ]
    assert rows_of(
        snapshot_df.drop(
            "snapshot_date", "customer_key", "r_score", "f_score", "m_score"
        )
    ) == [
        ("a", 11, 2, Decimal("15.01"), Decimal("7.51"), 111, "Lost"),
        ("b", 16, 1, Decimal("9.00"), Decimal("9.00"), 222, "Needs Attention"),
        ("c", 21, 1, Decimal("8.00"), Decimal("8.00"), 333, "Needs Attention"),
        ("d", 26, 1, Decimal("8.00"), Decimal("8.00"), 444, "Champions"),
        ("e", 30, 1, None, None, 555, "Champions"),
    ]
    assert layer.notes()["orders_without_known_customer"] == 2


def test_top_customer_is_champion_when_best_score_is_five(star, layer):
    rfm_rows = rows_of(
        refresh_snapshot(star, layer, best_score=5).select(
            "customer_id", "rfm_code", "segment_name"
        )
    )
    assert (rfm_rows[0], rfm_rows[-1]) == (("a", 555, "Champions"), ("e", 111, "Lost"))


def test_snapshot_with_duplicate_key_is_not_published(star, layer):
    duplicate_keys_df = star["dim_customer"].withColumn(
        "customer_key", lit(1).cast("bigint")
    )
    with pytest.raises(ConstraintViolation, match="repeated key"):
        refresh_snapshot(star.replacing(dim_customer=duplicate_keys_df), layer)
    assert layer.versions() == {}


def test_add_scores_rejects_invalid_best_score(spark):
    with pytest.raises(ValueError, match="best_score"):
        add_scores(spark.range(0), best_score=3)


@pytest.fixture
def score_cube(spark):
    return create_small_df(
        spark,
        product(range(1, 6), repeat=3),
        "r_score smallint, f_score smallint, m_score smallint",
    )


def test_score_combinations_per_segment(score_cube):
    segment_counts = Counter(
        row.segment_name for row in add_segments(score_cube).collect()
    )
    assert segment_counts == {
        "Champions": 8,
        "Loyal": 22,
        "Promising": 20,
        "At Risk": 32,
        "Lost": 6,
        "Needs Attention": 37,
    }


def test_custom_segment_rules(score_cube):
    rules = [SegmentRule("Big", m=(5, 5)), SegmentRule("New", r=(5, 5), f=(1, 1))]
    segment_counts = Counter(
        row.segment_name for row in add_segments(score_cube, rules).collect()
    )
    assert segment_counts == {"Big": 25, "New": 4, None: 96}


def test_quarter_ends():
    assert quarter_ends(date(2018, 6, 30), 3) == [
        date(2017, 12, 31),
        date(2018, 3, 31),
        date(2018, 6, 30),
    ]
    assert quarter_ends(date(2018, 6, 29), 1) == [date(2018, 3, 31)]
    assert quarter_ends(date(1, 5, 1), 8) == [date(1, 3, 31)]
    assert quarter_ends(None, 8) == []


def test_backfill_rerun_overwrites_only_requested_date(star, layer):
    early_date = date(2018, 1, 5)
    late_date = date(2018, 1, 15)
    history_df = backfill_history(star, layer, [early_date, late_date])
    assert (
        sum(row.customers for row in get_segment_distribution(history_df).collect())
        == 5
    )
    assert (
        sum(
            row.customers
            for row in get_segment_distribution(history_df, on=early_date).collect()
        )
        == 3
    )

    star_without_a = star.replacing(
        dim_customer=star["dim_customer"].where("customer_id != 'a'")
    )
    rerun_df = backfill_history(star_without_a, layer, [late_date])
    assert rows_of(rerun_df.groupBy("snapshot_date").count()) == [
        (early_date, 3),
        (late_date, 4),
    ]
    assert {path for path in history_df.inputFiles() if str(early_date) in path} < set(
        rerun_df.inputFiles()
    )


def test_measures_avoid_join_fan_out_between_items_and_payments(star):
    totals_df = measures(star, []).select(
        "revenue", "item_revenue", "orders", "customers"
    )
    valid_totals_df = measures(star, [], valid_only=True).select(totals_df.columns)
    assert rows_of(totals_df) == [(Decimal("146.01"), 15, 10, 6)]
    assert rows_of(valid_totals_df) == [(Decimal("40.01"), 15, 8, 5)]


@pytest.mark.parametrize("slicer", ["colour", "segment_name"])
def test_measures_reject_unavailable_slicer(star, slicer):
    with pytest.raises(ValueError, match=slicer):
        measures(star, [slicer])
