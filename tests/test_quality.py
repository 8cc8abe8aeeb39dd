"""Test that every data quality check detects defects injected into typed tables. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparison import rows_of
from tillmart.frames import LazyTables, create_small_df
from tillmart.plans.quality.checks import (
    DUPLICATE_CHECKS,
    duplicate_check,
    quality_report,
    run_quality_checks,
)
from tillmart.schemas import EXTRACTS

FIRST, SECOND, THIRD = (datetime(2018, 1, day) for day in (1, 2, 3))
SAMPLE_ROWS = {
    "customers": [("c", "u", 1, "x", "AA")] * 3 + [(None,)],
    "sellers": [("s",), ("s",)],
    "products": [("p",), ("p",), ("q",), ("q",), ("r",), ("r",), ("single",)],
    "orders": [("o", "c", None, THIRD, FIRST, SECOND, FIRST, FIRST.date())] * 2
    + [(None,), (None, "x", None, FIRST)],
    "order_items": [
        *[("o", 1, "p", "s", None, Decimal(6000), Decimal(-1))] * 2,
        ("lost", 1, "ghost", "ghost", None, Decimal(-2)),
        (None,),
    ],
    "order_payments": [("o", 1, None, 1, Decimal(-5)), ("lost", 1), ("lost", 2)],
    "order_reviews": [("r1", "lost"), ("r2", None, 5)],
    "geolocation": [(None, Decimal(91), Decimal(0)), (1, Decimal(90), Decimal(180))],
}
EXPECTED_COUNT_OVERRIDES = {
    "dup_orders": 2,
    "null_order_id": 2,
    "dup_products": 3,
    "orphan_payments_orders": 2,
    "approved_before_purchase": 2,
    "customer_delivered_before_carrier": 2,
    "delivered_before_purchase": 2,
    "estimated_before_purchase": 2,
    "negative_freight": 2,
    "null_payment_value": 2,
    "total_items_plus_freight": 11996,
    "total_payments": -5,
}


@pytest.fixture(scope="module")
def defective(spark) -> LazyTables:
    def create_table(name: str):
        num_columns = len(EXTRACTS[name].fields)
        rows = [
            (*row, *[None] * num_columns)[:num_columns]
            for row in SAMPLE_ROWS.get(name, [])
        ]
        return create_small_df(spark, rows, EXTRACTS[name].schema)

    return LazyTables(EXTRACTS, create_table)


def test_all_quality_checks_report_injected_defects(defective, layer):
    metrics = dict(rows_of(run_quality_checks(defective, layer)))
    assert len(metrics) == 34 and metrics == dict(rows_of(quality_report(defective)))
    assert metrics == dict.fromkeys(metrics, 1) | EXPECTED_COUNT_OVERRIDES
    assert rows_of(layer.read("dq_item_outliers")) == [
        (1, "o", 1, 6000, -1),
        (2, "o", 1, 6000, -1),
    ]


@pytest.mark.parametrize("check", DUPLICATE_CHECKS)
def test_standalone_duplicate_check_detects_duplicates(defective, check):
    assert rows_of(duplicate_check(defective, check)) == [
        (EXPECTED_COUNT_OVERRIDES.get(check, 1),)
    ]
