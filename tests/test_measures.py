"""Test that slices sum to the total, with and without canceled orders, on lazy and stored star schemas."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_of
from tillmart.plans.gold.load import store_star
from tillmart.plans.gold.queries import get_unresolved_star
from tillmart.plans.gold.star import without_canceled
from tillmart.plans.reports import measures
from tillmart.plans.reports.segments import item_revenue_by_category
from tillmart.plans.segmentation.scoring import customer_segments
from tillmart.plans.silver.queries import get_silver_tables

SLICERS = [
    *measures.CALENDAR_SLICERS,
    *measures.CUSTOMER_SLICERS,
    *measures.SELLER_SLICERS,
]


def test_slices_sum_to_totals_excluding_canceled_orders_on_stored_and_lazy_stars(
    spark, layer, awkward_dir
):
    full_star = store_star(get_silver_tables(spark, awkward_dir), layer)
    stored, lazy = map(
        without_canceled,
        (full_star, get_unresolved_star(spark, awkward_dir, whole=["customers"])),
    )
    snapshot = customer_segments(full_star)
    totals = measures.overview(stored).first()
    assert 0 < totals.orders < measures.overview(full_star).first().orders

    sliced_df = measures.measures_by_each_slicer(stored, SLICERS, snapshot)
    assert rows_of(sliced_df) == rows_of(
        measures.measures_by_each_slicer(lazy, SLICERS, snapshot)
    )
    sums = {
        name: rest
        for name, *rest in rows_of(
            sliced_df.groupBy("slicer").sum("item_revenue", "revenue", "orders")
        )
    }
    for slicer in SLICERS:
        assert sums[slicer][0] == totals.item_revenue
        assert slicer in measures.SELLER_SLICERS or sums[slicer][1:] == [
            totals.revenue,
            totals.orders,
        ]
    for report in (
        item_revenue_by_category(stored),
        measures.seller_measures(stored, ["seller_state", "seller_city"]),
    ):
        assert report.agg(F.sum("item_revenue")).first()[0] == totals.item_revenue


def test_payments_cannot_be_sliced_by_seller(spark, awkward_dir):
    with pytest.raises(ValueError, match="seller_id"):
        measures.measures(get_unresolved_star(spark, awkward_dir), ["seller_id"])
