"""Test star schema properties the reference SQL cannot cover: surrogate keys, storage layout and atomic loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.comparison import rows_of
from tests.samples import write_landing_tables
from tillmart.operators.constraints import ConstraintViolation
from tillmart.plans.gold import dimensions, layout, queries
from tillmart.plans.gold.load import load_gold, store_star
from tillmart.plans.segmentation.queries import rfm_snapshot
from tillmart.plans.silver.queries import get_silver_tables
from tillmart.plans.steps.derivations import (
    person_surrogate_keys,
    reviews_with_customers,
)
from tillmart.schemas import STAR_TABLES
from tillmart.sources.layer import Layer


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    return store_star(
        get_silver_tables(spark, awkward_dir),
        Layer.temporary(spark, "gold"),
        clustered=True,
    )


def key_pairs(df, entity: str) -> set:
    return set(rows_of(df.select(f"{entity}_key", f"{entity}_id")))


@pytest.mark.parametrize("entity", ["customer", "seller", "product"])
def test_dimension_surrogate_keys_are_contiguous_from_one(star, entity):
    keys = rows_of(star[f"dim_{entity}"].select(f"{entity}_key"))
    assert keys == [(key,) for key in range(1, len(keys) + 1)] and keys


def test_person_surrogate_keys_are_contiguous_from_one(spark, awkward_dir):
    keys = [row[0] for row in rows_of(person_surrogate_keys(spark, awkward_dir))]
    assert keys == list(range(1, len(keys) + 1)) and keys


@pytest.mark.parametrize("name", ["fact_orders", "fact_order_items", "fact_payments"])
def test_fact_surrogate_and_natural_key_pairs_match_dimensions(star, name):
    for entity in ("customer", "seller", "product"):
        if f"{entity}_key" in star[name].columns:
            assert key_pairs(star[name], entity) - key_pairs(
                star[f"dim_{entity}"], entity
            ) == {(None, None)}


@pytest.mark.parametrize("query", [rfm_snapshot, reviews_with_customers])
def test_query_customer_keys_match_customer_dimension(spark, star, awkward_dir, query):
    pairs = key_pairs(query(spark, awkward_dir), "customer") - {(None, None)}
    assert pairs and pairs <= key_pairs(star["dim_customer"], "customer")


@pytest.mark.parametrize("name", STAR_TABLES)
def test_clustered_star_matches_unmaterialized_star(spark, star, awkward_dir, name):
    assert rows_of(star[name].select(STAR_TABLES[name].columns)) == rows_of(
        queries.get_star(spark, awkward_dir)[name]
    )


def test_lookups_use_partition_pruning_and_predicate_pushdown(star, capsys):
    layout.orders_in_month(star, date(2018, 3, 1)).explain("formatted")
    layout.lookup_fact_rows(star, "fact_order_items", "product", "p1").explain(
        "formatted"
    )
    plans = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(purchase_month" in plans
    assert "EqualTo(product_key," in plans


def test_foreign_key_violation_fails_load_and_preserves_published_versions(
    spark, layer, awkward_dir, small_dir, monkeypatch
):
    load_gold(get_silver_tables(spark, awkward_dir), layer)
    published_versions = layer.versions()
    assert "repeated key" in layer.notes()["breaches"]["fact_order_items"]

    original_dim_date = dimensions.dim_date
    monkeypatch.setattr(
        dimensions,
        "dim_date",
        lambda date_range: original_dim_date(date_range).where(~col("is_weekend")),
    )
    with pytest.raises(ConstraintViolation, match="fact_orders.purchase_date_key"):
        load_gold(get_silver_tables(spark, small_dir), layer)
    assert layer.versions() == published_versions


def test_dim_date_supports_all_four_digit_years(spark, tmp_path):
    orders = [
        ("o1", None, None, "0001-01-01"),
        ("o2", None, "canceled", "9999-12-31 23:59:59"),
    ]
    dim_date_df = queries.dim_date(spark, write_landing_tables(tmp_path, orders=orders))
    date_stats_df = dim_date_df.agg(
        count_distinct("date_key"), F.min("date_key"), F.max("date_key")
    )
    assert rows_of(date_stats_df) == [(date.max.toordinal(), 10101, 99991231)]
