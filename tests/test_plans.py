"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from tillmart.catalog import all_queries
from tillmart.operators import joins


@pytest.fixture
def plan_of(spark, small_dir, capsys, like_a_cluster):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan: str, table_name: str) -> set[str]:
    read_schemas = re.findall(
        rf"Location: .*{table_name}\.parquet.*\n(?:.+\n)*?ReadSchema: struct<(.*)>",
        plan,
    )
    return {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }


def test_existence_check_reads_only_key_of_deduplicated_table(plan_of):
    plan = plan_of("dq_orphan_order_items")
    assert columns_read(plan, "raw_orders") == {"order_id"}
    assert columns_read(plan, "raw_order_items") == {"order_id", "order_item_id"}
    assert "IsNotNull(order_id)" in plan


def test_deduplication_prunes_unused_trailing_columns(plan_of):
    order_columns = {
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    }
    assert columns_read(plan_of("rfm_base"), "raw_orders") == order_columns
    review_columns = {"review_id", "order_id", "review_score"}
    assert (
        columns_read(plan_of("review_score_by_delay"), "raw_order_reviews")
        == review_columns
    )


def test_report_skips_surrogate_key_generation(plan_of):
    plan = plan_of("report_overview")
    assert "Window" not in plan
    assert columns_read(plan, "raw_customers") == {"customer_id"}


@pytest.mark.parametrize(
    "name", ["silver_order_items", "silver_order_payments", "silver_geolocation"]
)
def test_type_casting_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_deduplication_uses_partial_aggregation_and_single_shuffle(plan_of):
    plan = plan_of("silver_orders")
    assert "partial_min" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["rfm_segments", "zip_locations", "seller_scorecard", "cohort_retention"]
)
def test_plan_has_no_single_partition_exchange(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["fact_order_items", "churn_features", "dq_orphans", "freight_by_distance"]
)
def test_unbounded_tables_have_no_broadcast_hint(plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_products_by_segment")


def test_quality_stage_scans_order_items_twice(plan_of, written_plans):
    plan_of("dq_report")
    assert len(re.findall(r"Location: .*raw_order_items", "".join(written_plans))) == 2


def test_gold_load_samples_each_table_once(plan_of, monkeypatch):
    sampled_paths = []
    original_sample_hot_keys = joins._sample_hot_keys

    def spy_sample_hot_keys(df, columns):
        sampled_paths.extend(df.inputFiles())
        return original_sample_hot_keys(df, columns)

    monkeypatch.setattr(joins, "_sample_hot_keys", spy_sample_hot_keys)
    plan_of("load_gold")
    assert any("raw_order_items" in path for path in sampled_paths) and len(
        sampled_paths
    ) == len(set(sampled_paths))
