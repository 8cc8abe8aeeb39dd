"""Test end-to-end query correctness and partition balance when a hot key holds a third of a table's rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_matches_expected_sql
from tests.samples import write_landing_tables
from tillmart.catalog import all_queries

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write synthetic tables where each foreign key column has a hot key in a different third of the rows."""

    def make_key(prefix: str, i: int, hot_bucket: int = 0) -> str:
        return f"{prefix}{0 if i % 3 == hot_bucket else i}"

    row_factories = {
        "customers": lambda i: (f"c{i}", make_key("u", i), make_key("", i, 1)),
        "sellers": lambda i: (f"s{i}", make_key("", i)),
        "products": lambda i: (f"p{i}", make_key("category", i)),
        "category_translation": lambda i: (f"category{i}", f"english{i % 7}"),
        "orders": lambda i: (
            f"o{i}",
            make_key("c", i),
            "delivered",
            f"2018-01-{i % 28 + 1:02d}",
        ),
        "order_items": lambda i: (
            make_key("o", i),
            "1",
            make_key("p", i, 1),
            make_key("s", i, 2),
            None,
            make_key("", i),
        ),
        "order_payments": lambda i: (make_key("o", i), "1", "wallet", "1", "10"),
        "order_reviews": lambda i: (f"r{i}", make_key("o", i), "5"),
    }
    tables = {
        name: [make_row(i) for i in range(NUM_ROWS)]
        for name, make_row in row_factories.items()
    }
    return write_landing_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.fixture
def balanced_result(spark, configure, like_a_cluster, skewed_dir):
    """Return a query runner that asserts every output partition has fewer than half as many rows as a hot key."""
    configure(
        {"spark.sql.shuffle.partitions": 24, "spark.sql.files.maxPartitionBytes": "4k"}
    )

    def run_query(query_name: str):
        result_df = all_queries()[query_name](spark, skewed_dir)
        partition_ids = (
            result_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
        assert partition_ids.value_counts(normalize=True).max() < 1 / 6
        return result_df

    return run_query


@pytest.mark.parametrize(
    "name",
    [
        "dim_product",
        "fact_orders",
        "fact_order_items",
        "fact_payments",
        "reviews_with_customers",
    ],
)
def test_lookup_joins_distribute_hot_keys_across_partitions(
    balanced_result, skewed_dir, name
):
    assert_matches_expected_sql(balanced_result(name), name, skewed_dir)


def test_identity_resolution_handles_skewed_group_sizes(balanced_result):
    group_sizes_df = (
        balanced_result("customer_identity_groups").groupBy("accounts").count()
    )
    assert dict(group_sizes_df.collect()) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: NUM_ROWS * 2 // 3,
    }
