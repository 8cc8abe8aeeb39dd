"""Silver layer data quality report: 34 named metrics, each 0 when no rows match, and three detail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    pmod,
    row_number,
    struct,
    when,
)

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import MONEY_TOTAL, zero_if_null, total
from tillmart.functions.geo import is_valid_coordinate
from tillmart.functions.orders import line_total, seconds_early
from tillmart.operators.aggregates import (
    find_duplicate_keys,
    alias_columns,
    union_by_name,
    union_with_label,
    value_counts,
)
from tillmart.operators.joins import filter_orphan_keys
from tillmart.operators.ranking import POSITION, add_position, top_k
from tillmart.schemas import EXTRACTS
from tillmart.session import job_pool
from tillmart.sources.layer import Layer
from tillmart.sources.scratch import materialize

# The price or freight threshold above which a line is an outlier, and the maximum number of outliers to report.
OUTLIER_AMOUNT = 5000
OUTLIER_LINES = 20
_OUTLIER_COLUMNS = ("order_id", "order_item_id", "price", "freight_value")

# Number of consecutive line numbers per order pre-aggregated into one row, to avoid repeating the order ID.
_LINES_PER_PAGE = 8

# Check name -> table whose key is checked for duplicates.
DUPLICATE_CHECKS = {
    "dup_customers": "customers",
    "dup_orders": "orders",
    "dup_products": "products",
    "dup_order_items": "order_items",
}

# Referential integrity checks: parent table -> {check name: child table}.
ORPHAN_CHECKS = {
    "orders": {
        "orphan_order_items": "order_items",
        "orphan_payments_orders": "order_payments",
        "orphan_reviews_orders": "order_reviews",
    },
    "customers": {"orphan_orders_customers": "orders"},
    "products": {"orphan_items_products": "order_items"},
    "sellers": {"orphan_items_sellers": "order_items"},
}


def _count_nulls(column: str) -> Column:
    return count_if(isnull(column))


def _count_negatives(column: str) -> Column:
    return count_if(col(column) < 0)


# Table -> row-level checks, which share a single scan.
ROW_CHECKS = {
    "customers": lambda: {
        "null_customer_id": _count_nulls("customer_id"),
        "null_customer_unique_id": _count_nulls("customer_unique_id"),
        "null_customer_state": _count_nulls("customer_state"),
    },
    "orders": lambda: {
        "null_order_id": _count_nulls("order_id"),
        "null_order_customer_id": _count_nulls("customer_id"),
        "null_purchase_ts": _count_nulls("order_purchase_timestamp"),
        **{check: count_if(seconds > 0) for check, seconds in seconds_early().items()},
    },
    "order_items": lambda: {
        "null_item_order_id": _count_nulls("order_id"),
        "null_item_id": _count_nulls("order_item_id"),
        "null_product_id": _count_nulls("product_id"),
        "null_seller_id": _count_nulls("seller_id"),
        "null_price": _count_nulls("price"),
        "negative_price": _count_negatives("price"),
        "negative_freight": _count_negatives("freight_value"),
        "total_items_plus_freight": total(line_total()),
    },
    "order_payments": lambda: {
        "null_payment_value": _count_nulls("payment_value"),
        "negative_payment_value": _count_negatives("payment_value"),
        "total_payments": total("payment_value"),
    },
    "order_reviews": lambda: {"null_review_score": _count_nulls("review_score")},
    "geolocation": lambda: {
        "invalid_lat_lng": count_if(
            ~is_valid_coordinate("geolocation_lat", "geolocation_lng")
        ),
        "null_geo_zip_prefix": _count_nulls("geolocation_zip_code_prefix"),
    },
}


def row_counts(tables: LazyTables) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def row_checks(silver: LazyTables, table: str) -> DataFrame:
    """Run a table's row-level checks and return a single row with one column per check."""
    return silver[table].agg(*alias_columns(ROW_CHECKS[table]()))


def duplicate_check(silver: LazyTables, check: str) -> DataFrame:
    """Return a single row with the number of duplicated keys."""
    table = EXTRACTS[DUPLICATE_CHECKS[check]]
    return find_duplicate_keys(silver[table.name], table.key).agg(
        F.count("*").alias(check)
    )


def missing_parents(silver: LazyTables, parent: str, *check_names: str) -> DataFrame:
    """Return each ``missing_id`` of a parent table, with child row counts for ``check_names`` (default: all).

    Foreign keys from all child tables are aggregated together, so the parent is joined only once.
    """
    (key,), checks = EXTRACTS[parent].key, check_names or ORPHAN_CHECKS[parent]
    foreign_keys = union_with_label(
        {check: silver[ORPHAN_CHECKS[parent][check]].select(key) for check in checks},
        "check",
    )
    counts = [count_if(col("check") == check).alias(check) for check in checks]
    referenced_keys = foreign_keys.where(isnotnull(key)).groupBy(key).agg(*counts)
    return filter_orphan_keys(referenced_keys, silver[parent], key).withColumnRenamed(
        key, "missing_id"
    )


def orphan_checks(silver: LazyTables, parent: str, *check_names: str) -> DataFrame:
    """Return a single row with the number of orphaned child rows per check."""
    missing_keys = missing_parents(silver, parent, *check_names)
    return missing_keys.agg(
        *[zero_if_null(F.sum(check)).alias(check) for check in missing_keys.columns[1:]]
    )


def _key_occurrences(silver: LazyTables, table: str) -> DataFrame:
    """Return a table's key occurrences from one scan, labeled by ``parent``, ``id`` and ``role`` (a check or ``own``).

    References from order lines to their order also carry the count of duplicated line numbers in ``repeated``.
    """
    roles = {
        check: parent
        for parent, checks in ORPHAN_CHECKS.items()
        for check, child in checks.items()
        if child == table
    }
    roles |= {"own": table} if table in ORPHAN_CHECKS else {}

    def build_occurrence(role: str, parent: str) -> Column:
        line_number = (
            col("order_item_id")
            if role == "orphan_order_items"
            else lit(None).cast("int")
        )
        (key,) = EXTRACTS[parent].key
        return struct(
            *alias_columns(
                {
                    "parent": lit(parent),
                    "id": col(key),
                    "role": lit(role),
                    "line": line_number,
                }
            )
        )

    occurrences = silver[table].select(
        inline(array(*[build_occurrence(*item) for item in roles.items()]))
    )
    if table != "order_items":
        return occurrences.withColumn("times", lit(1))
    page = floor(col("line") / _LINES_PER_PAGE)
    offset = zero_if_null(pmod("line", lit(_LINES_PER_PAGE)))
    line_counts = [count_if(offset == i) for i in range(_LINES_PER_PAGE)]
    metrics = {
        "times": sum(line_counts),
        "repeated": sum((count > 1).cast("int") for count in line_counts),
    }
    return (
        occurrences.groupBy("parent", "id", "role", page.alias("page"))
        .agg(*alias_columns(metrics))
        .drop("page")
    )


def key_checks(silver: LazyTables) -> DataFrame:
    """Return all duplicate and orphan counts in a single row, using one aggregation by ID to avoid joins and rescans."""
    tables = dict.fromkeys(
        [
            *ORPHAN_CHECKS,
            *(child for checks in ORPHAN_CHECKS.values() for child in checks.values()),
        ]
    )
    orphan_check_names = [
        check for checks in ORPHAN_CHECKS.values() for check in checks
    ]

    def get_occurrences(role: str) -> Column:
        return when(col("role") == role, col("times"))

    counts = {
        role: F.sum(get_occurrences(role)) for role in ["own", *orphan_check_names]
    }
    counts["repeated_lines"] = F.sum(
        when(col("role") == "orphan_order_items", col("repeated"))
    )
    counts_per_id = (
        union_by_name(_key_occurrences(silver, table) for table in tables)
        .groupBy("parent", "id")
        .agg(*alias_columns(counts))
    )

    is_duplicate = col("own") > 1
    is_orphan = isnull("own") & isnotnull("id")
    metrics = {
        check: count_if(is_duplicate & (col("parent") == table))
        for check, table in DUPLICATE_CHECKS.items()
    }
    metrics["dup_order_items"] = zero_if_null(F.sum("repeated_lines"))
    metrics |= {
        check: zero_if_null(F.sum(when(is_orphan, col(check))))
        for check in orphan_check_names
    }
    return counts_per_id.agg(*alias_columns(metrics))


def line_check_results(lines: DataFrame, threshold: int = OUTLIER_AMOUNT) -> DataFrame:
    """Aggregate row-level line checks into one row per ``outlier`` (counted in ``copies``) and one for all other lines."""
    outlier = when(
        greatest("price", "freight_value") > threshold, struct(*_OUTLIER_COLUMNS)
    ).alias("outlier")
    return lines.groupBy(outlier).agg(
        F.count("*").alias("copies"), *alias_columns(ROW_CHECKS["order_items"]())
    )


def _to_metric_rows(*results: DataFrame) -> DataFrame:
    metrics = union_by_name(
        result.unpivot([], result.columns, "check_name", "check_value")
        for result in results
    )
    return metrics.withColumn("check_value", col("check_value").cast(MONEY_TOTAL))


def _line_metrics(line_results: DataFrame) -> DataFrame:
    return _to_metric_rows(
        line_results.agg(
            *[
                zero_if_null(F.sum(check)).alias(check)
                for check in line_results.columns[2:]
            ]
        )
    )


def _non_line_metrics(silver: LazyTables) -> DataFrame:
    return _to_metric_rows(
        key_checks(silver),
        *[row_checks(silver, name) for name in ROW_CHECKS if name != "order_items"],
    )


def quality_report(silver: LazyTables) -> DataFrame:
    """Return one row per metric, with ``check_name`` and ``check_value``."""
    return _non_line_metrics(silver).union(
        _line_metrics(line_check_results(silver["order_items"]))
    )


def item_outliers(
    lines: DataFrame, threshold: int = OUTLIER_AMOUNT, k: int = OUTLIER_LINES
) -> DataFrame:
    """Return the ``k`` highest-priced lines whose price or freight exceeds ``threshold``."""
    outliers = lines.where(greatest("price", "freight_value") > threshold)
    sort_order = [desc("price"), desc("freight_value"), "order_id", "order_item_id"]
    return top_k(outliers, sort_order, k).select(POSITION, *_OUTLIER_COLUMNS)


def _outlier_lines(line_results: DataFrame) -> DataFrame:
    exploded = explode(
        array_repeat("outlier", least("copies", lit(OUTLIER_LINES)).cast("int"))
    )
    return line_results.select(exploded.alias("line")).select("line.*")


def status_domain(orders: DataFrame) -> DataFrame:
    """Count orders per status, most frequent first. Status is free text, so its cardinality is unbounded."""
    counts = value_counts(orders, lower("order_status").alias("order_status"))
    return add_position(counts, [desc("cnt"), "order_status"]).withColumn(
        POSITION, col(POSITION).cast("int")
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Count reviews per score, in score order. Scores are nullable bytes, so the global window has at most 257 rows."""
    counts = value_counts(reviews, "review_score")
    return counts.withColumn(
        POSITION, row_number().over(Window.orderBy("review_score"))
    )


QUALITY_TABLES = (
    "dq_report",
    "dq_item_outliers",
    "dq_status_domain",
    "dq_review_scores",
)


def run_quality_checks(silver: LazyTables, quality: Layer) -> DataFrame:
    """Publish the report and its three detail tables to the ``quality`` layer, and return the report.

    ``order_items``, the largest table, is scanned twice: once for keys and once for amounts.
    """
    with job_pool(quality.spark) as submit:
        line_checks_future = submit(
            lambda: materialize(line_check_results(silver["order_items"]))
        )
        builders = {
            "dq_report": lambda: materialize(_non_line_metrics(silver)).union(
                _line_metrics(line_checks_future.result())
            ),
            "dq_item_outliers": lambda: item_outliers(
                _outlier_lines(line_checks_future.result())
            ),
            "dq_status_domain": lambda: status_domain(silver["orders"]),
            "dq_review_scores": lambda: review_scores(silver["order_reviews"]),
        }
        staging_futures = [
            submit(lambda name: quality.stage(name, builders[name]()), name)
            for name in QUALITY_TABLES
        ]
    quality.publish(*[future.result() for future in staging_futures])
    return quality.read("dq_report")
