"""Compare each query's result with its reference SQL executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_expected_sql
from tillmart.catalog import all_queries
from tillmart.crosscheck import load_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if name in load_reference_sql() or f"{name}_without_keys" in load_reference_sql()
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons' physical plans, run concurrently as each leaves most cores idle."""
    non_default_session = spark.newSession()
    non_default_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    non_default_session.conf.set("spark.sql.ansi.enabled", False)
    # Disable automatic broadcast joins so every query takes the same code path as it would on a cluster.
    non_default_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    scenarios = {
        "sample": (spark, small_dir),
        "awkward": (non_default_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compare(name: str, tables: str) -> str:
        session, data_dir = scenarios[tables]
        result_df = QUERIES[name](session, data_dir)
        assert_matches_expected_sql(result_df, name, data_dir)
        return result_df._jdf.queryExecution().executedPlan().toString()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
