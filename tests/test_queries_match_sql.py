"""Check every query that has a SQL equivalent against its DuckDB result.

The edge-case ("awkward") dataset runs with broadcasts disabled and in a time zone with DST.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from orderline import plain_sql
from orderline.queries import QUERIES
from orderline.session import changed_settings
from tests.support.compare import assert_same_result, connect_duckdb
from tests.support.executions import executed_plans, find_slow_operators
from tests.support.scale import paths_of_large_tables


def compare(spark, name, data_dir):
    with executed_plans(spark) as plans, connect_duckdb(data_dir) as connection:
        result = QUERIES[name](spark, data_dir)
        assert_same_result(result, connection.sql(plain_sql.load_statement(name)))
    assert plans
    assert not find_slow_operators(plans)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core on small tables."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(paths_of_large_tables(spark))
            timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
            stack.enter_context(changed_settings(spark, timezone_conf))
        pool = stack.enter_context(ThreadPoolExecutor(6))
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() & plain_sql.list_statement_names())
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
