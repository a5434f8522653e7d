"""Test each exact query against its plain SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cubewright import jobs
from cubewright.plain_sql import has_plain_sql, load_plain_sql
from cubewright.registry import QUERIES
from cubewright.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    data_folder,
    get_physical_plan,
    run_duckdb_query,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
READ_ONLY_QUERIES = [name for name in QUERIES_WITH_SQL if name not in jobs.__all__]

# One job per write strategy.
WRITE_QUERIES = """
    cube_ageing_refresh cube_publish_upsert current_items stage_bulk_load terms_timeline
""".split()


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert_same_rows(result, run_duckdb_query(load_plain_sql(name), folder))
    plan = get_physical_plan(result)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert unscalable_operator not in plan


def start_concurrent_checks(request, spark, folder):
    """Run the class's selected checks concurrently, since a single small query leaves cores idle."""
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, name, folder) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample_tables(request, spark):
    yield from start_concurrent_checks(request, spark, data_folder("sf0.01"))


@pytest.fixture(scope="class")
def on_awkward_tables(request, spark, awkward_folder):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield from start_concurrent_checks(request, spark, awkward_folder)


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty_folder):
    yield from start_concurrent_checks(request, spark, empty_folder)


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches(self, on_sample_tables, name):
        on_sample_tables[name].result()


class TestAwkwardTablesWithThePlansForLargeOnes:
    @pytest.mark.parametrize("name", [*WRITE_QUERIES, *READ_ONLY_QUERIES])
    def test_matches(self, on_awkward_tables, name):
        on_awkward_tables[name].result()


class TestEmptyTables:
    @pytest.mark.parametrize("name", [*WRITE_QUERIES, *READ_ONLY_QUERIES])
    def test_matches(self, on_empty_tables, name):
        on_empty_tables[name].result()
