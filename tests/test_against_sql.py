"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from aftermath.queries.catalog import QUERIES
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, run_sql, settings


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_TRAINING = [name for name in QUERIES_WITH_SQL if name != "full_refresh"]


@pytest.fixture(scope="module")
def results() -> dict[str, dict[str, Future]]:
    """Return a cache of query results, keyed by test function and query name."""
    return {}


@pytest.fixture
def check(spark, request, results, name) -> Callable[[str], int]:
    """Return a function that compares a query with its reference SQL and returns the row count.

    Small queries spend most of their time waiting, so the first parametrized case of a test
    runs the queries for all of its cases concurrently.
    """
    test_name = request.node.originalname

    def compare(data_dir: str) -> int:
        def run_query(query_name: str) -> pa.Table:
            return QUERIES[query_name](spark, data_dir).toArrow()

        if test_name not in results:
            cases = [
                item for item in request.session.items if item.originalname == test_name
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                results[test_name] = {
                    query_name: pool.submit(run_query, query_name)
                    for query_name in query_names
                }

        actual = results[test_name][name].result()
        expected = run_sql(get_reference_sql(name), data_dir)
        assert column_types(actual) == column_types(expected)
        assert_same_rows(actual.to_pylist(), expected.to_pylist())
        return expected.num_rows

    return compare


def column_types(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(check, medium_dir):
    assert check(medium_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(check, awkward_dir):
    assert check(awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_TRAINING)
def test_matches_sql_with_large_table_plans(spark, check, awkward_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert check(awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_TRAINING)
def test_matches_sql_on_empty_tables(check, empty_dir):
    check(empty_dir)
