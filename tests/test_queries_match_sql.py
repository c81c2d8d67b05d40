"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pixledger.queries import discover_queries, get_reference_sql
from tests.comparing import assert_matches_sql
from tests.hardships import under_strain

pytestmark = pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)


def run_comparisons_concurrently(request, spark, location):
    """Run comparisons concurrently for all selected tests using the fixture, as one small query leaves cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_queries = [test.callspec.params["query"] for test in tests]

    def compare(query):
        return assert_matches_sql(
            query(spark, location), location, get_reference_sql(query)
        )

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.fixture(scope="module")
def matching_sample_rows(request, spark, sample):
    return run_comparisons_concurrently(request, spark, sample)


@pytest.fixture(scope="module")
def matching_awkward_rows(request, spark, awkward):
    with under_strain(spark):
        return run_comparisons_concurrently(request, spark, awkward)


@pytest.fixture(scope="module")
def matching_blank_rows(request, spark, blank):
    return run_comparisons_concurrently(request, spark, blank)


def test_matches_sql_on_sample_data(matching_sample_rows, query):
    assert matching_sample_rows[query].result() > 0


def test_matches_sql_on_edge_cases_with_salted_hot_keys(matching_awkward_rows, query):
    assert matching_awkward_rows[query].result() > 0


def test_matches_sql_on_empty_tables(matching_blank_rows, query):
    matching_blank_rows[query].result()
