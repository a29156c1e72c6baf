"""Test each catalog query against its reference SQL on sample, edge-case and empty tables.

On tables this small, single-threaded query planning dominates the runtime. Each fixture therefore
runs the checks for its dataset concurrently, and each test reports the result of one check.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from buyerscore.queries import catalog
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    session_settings,
    get_query_sql,
    written_plans,
)

QUERIES = catalog()
EXPENSIVE_OPERATOR_PATTERN = re.compile(
    "Cartesian|NestedLoop|Python|Pandas|BroadcastExchange"
)


def check_selected_queries(request, check):
    """Run ``check`` concurrently on each query whose test is selected and uses the fixture.

    Return the completed futures, keyed by query name.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, QUERIES[name]) for name in query_names}


@pytest.fixture(scope="module")
def on_ordinary_tables(request, spark, data_dir):
    def check_query(query):
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)

    return check_selected_queries(request, check_query)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(input_dir)

    def check_query(query):
        result_df = query(spark, input_dir)
        if get_query_sql(query):
            assert_matches_sql(result_df, get_query_sql(query), input_dir)
        else:
            result_df.collect()
        assert not EXPENSIVE_OPERATOR_PATTERN.search(get_physical_plan(result_df))

    conf = LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Denver"}
    with session_settings(spark, conf), written_plans(spark) as plans:
        futures = check_selected_queries(request, check_query)
    assert not [plan for plan in plans if EXPENSIVE_OPERATOR_PATTERN.search(plan)]
    return futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    write_tables(input_dir, {})

    def check_query(query):
        result_df = query(spark, input_dir)
        if get_query_sql(query):
            assert_matches_sql(result_df, get_query_sql(query), input_dir)
        else:
            assert result_df.collect() == []

    return check_selected_queries(request, check_query)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_on_sample_tables(on_ordinary_tables, name):
    on_ordinary_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables_with_shuffle_joins_in_another_time_zone(
    on_awkward_tables, name
):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
