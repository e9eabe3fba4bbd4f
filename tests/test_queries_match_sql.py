"""Check each named query against its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from issueclock.plans.index import named_queries
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    CONCURRENT_QUERIES,
    assert_matches_sql,
    get_executed_plan,
    get_reference_sql,
    write_tables,
)

QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "generated":
        return f"{data_root}/sf0.01"
    tables = make_edge_case_tables()
    if request.param == "empty":
        tables = {"saved_models": tables["saved_models"]}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def compare(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)
    plan = get_executed_plan(result_df)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(compare, spark, QUERIES[name], data_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
