"""Tests that every query with a reference SQL statement matches its output and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import statements
from tallyhouse.queries.index import all_queries
from tests.comparing import assert_same_rows, run_reference_sql
from tests.plans import assert_scalable_plan, get_physical_plan, written_plans

DATASETS = ["shop", "odd_shop", "empty_shop"]


@pytest.fixture(scope="module")
def stored_plans():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def runs(spark, request, stored_plans):
    """Run all selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(name, folder):
        result_df = all_queries()[name](spark, folder)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_reference_sql(runs, stored_plans, request, name, dataset):
    plan, result = runs[name, dataset].result()
    assert_same_rows(result, run_reference_sql(request.getfixturevalue(dataset), name))
    assert_scalable_plan(plan)
    while stored_plans:
        assert_scalable_plan(stored_plans.pop())


@pytest.mark.parametrize("name", statements.names())
def test_reference_sql_returns_rows_for_edge_case_dataset(odd_shop, name):
    assert run_reference_sql(odd_shop, name).num_rows > 0
