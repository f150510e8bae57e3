"""Tests that each query expressible in plain SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.plans import (
    data_quality_sql,
    evaluation_sql,
    history_sql,
    intake_sql,
    portfolio_sql,
    preparation_sql,
)
from creditloom.plans.index import QUERIES
from tests.support import assert_same_rows, physical_plan, run_sql

SQL_MODULES = (
    data_quality_sql,
    evaluation_sql,
    history_sql,
    intake_sql,
    portfolio_sql,
    preparation_sql,
)
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(request, spark, messy_dir, empty_dir):
    """Yield a future per selected case, run concurrently since one case leaves most cores idle."""
    data_dirs = {"messy": messy_dir, "empty": empty_dir}

    def run_case(name: str, tables: str):
        result_df = QUERIES[name](spark, data_dirs[tables])
        return (
            result_df,
            result_df.toArrow(),
            run_sql(data_dirs[tables], SQL_BY_QUERY[name]),
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_query_matches_sql_and_avoids_slow_operators(results, capsys, name, tables):
    result_df, actual, expected = results[name, tables].result()
    assert_same_rows(actual, expected)
    plan = physical_plan(result_df, capsys)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
