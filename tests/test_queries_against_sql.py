"""Tests that every query with a SQL equivalent matches the DuckDB result."""

from functools import partial

import pytest

from tests.support import assert_declared_columns, assert_matches_sql
from wellcast.plans import exploration
from wellcast.plans.catalog import get_equivalent_sql, discover_queries
from wellcast.session import run_concurrently

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

# Correlations near 0 are differences of large sums, so compare them with an absolute tolerance.
TOLERANCES = {exploration.corr_matrix: 1e-9, exploration.wide_target_correlation: 1e-9}


def check(spark, query, data_dir):
    result = query(spark, data_dir)
    assert_declared_columns(query, result)
    assert_matches_sql(
        result, data_dir, get_equivalent_sql(query), TOLERANCES.get(query, 1e-12)
    )

    plan = result._jdf.queryExecution().executedPlan().toString()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("query", QUERIES.values(), ids=list(QUERIES))
def test_query_matches_sql(spark, medium_dir, awkward_dir, empty_dir, query):
    data_dirs = [medium_dir, awkward_dir, empty_dir]
    run_concurrently(
        spark, [partial(check, spark, query, data_dir) for data_dir in data_dirs]
    )
