"""Test every built-in query against its reference SQL and on an empty archive."""

import pytest

from cabledger import duckdb_sql
from cabledger.ready_made import QUERIES
from tests.ahead import precompute_results
from tests.archives import assert_same_table, run_sql

STATEMENTS = duckdb_sql.load_statements()

# No plan should use a Cartesian or nested loop join, or evaluate rows in Python.
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def both_answers(request, spark, sample_archive, awkward_archive):
    archives = {"sample": sample_archive, "awkward": awkward_archive}

    def run_query_and_reference(name, kind):
        result = QUERIES[name](spark, archives[kind])
        return result, result.toArrow(), run_sql(archives[kind], STATEMENTS[name])

    yield from precompute_results(request, run_query_and_reference)


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_archive):
    yield from precompute_results(
        request, lambda name: QUERIES[name](spark, empty_archive).collect()
    )


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_query_matches_reference_sql(both_answers, plan_of, name, kind):
    result, actual, expected = both_answers(name=name, kind=kind)
    assert_same_table(actual, expected)
    plan = plan_of(result)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_archive(rows_from_nothing, name):
    rows = rows_from_nothing(name=name)
    if name == "rebuild_and_check_marts":
        assert [row.passed for row in rows] == [True] * 10
    else:
        assert rows == []
