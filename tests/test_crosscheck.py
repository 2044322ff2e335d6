"""Tests that every query with a SQL equivalent matches it exactly on an edge-case payroll."""

import pytest

from payslate.crosscheck import load_crosscheck_sql
from payslate.queries import find_queries
from tests.payrolls import make_edge_case_payroll
from tests.support import assert_matches_sql, append_to_tables, get_physical_plan


@pytest.fixture(scope="module")
def rough(data_dir, tmp_path_factory):
    return append_to_tables(
        tmp_path_factory.mktemp("rough"), **make_edge_case_payroll(data_dir / "sf0.001")
    )


@pytest.mark.parametrize("name", load_crosscheck_sql())
def test_query_matches_crosscheck_sql(spark, rough, name):
    result = find_queries()[name](spark, rough)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result)
    assert_matches_sql(result, rough, name)
