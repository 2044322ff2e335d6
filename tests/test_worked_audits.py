"""Tests for audits and intermediate results against hand-calculated expected rows."""

from datetime import date

import pytest
from payslate.analytics.assignments import write_timeline
from payslate.sources.schemas import SCHEMAS
from tests.payrolls import (
    MARCH,
    make_catalogue_rows,
    make_march_payroll,
    make_request_row,
)
from tests.support import make_dataframe, collect_sorted_rows

INCOME_RULE = (186, 10, "AC", 1, None)


def test_declared_totals(result_of):
    """Employee 3 has a leave line, 5 has two payslips, 2 is a hire without a main line, and 6 has no tax ID."""
    rows = result_of("audit_declared_totals", **make_march_payroll())
    assert len(rows) == 14
    assert [row for row in rows if row[2]] == [
        (7, 10, 7000, 9000, 3000, 1000),
        (7, 28, 700, 700, 200, 200),
        (8, 10, 1000, 1000, 0, 0),
        (8, 28, 100, 100, 0, 0),
    ]


def test_correction_impact(result_of):
    assert result_of("correction_impact", **make_march_payroll()) == [
        (7, 7, 9000, 700, 63, 8, 8000, 600, 72),
        (8, 1, 1000, 100, 7, 1, 1000, 100, 9),
    ]


@pytest.fixture
def assigned():
    return {
        "batch_proceso": [make_request_row(1, "10", end="31/03/2024 23:59:59")],
        "confrep": [
            *[(186, 26, "TE", 50, None)] * 2,
            (186, 75, "te", 60, None),
            (186, 75, "CTE", 7, None),
        ],
        "catalogo": make_catalogue_rows(
            structures=[(1, "9"), (1, "10"), (2, "afp "), (3, "AFP"), (4, "10")]
        ),
        "cabliq": [(1, 10, 1), (2, 10, 1), (3, 10, 2)],
        "his_estructura": [
            *[
                (1, 50, 1, "2020-01-01", None),
                (1, 50, 1, "2021-01-01", None),
                (1, 50, 1, "2021-01-01", None),
            ],
            *[
                (1, 50, 3, "2020-01-01", "2024-03-31"),
                (1, 60, 99, "2020-01-01", None),
                (1, 70, 1, "2020-01-01", None),
            ],
            *[
                (2, 50, 2, "2024-03-31", None),
                (2, 50, 3, "2020-01-01", "2024-04-01"),
                (2, 60, 4, "2020-01-01", None),
            ],
        ],
    }


def test_code_conflicts(result_of, assigned):
    assert result_of("audit_code_conflicts", **assigned) == [
        (1, 1, 26, 2, "9", False),
        (1, 2, 75, 2, "7", True),
    ]


def test_structures_as_of(result_of, assigned):
    assert result_of("structures_as_of", **assigned) == [
        (1, 1, 50, 1, 3, date(2020, 1, 1), ["10", "9"]),
        (1, 1, 60, 99, 1, date(2020, 1, 1), []),
        (1, 2, 50, 2, 1, date(2024, 3, 31), ["afp "]),
        (1, 2, 50, 3, 1, date(2020, 1, 1), ["AFP"]),
        (1, 2, 60, 4, 1, date(2020, 1, 1), ["10"]),
    ]


@pytest.fixture
def runs():
    return {
        "batch_proceso": [
            make_request_row(1, "10, 10,10,,11,12,13"),
            make_request_row(2, "10", payroll_type=2),
            (3, "broken@14"),
        ],
        "proceso": [
            (10, 1, *MARCH),
            (11, 2, *MARCH),
            (12, None, "2024-02-01", "2024-02-29"),
            (14, 1, *MARCH),
        ],
        "cabliq": [(1, 10, 1), (2, 10, 1), (3, 13, None), (4, None, 1)],
    }


def test_run_lists(result_of, runs):
    assert result_of("audit_run_lists", **runs) == [
        (1, 1, "10", 10, "ok", 2),
        (1, 2, " 10", 10, "untidy", 2),
        (1, 3, "10", 10, "repeated", 2),
        (1, 4, "", None, "not_a_number", 0),
        (1, 5, "11", 11, "other_company", 0),
        (1, 6, "12", 12, "outside_dates", 0),
        (1, 7, "13", 13, "unknown_run", 1),
        (2, 1, "10", 10, "ok", 2),
    ]


def test_run_coverage(result_of, runs):
    assert result_of("audit_run_coverage", **runs) == [
        (10, True, 2, 1, 1, 1, 0, 2, "repeated"),
        (11, True, 0, 0, 1, 0, 0, 1, "once"),
        (12, True, 0, 0, 1, 0, 0, 1, "once"),
        (13, False, 1, 0, 1, 0, 0, 1, "once"),
        (14, True, 0, 0, 0, 0, 0, None, "undeclared"),
    ]


@pytest.fixture
def mapped():
    return {
        "batch_proceso": [make_request_row(1, "10"), make_request_row(2, "10,11")],
        "confrep": [
            *[(186, 10, "co ", 5, None)] * 2,
            *[
                (186, 11, "TE", 50, None),
                (186, 12, "CTE", 1, "x"),
                (186, 13, "PCO", 5, None),
                (186, 14, "XX", 5, None),
            ],
            *[
                (186, None, "CO", 6, None),
                (256, 10, "AC", 1, None),
                (257, 10, "CO", 6, None),
                (9, 10, "AC", 1, None),
            ],
        ],
        "catalogo": make_catalogue_rows(
            concepts=[(1, "005"), (2, "5"), (3, "6"), (4, "B")]
        ),
        "cabliq": [(1, 10, 1), (2, 11, 1), (3, 11, 2), (4, 12, None)],
        "detliq": [
            (1, 1, 100, 1),
            (2, 1, -130, None),
            (3, 2, None, 4),
            (3, 3, 9, None),
            (4, 4, 1, 1),
            (None, 8, 2, 2),
        ],
        "acu_liq": [(1, 1, 200), (3, 1, 25), (3, 1, 25)],
    }


def test_mapping_rules(result_of, mapped):
    assert result_of("audit_mapping_rules", **mapped) == [
        (9, 10, "AC", 1, None, 1, 3, "other_report"),
        (186, None, "CO", 6, None, 1, 1, "no_slot"),
        (186, 10, "co ", 5, None, 2, 3, "repeated"),
        (186, 11, "TE", 50, None, 1, 0, "dead"),
        (186, 12, "CTE", 1, "x", 1, None, "ok"),
        (186, 13, "PCO", 5, None, 1, 3, "ok"),
        (186, 14, "XX", 5, None, 1, None, "unknown_kind"),
        (256, 10, "AC", 1, None, 1, 3, "ok"),
        (257, 10, "CO", 6, None, 1, 1, "ok"),
    ]


def test_unmapped_concepts(result_of, mapped):
    rows = result_of("audit_unmapped_concepts", **mapped)
    assert rows[:5] == [
        (186, 3, "no_rule", 1, 1, 9),
        (186, 4, "bad_code", 1, 1, 1),
        (186, 8, "unknown_concept", 1, 0, 2),
        (256, 1, "no_rule", 2, 2, -30),
        (256, 2, "no_rule", 1, 1, None),
    ]
    assert [row[:2] for row in rows[5:]] == [
        (256, 3),
        (256, 4),
        (256, 8),
        (257, 1),
        (257, 2),
        (257, 4),
        (257, 8),
    ]


def test_rule_sets_are_compared_per_run_and_employee(result_of, mapped):
    """Under rule set 186, the three (run, employee) pairs have 200, 260 and 0 in slot 10, and 1, 0 and 4 in slot 13."""
    assert result_of("compare_rule_sets", **mapped) == [
        (256, 10, 1, 1, 460, 250),
        (256, 13, 0, 2, 5, 0),
        (257, 10, 1, 2, 460, 9),
        (257, 13, 0, 2, 5, 0),
    ]


def test_amendments(result_of, mapped):
    assert result_of("declaration_amendments", **mapped) == [
        (2, 1, 1, 10, 200, 60, -140),
        (2, 1, 2, 13, 0, 4, 4),
    ]


def test_slot_sources(result_of, mapped):
    assert result_of("trace_slot_sources", **mapped) == [
        (1, 10, "CO", 1, 2, 1, 200),
        (1, 13, "PCO", 1, 1, 1, 1),
        (2, 10, "CO", 1, 4, 1, -60),
        (2, 10, "CO", 2, 2, 1, None),
        (2, 13, "PCO", 1, 2, 1, 1),
        (2, 13, "PCO", 2, 1, 1, 4),
    ]


def test_fact_is_extracted_once_when_multiple_requests_share_a_run(result_of, mapped):
    assert result_of("extract_declared_facts", **mapped) == [
        ("acu_liq", 10, 1, 1, 200),
        ("acu_liq", 11, 2, 1, 50),
        ("detliq", 10, 1, 1, 100),
        ("detliq", 11, 3, 2, -121),
    ]


def test_broken_references(result_of, mapped):
    extra_tables = {
        "proceso": [(10, 1, *MARCH)],
        "tercero": [(1, *[None] * 5)],
        "ter_doc": [(1, 7, None)] * 2,
    }
    assert result_of("audit_broken_references", **mapped, **extra_tables) == [
        ("acu_liq", "cliqnro", 3, 0, 0, 0),
        ("cabliq", "empleado", 4, 1, 1, 1),
        ("cabliq", "pronro", 4, 0, 3, 2),
        ("detliq", "cliqnro", 6, 1, 0, 0),
        ("detliq", "concnro", 6, 0, 1, 1),
        ("emp_lic", "empleado", 0, 0, 0, 0),
        ("fases", "empleado", 0, 0, 0, 0),
        ("his_estructura", "estrnro", 0, 0, 0, 0),
        ("his_estructura", "ternro", 0, 0, 0, 0),
        ("ter_doc", "ternro", 2, 0, 0, 0),
        ("ter_doc", "tidnro", 2, 0, 2, 1),
        ("tercero", "nacionalnro", 1, 1, 0, 0),
    ]


def test_hidden_signs_flags_only_net_totals_with_unexpected_sign(result_of):
    incomes = [(1, 1, 100), (1, 1, -40), (2, 1, -30), (3, 1, 5), (3, 1, -5)]
    assert result_of(
        "audit_hidden_signs",
        batch_proceso=[make_request_row(1, "10")],
        confrep=[INCOME_RULE, (186, 28, "AC", 2, None)],
        cabliq=[(employee_id, 10, employee_id) for employee_id in (1, 2, 3)],
        acu_liq=[*incomes, (1, 2, -9), (2, 2, -9), (3, 2, 4)],
    ) == [(1, 2, 10, 1, -30, 30), (1, 3, 28, -1, 4, 4)]


def test_pay_outside_employment(result_of):
    """Employee 1 is hired after the period, 2 has left, 3 is rehired, 4 leaves within it, and 5's exit is reversed."""
    assert result_of(
        "audit_pay_outside_employment",
        proceso=[(10, 1, *MARCH), (11, 1, None, "2024-03-31")],
        confrep=[INCOME_RULE],
        fases=[
            (1, "2024-04-01"),
            (3, "2024-03-31"),
            *((employee_id, "2020-01-01") for employee_id in (2, 3, 4, 5)),
        ],
        bajas=[
            *[
                (2, None, "2024-01-31"),
                (2, None, "2024-02-29"),
                (3, None, "2024-02-29"),
            ],
            *[(4, None, "2024-03-01"), (5, "2024-02-02", "2024-02-01")],
        ],
        cabliq=[
            *((employee_id, 10, employee_id) for employee_id in range(1, 6)),
            (6, 11, 1),
        ],
        acu_liq=[(2, 1, -7)] * 2,
    ) == [
        (1, 1, 10, "not_hired", None, None, 0),
        (2, 2, 10, "after_exit", date(2020, 1, 1), date(2024, 2, 29), -14),
    ]


def test_write_timeline_quarantines_invalid_assignments(spark, tmp_path):
    rows = [
        (1, 50, 1, "2020-01-01", None),
        (2, 50, None, "2020-01-01", None),
        (3, 50, 1, "2020-01-02", "2020-01-01"),
    ]
    assert collect_sorted_rows(
        write_timeline(
            make_dataframe(spark, SCHEMAS["his_estructura"], rows), str(tmp_path)
        ),
        "ternro",
    ) == [(1,)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_df, "ternro", "defect") == [
        (2, "incomplete"),
        (3, "reversed"),
    ]
