"""Tests for payroll analytics against hand-calculated expected rows."""

from datetime import date

import pytest

from tests.payrolls import make_catalogue_rows, make_request_row

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)


@pytest.fixture
def winter():
    """Employee 1 is paid in December, January and March, 2 is hired and paid twice in January, 3 joins in March."""
    period_ends = ["2023-12-31", "2024-01-31", "2024-02-29", "2024-03-31"]
    return {
        "proceso": [
            (run_id, 1, None, period_end)
            for run_id, period_end in enumerate(period_ends)
        ],
        "confrep": [(186, slot, "AC", slot, None) for slot in (10, 28, 29)]
        + [(186, 105, "TE", 50, None)],
        "catalogo": make_catalogue_rows(structures=[(1, "north"), (2, "south")]),
        "tercero": [
            (employee_id, None, None, None, sex, None)
            for employee_id, sex in [(1, -1), (2, None), (3, -1)]
        ],
        "fases": [
            (1, "2019-05-05"),
            (1, "2024-03-02"),
            (2, "2024-01-15"),
            (4, "2024-01-31"),
        ],
        "his_estructura": [
            (1, 50, 1, "2019-05-05", "2024-01-31"),
            (1, 50, 2, "2024-02-01", None),
        ],
        "cabliq": [
            (1, 0, 1),
            (2, 1, 1),
            (3, 3, 1),
            (4, 1, 2),
            (5, 1, 2),
            (6, 3, 3),
            (7, 2, None),
        ],
        "acu_liq": [
            *[
                (1, 10, 100),
                (2, 10, 120),
                (3, 10, 130),
                (4, 10, 40),
                (5, 10, -100),
                (6, 10, 60),
                (7, 10, 999),
            ],
            *[(1, 28, -10), (2, 28, 0), (3, 28, -13), (3, 29, 2)],
        ],
    }


def test_cost_centre_rollup(result_of, winter):
    assert result_of("cost_centre_rollup", **winter) == [
        (0, 1, None, JAN, 2, 1, -60, 0),
        (0, 1, None, MAR, 1, 1, 60, 0),
        (0, 1, "north", DEC, 1, 1, 100, 0),
        (0, 1, "north", JAN, 1, 1, 120, 0),
        (0, 1, "south", MAR, 1, 1, 130, 2),
        (1, 1, None, None, 3, 2, 0, 0),
        (1, 1, "north", None, 2, 1, 220, 0),
        (1, 1, "south", None, 1, 1, 130, 2),
        (2, 1, None, None, 6, 3, 350, 2),
        (3, None, None, None, 6, 3, 350, 2),
    ]


def test_contribution_history(result_of, winter):
    assert result_of("employee_contribution_history", **winter) == [
        (1, DEC, 100, 10, None, 100, 10),
        (1, JAN, 120, 0, 20, 120, 0),
        (1, MAR, 130, 13, None, 250, 13),
        (2, JAN, 60, 0, None, 60, 0),
        (3, MAR, 60, 0, None, 60, 0),
    ]


def test_contribution_gaps(result_of, winter):
    assert result_of("contribution_gaps", **winter) == [(1, JAN, FEB, 2, 1)]


def test_headcount_movements(result_of, winter):
    assert result_of("headcount_movements", **winter) == [
        (1, DEC, 1, 1, 0, 0),
        (1, JAN, 2, 1, 0, 1),
        (1, FEB, 0, 0, 2, 0),
        (1, MAR, 2, 2, 0, 1),
    ]


def test_retention_keeps_rehires_in_first_cohort_and_counts_unpaid_hires(
    result_of, winter
):
    assert result_of("hire_cohort_retention", **winter) == [
        (JAN, 0, 2, 1, 0.5),
        (JAN, 1, 2, 0, 0),
        (JAN, 2, 2, 0, 0),
    ]


def test_pay_gap(result_of, winter):
    assert result_of("pay_gap_by_sex", **winter) == [
        (1, DEC, 1, 0, 100, None, None),
        (1, JAN, 1, 1, 120, 60, 0.5),
        (1, MAR, 2, 0, 95, None, None),
    ]


def test_top_earners_limits_to_ten_and_breaks_ties_by_lowest_id(result_of, winter):
    extra_employee_ids = range(11, 21)
    winter["cabliq"] += [
        (employee_id, 1, employee_id) for employee_id in extra_employee_ids
    ]
    winter["acu_liq"] += [(employee_id, 10, 13) for employee_id in extra_employee_ids]
    assert result_of("top_earners", **winter) == [
        (1, 2023, 1, 1, 100, 1),
        (1, 2024, 1, 1, 250, 0.5),
        (1, 2024, 2, 2, 60, 0.12),
        (1, 2024, 3, 3, 60, 0.12),
        *((1, 2024, rank, rank + 7, 13, 0.026) for rank in range(4, 11)),
    ]


LEAVES = [
    *[
        (1, "2023-12-30", "2024-01-02"),
        (1, "2023-12-30", "2024-01-02"),
        (1, "2024-01-01", "2024-01-01"),
    ],
    *[
        (1, "2024-01-03", "2024-01-04"),
        (1, "2024-01-06", "2024-01-06"),
        (1, "2024-03-09", "2024-03-01"),
    ],
    *[
        (2, None, "2024-01-20"),
        (3, "2020-01-01", None),
        (3, "2030-01-01", "2030-01-02"),
    ],
]


def test_leave_episodes(result_of):
    assert result_of("leave_episodes", emp_lic=LEAVES) == [
        (1, date(2023, 12, 30), date(2024, 1, 4), 6, 3),
        (1, date(2024, 1, 6), date(2024, 1, 6), 1, 1),
        (3, date(2020, 1, 1), None, None, 2),
    ]


def test_absence(result_of, winter):
    assert result_of("absence_by_company_month", **winter, emp_lic=LEAVES) == [
        (1, DEC, 1, 1, 2, 2 / 31),
        (1, JAN, 2, 1, 5, 5 / 62),
        (1, MAR, 2, 1, 31, 0.5),
    ]


def test_structure_transfers(result_of):
    assignments = [
        (1, 1, "2023-12-22"),
        (1, 2, "2024-01-01"),
        (1, 2, "2024-01-01"),
        (1, 2, "2024-01-05"),
    ]
    assignments += [
        (1, 1, "2024-01-09"),
        (1, 2, "2024-01-09"),
        (2, 1, "2024-01-01"),
        (2, None, "2024-02-01"),
    ]
    history = [
        (employee_id, 50, structure_id, start_date, None)
        for employee_id, structure_id, start_date in assignments
    ]
    assert result_of("structure_transfers", his_estructura=history) == [
        (50, 2024, 1, 2, 2, 1, 5),
        (50, 2024, 2, 1, 1, 1, 4),
    ]


def test_remittances_count_each_employee_once(result_of):
    assert result_of(
        "remittance_by_institution",
        batch_proceso=[make_request_row(1, "10,11")],
        confrep=[
            *((186, slot, "AC", slot, None) for slot in (28, 29, 70, 98)),
            (186, 26, "TE", 50, None),
        ],
        catalogo=make_catalogue_rows(structures=[(1, "afp "), (2, "AFP")]),
        his_estructura=[
            (employee_id, 50, employee_id, "2020-01-01", None) for employee_id in (1, 2)
        ],
        cabliq=[(1, 10, 1), (2, 11, 1), (3, 10, 2)],
        acu_liq=[
            (1, 28, -10),
            (2, 28, -5),
            (1, 29, 2),
            (3, 28, -7),
            (3, 70, -3),
            (3, 98, 0),
        ],
    ) == [(1, "health", None, 1, 3), (1, "pension", "AFP", 2, 24)]
