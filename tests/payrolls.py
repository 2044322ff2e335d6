"""Builders for payroll test data. All names, tax IDs and corrupted strings are synthetic."""

from pathlib import Path

from payslate.sources.schemas import ALL_SCHEMAS, SCHEMAS
from tests.support import read_tables

MARCH = ("2024-03-01", "2024-03-31")


def make_march_payroll() -> dict[str, list[tuple]]:
    """Build a payroll of seven employees with identical payslips, each covering one declaration rule.

    Employee 1 is in the state regime and has a health contract, 2 is hired in March, 3 returns from leave, 4 is on
    leave all month, 5 is paid in two runs, 6 has no tax ID, and 7 appears only in the run listed by request 8.
    """
    payslips = [
        (1, 10, 1),
        (2, 10, 2),
        (3, 10, 3),
        (4, 10, 4),
        (5, 10, 5),
        (6, 11, 5),
        (7, 10, 6),
        (8, 12, 7),
    ]
    details = [
        (100, None, 30),
        (101, 6, None),
        (240, 7, None),
        (330, 9, None),
        (280, -120, None),
        (280, 20, None),
    ]
    rules = [
        *[
            (10, "AC", 1),
            (27, "AC", 1),
            (100, "AC", 1),
            (2027, "AC", 2),
            (2100, "AC", 2),
        ],
        *[
            (13, "CCO", 100),
            (24, "CO", 240),
            (28, "CO", 280),
            (33, "CO", 330),
            (101, "CO", 101),
        ],
        *[(11, "TE", 50), (96, "CTE", 2)],
    ]
    employee_ids = range(1, 8)
    return {
        "batch_proceso": [
            (7, "Demo@10,11@1@01/03/2024@31/03/2024@1"),
            (8, "Other run@12@1@01/03/2024@31/03/2024@1"),
            (9, "No payslips@99@1@01/04/2024@30/04/2024@1"),
            (20, "Bad date@10@1@01/03/2024@31/02/2024@1"),
            (21, None),
        ],
        "proceso": [(run_id, 5, *MARCH) for run_id in (10, 11, 12)],
        "confrep": [(186, *rule, None) for rule in rules],
        "catalogo": make_catalogue_rows(
            concepts=[
                (concept_id, f"{concept_id:05d}")
                for concept_id in (100, 101, 240, 280, 330)
            ],
            structures=[(1, "IPS"), (2, "AFP")],
            document_types=[(1, "RUT"), (21, "fun")],
            nationalities=[(1, -1), (2, 0)],
        ),
        "tercero": [
            (person_id, f"Surname{person_id}", None, f"Name{person_id}", -1, 1)
            for person_id in employee_ids
        ],
        "ter_doc": [
            (person_id, 1, f"1000000{person_id}-K")
            for person_id in employee_ids
            if person_id != 6
        ]
        + [(1, 21, "F1")],
        "fases": [(2, "2024-03-10")],
        "emp_lic": [(3, "2024-02-20", "2024-03-05"), (4, "2024-02-01", "2024-04-30")],
        "his_estructura": [
            (person_id, 50, 1 if person_id == 1 else 2, "2020-01-01", None)
            for person_id in employee_ids
        ],
        "cabliq": payslips,
        "detliq": [
            (payslip_id, *detail) for payslip_id, _, _ in payslips for detail in details
        ],
        "acu_liq": [
            (payslip_id, *subtotal)
            for payslip_id, _, _ in payslips
            for subtotal in [(1, 1000), (2, 400)]
        ],
    }


def make_request_row(
    batch_id: int, run_ids: str, end: str = "31/03/2024", payroll_type: int = 1
) -> tuple:
    """Build a ``batch_proceso`` row requesting the given runs for company 1, starting on 1 March 2024."""
    return batch_id, f"Demo@{run_ids}@1@01/03/2024@{end}@{payroll_type}"


def make_catalogue_rows(
    concepts=(), structures=(), document_types=(), nationalities=()
) -> list[tuple]:
    """Combine the four code lists into ``catalogo`` rows, padding unused columns with nulls."""
    code_lists = (concepts, structures, document_types, nationalities)
    null_pair = (None, None)
    return [
        null_pair * index + pair + null_pair * (3 - index)
        for index, pairs in enumerate(code_lists)
        for pair in pairs
    ]


def append_rows(tables: dict[str, list[tuple]], **extra_rows) -> dict[str, list[tuple]]:
    """Return a copy of ``tables`` with ``extra_rows`` appended to the named tables."""
    return {
        table: [*tables.get(table, []), *extra_rows.get(table, [])]
        for table in tables | extra_rows
    }


def make_amendment_row(
    amendment_id: int, timestamp: str | None, table: str, action: str | None, row: tuple
) -> tuple:
    """Build a ``novedad`` change record that inserts ``row`` into ``table`` or deletes it."""
    values_by_column = dict(zip(SCHEMAS[table].names, row, strict=True))
    return (
        amendment_id,
        timestamp,
        table,
        action,
        *(values_by_column.get(name) for name in ALL_SCHEMAS["novedad"].names[4:]),
    )


def make_edge_case_payroll(sample_dir: Path) -> dict[str, list[tuple]]:
    """Extend a sample payroll with duplicates, nulls in every nullable column, and boundary cases for every rule."""
    tables = read_tables(sample_dir)
    for table in (
        "confrep",
        "ter_doc",
        "fases",
        "emp_lic",
        "his_estructura",
        "detliq",
        "acu_liq",
        "bajas",
    ):
        sampled_rows = tables[table][::7]
        rows_with_nulls = [
            (*row[: n % len(row)], None, *row[n % len(row) + 1 :])
            for n, row in enumerate(sampled_rows)
        ]
        tables[table] += sampled_rows[::3] + rows_with_nulls
    tables["catalogo"] += tables["catalogo"][::5]

    base_id, duplicate_id, typo_id, no_document_id, unknown_id = range(900_001, 900_006)
    runs = [
        (9001, 1, "2024-09-01", "2024-09-30"),
        (9002, 1, "2024-07-10", "2024-09-08"),
        (9003, None, "2024-09-30", "2024-09-01"),
        (9004, 2, None, "2024-09-30"),
        (-5, 2, "2024-09-01", None),
    ]
    employee_ids = (base_id, duplicate_id, typo_id, no_document_id, unknown_id, None)
    pairs = [
        (run_id, person_id)
        for run_id in (9001, 9001, 9002, 9003, 9004, -5, 9009, None)
        for person_id in employee_ids
    ]
    payslips = [(5_000_000 + index, *pair) for index, pair in enumerate(pairs)]
    details = [
        (9101, "1000.0001", 1),
        (9102, -250, "0.5"),
        (9103, 3, None),
        (9104, 5, 5),
        (9101, None, None),
    ]
    return append_rows(
        tables,
        batch_proceso=[
            (
                90_001,
                ' Edge; "one" @9001,9002, 9003,09004,9001,,x,-5@ +01 @ 1/9/2024 @8/9/2024 0:00:00@',
            ),
            (
                90_002,
                "Last second@9001,9002@1@01/09/2024 8:30:00@08/09/2024 23:59:59@3",
            ),
            (90_003, "Too large@9001@2147483648@1/9/2024@30/9/2024@1"),
            (90_004, "No such hour@9001@1@1/9/2024@30/9/2024 24:00:00@1"),
            (90_005, "Again@9001,9003,9004,9009,-5,375,383@1@1/9/2024@8/9/2024@0"),
        ],
        proceso=runs,
        confrep=[
            *[(186, 10, "co ", 77001, None)] * 2,
            (186, 10, "PCO", 77001, None),
            (186, 18, "CCO", 77001, None),
            (186, 26, "TE", 900, None),
            (186, 11, "TE", 900, None),
            (257, 26, "CTE", 7, "  "),
            (257, 37, "CTE", None, None),
        ],
        catalogo=make_catalogue_rows(
            concepts=[
                (9101, " +077001 "),
                (9102, "77001"),
                (9103, "77001.0"),
                (9104, "   "),
            ],
            structures=[
                (9201, "ips "),
                (9201, "IPS"),
                (9202, "9"),
                (9202, "10"),
                (9203, None),
            ],
            document_types=[(9301, "FUN  ")],
        ),
        tercero=[
            (base_id, ' O"Díaz; ', "", "Ana\r\nMaría", None, None),
            (duplicate_id, 'o"díaz;', None, "ana\r\nmaría ", 1, 999),
            (typo_id, 'O"Diaz;', " ", "Ana\r\nMaría", -1, 1),
            (no_document_id, None, "\\N", "", 0, 2),
        ],
        ter_doc=[
            *[
                (base_id, 1, "12.345.678-5"),
                (base_id, 1, "123456785"),
                (duplicate_id, 1, "1-2-k "),
                (duplicate_id, 1, None),
                (typo_id, 1, ""),
            ],
            *[
                (base_id, 9301, "a-1"),
                (base_id, 21, "B2"),
                (duplicate_id, 9301, "A1"),
                (duplicate_id, 2, "00-0"),
                (typo_id, 2, "000"),
            ],
        ],
        fases=[
            (base_id, "2024-09-30"),
            (base_id, "2024-09-08"),
            (duplicate_id, "2024-10-01"),
            (typo_id, "2024-07-10"),
        ],
        emp_lic=[
            *[
                (base_id, "2024-07-15", "2024-09-02"),
                (base_id, "2024-09-20", "2024-07-20"),
                (base_id, None, "2024-09-01"),
            ],
            *[
                (duplicate_id, "2024-07-01", None),
                (duplicate_id, "2024-08-31", "2024-10-01"),
                (duplicate_id, "2024-09-30", None),
            ],
            *[
                (typo_id, "2024-07-09", "2024-07-10"),
                (typo_id, "2024-07-11", "2024-09-09"),
                (typo_id, None, None),
            ],
        ],
        his_estructura=[
            (base_id, 900, 9201, "2024-01-01", "2024-09-08"),
            (base_id, 900, 9202, "2024-09-08", None),
            (duplicate_id, 900, 9203, "2024-01-01", None),
            (duplicate_id, 900, 9299, "2024-02-01", "2024-11-30"),
            (typo_id, 900, 9202, "2024-09-09", "2024-09-01"),
            (typo_id, 900, 9202, "2101-01-01", None),
        ],
        bajas=[
            *[
                (base_id, None, "2024-09-08"),
                (base_id, "2024-09-08", "2024-09-08"),
                (base_id, None, "2024-09-30"),
            ],
            *[
                (duplicate_id, "2024-10-01", "2024-09-15"),
                (typo_id, "2024-07-10", "2024-08-31"),
                (None, None, "2024-09-15"),
            ],
        ],
        novedad=[
            make_amendment_row(
                8_000_001, "2025-01-02 08:00", "acu_liq", "remove", (5_000_000, 1, -700)
            ),
            *[
                make_amendment_row(
                    8_000_002,
                    "2025-01-01 08:00",
                    "acu_liq",
                    "add",
                    (5_000_000, 1, -700),
                )
            ]
            * 2,
            make_amendment_row(
                8_000_003, "2025-01-02 08:00", "acu_liq", "add", (5_000_000, 1, -700)
            ),
            make_amendment_row(
                8_000_004,
                "2025-01-03 08:00",
                "detliq",
                "remove",
                (5_000_001, 9101, None, None),
            ),
            make_amendment_row(
                8_000_005,
                "2025-01-03 08:00",
                "emp_lic",
                "remove",
                (duplicate_id, "2024-09-30", None),
            ),
            make_amendment_row(8_000_006, None, "acu_liq", "add", (5_000_002, 1, 5)),
            make_amendment_row(
                8_000_007, "2025-01-04 08:00", "acu_liq", None, (5_000_002, 1, 5)
            ),
        ],
        cabliq=payslips,
        detliq=[
            (payslip_id, *detail) for payslip_id, _, _ in payslips for detail in details
        ],
        acu_liq=[
            (payslip_id, accumulator_id, -700)
            for payslip_id, _, _ in payslips
            for accumulator_id in (1, 7, 8)
        ],
    )
