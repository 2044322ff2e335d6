"""Boundary-value tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from payslate.functions import dates, identity, line_rules, text
from payslate.operators.requests import route_report_variant
from payslate.operators.rules import resolve_constant_code
from tests.support import make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``function`` maps each key of ``cases`` (a scalar or tuple of ``types``) to its value."""

    def assert_cases(function, types, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_dataframe(
            spark,
            ", ".join(f"c{n} {type_name}" for n, type_name in enumerate(types.split())),
            inputs,
        )
        results = df.select(function(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (result for (result,) in results))) == cases

    return assert_cases


def test_integer_text(check):
    valid_cases = {
        "00100": 100,
        " +7 ": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
        "": 0,
        "  ": 0,
    }
    invalid_cases = dict.fromkeys(
        [None, "2147483648", "1.0", "1e3", "1 2", "+", "A1", "\t1", "1\n", "١"]
    )
    check(text.integer_text, "string", valid_cases | invalid_cases)


def test_plain_id(check):
    invalid_cases = dict.fromkeys([" 28", "028", "+28", "-0", "", "9" * 19])
    check(text.plain_id, "string", {"28": 28, "0": 0, "-5": -5, **invalid_cases})


def test_codes_sort_lexicographically_ignoring_case_and_trailing_spaces(check):
    cases = {
        ("9", "10"): "9",
        ("ips", "SIP"): "SIP",
        ("IPS ", "ips"): "ips",
        (None, ""): "",
        (None, None): None,
    }
    check(
        lambda a, b: F.greatest(text.code_sort_key(a), text.code_sort_key(b))["raw"],
        "string string",
        cases,
    )


def test_parses_timestamps(check):
    valid_cases = {
        " 1/3/2024 ": datetime(2024, 3, 1),
        "29/02/2024 8:05:59": datetime(2024, 2, 29, 8, 5, 59),
        "8/9/2024 0:00:00": datetime(2024, 9, 8),
    }
    out_of_range = [
        "29/02/2023",
        "1/13/2024",
        "0/1/2024",
        "1/1/0000",
        "1/1/2024 24:00:00",
        "1/1/2024 0:00:60",
    ]
    malformed = [
        "1/1/24",
        "2024-01-01",
        "1/1/2024 8:30",
        "1/1/2024  8:30:00",
        "1/1/2024\n",
        "",
        None,
    ]
    check(
        dates.parse_moment,
        "string",
        valid_cases | dict.fromkeys(out_of_range + malformed),
    )


def test_parses_month_first_timestamps(check):
    cases = {"3/1/2024": datetime(2024, 3, 1), "31/3/2024": None}
    check(lambda column: dates.parse_moment(column, day_first=False), "string", cases)


def test_format_period(check):
    check(dates.format_period, "date", {"2024-03-31": "32024", "2024-11-01": "112024"})
    check(
        lambda column: dates.format_period(column, padded=True),
        "date",
        {"2024-03-31": "032024"},
    )


def test_split_tax_id(check):
    # The tax IDs here and below are synthetic.
    cases = {
        "12.345.678-K": ["12.345.678", "K"],
        "1-2-3 ": ["1", " "],
        "123": [None, "3"],
        "": [None, ""],
    }
    check(
        lambda tax_id: F.array(*identity.split_tax_id(tax_id)),
        "string",
        {**cases, None: [None, None]},
    )


def test_check_character(check):
    check(
        identity.check_character,
        "string",
        {"12345678": "5", "11111111": "1", "6": "K", "0": "0", "9" * 12: "9"},
    )


def test_flags_treat_only_minus_one_as_true(check):
    check(identity.decode_sex, "int", {-1: "M", 1: "F", 0: "F", None: "F"})
    check(identity.flag_foreign_national, "int", {-1: 0, 1: 1, 0: 1, None: 1})


def test_route_report_variant(check):
    check(route_report_variant, "int", {1: 186, 2: 256, 3: 257, 0: 186, 9: 186})


def test_constant_code_falls_back_to_numeric_value(check):
    cases = {
        (3, None): "3",
        (3, ""): "3",
        (3, " "): "3",
        (3, "05 "): "05 ",
        (None, None): None,
    }
    check(resolve_constant_code, "int string", cases)


def test_allowance_bracket(check):
    check(
        line_rules.decode_allowance_bracket,
        "decimal(19,4)",
        {1: "A", 2: "B", 3: "C", 4: "D", 1.5: "D", None: "D"},
    )


def test_zero_fund_amount_takes_precedence_over_assigned_fund(check):
    cases = {(0, "08"): 0, (None, "08"): 8, (None, "n/a"): None, (None, None): None}
    check(line_rules.fallback_fund_code, "decimal(19,4) string", cases)
