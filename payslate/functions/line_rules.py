"""Business rules that derive a declaration line's fields from the employee's slot values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payslate.functions.text import canonical_code, integer_text

# Movement codes: regular payslip, hire during the period, termination, and leave of absence.
PLAIN, HIRE, EXIT, LEAVE = 0, 1, 2, 3

JOB_TITLE_LENGTH = 40


def is_first_line(movement: Column, hire_is_first_line: bool = False) -> Column:
    """Return whether a line is its payslip's main line. By default, a payslip with a hire has no main line."""
    return movement.isin(PLAIN, HIRE) if hire_is_first_line else movement == PLAIN


def classify_line(movement: Column, hire_is_first_line: bool = False) -> Column:
    """Return the line type: 0 for a main line and 1 for an additional line."""
    return F.when(is_first_line(movement, hire_is_first_line), 0).otherwise(1)


def mask_first_line_slots(
    amount: Column, movement: Column, hire_is_first_line: bool = False
) -> Column:
    """Return ``amount`` on main lines and null otherwise."""
    return F.when(is_first_line(movement, hire_is_first_line), amount)


def switch_leave_slots(
    regular_amount: Column, leave_amount: Column, movement: Column
) -> Column:
    """Return ``leave_amount`` on leave lines, even if it is null, and ``regular_amount`` on all other lines."""
    return F.when(movement == LEAVE, leave_amount).otherwise(regular_amount)


def default_missing_slots(value: Column, default: int | str | None) -> Column:
    """Fill a null slot value with the field's default, if it has one."""
    return value if default is None else F.coalesce(value, F.lit(default))


def decode_allowance_bracket(total: Column) -> Column:
    """Return the family allowance bracket: A, B or C for a total of exactly 1, 2 or 3, otherwise D."""
    return (
        F.when(total == 1, "A")
        .when(total == 2, "B")
        .when(total == 3, "C")
        .otherwise("D")
    )


def fallback_fund_code(amount: Column, code: Column) -> Column:
    """Return the pension fund from the payslips, even if 0, falling back to the assigned fund's code as an integer."""
    return F.coalesce(amount, integer_text(code))


def truncate_job_title(code: Column) -> Column:
    """Truncate the heavy-work job title to its field width."""
    return F.substring(code, 1, JOB_TITLE_LENGTH)


def is_unemployment_insured(
    regime: Column, income: Column, insured_regime: str
) -> Column:
    """Return whether a line has insurable income under the regime for which unemployment insurance is declared."""
    return (canonical_code(regime) == canonical_code(F.lit(insured_regime))) & (
        income != 0
    )


def gate_unemployment_insurance(
    amount: Column, is_insured: Column, movement: Column, include_leave: bool
) -> Column:
    """Return ``amount`` on insured lines and, if ``include_leave``, on all leave lines; otherwise null."""
    return F.when(
        is_insured | (movement == LEAVE) if include_leave else is_insured, amount
    )
