"""Configuration options for building a declaration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class DeclarationOptions:
    """Opt-in corrections to the legacy declaration logic.

    All are disabled by default so that the output stays consistent with previously filed declarations.

    Attributes:
        match_health_document: Populate ``NumFun`` with the employee's health contract number instead of ``'0'``.
        indemnity_own_slot: Populate ``AportIndem`` from slot 33 instead of reusing slot 24.
        full_leave_overlap: Also emit a line for a leave that spans the whole period.
        hire_is_first_line: Treat a hire line as its payslip's main line, so that it keeps the main-line amounts.
        totals_per_run: Aggregate amounts per run instead of repeating the batch total on every payslip.
        pad_period: Format periods with a zero-padded two-digit month.
        exit_lines: Add a line with movement code 2 for each exit in a payslip's period, from the ``bajas`` table.
        insured_regime: The pension regime for which unemployment insurance is declared.
    """

    match_health_document: bool = False
    indemnity_own_slot: bool = False
    full_leave_overlap: bool = False
    hire_is_first_line: bool = False
    totals_per_run: bool = False
    pad_period: bool = False
    exit_lines: bool = False
    insured_regime: str = "IPS"


DEFAULT_OPTIONS = DeclarationOptions()
CORRECTED = DeclarationOptions(
    match_health_document=True,
    indemnity_own_slot=True,
    full_leave_overlap=True,
    hire_is_first_line=True,
    totals_per_run=True,
    pad_period=True,
)
