"""Payslate: social-security contribution declarations from payroll data, on Apache Spark."""

from payslate.plans.batches import Batches
from payslate.plans.declaration import build_declaration, build_section
from payslate.plans.options import CORRECTED, DeclarationOptions
from payslate.plans.payroll import Payroll
from payslate.session import build_session
from payslate.sources.tables import (
    PayrollTables,
    scan_catalog_tables,
    scan_payroll_tables,
)

__all__ = [
    "CORRECTED",
    "Batches",
    "DeclarationOptions",
    "Payroll",
    "PayrollTables",
    "build_declaration",
    "build_section",
    "build_session",
    "scan_catalog_tables",
    "scan_payroll_tables",
]
