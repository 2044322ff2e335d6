"""Tests that jobs validate their inputs before writing and accept every supported input layout."""

import pytest

from payslate import build_declaration, scan_payroll_tables
from payslate.sources.schemas import SchemaError
from tests.payrolls import make_march_payroll
from tests.support import append_to_tables, collect_sorted_rows, sixteen_tables


@pytest.fixture
def march(spark, tmp_path):
    return scan_payroll_tables(
        spark, append_to_tables(tmp_path / "march", **make_march_payroll())
    )


def write_payroll_with_overrides(folder, payroll, **overrides):
    """Write ``payroll`` to ``folder``, replacing the named tables with the DataFrames in ``overrides``."""
    for table, df in overrides.items():
        df.write.parquet(str(folder / f"{table}.parquet"))
    return append_to_tables(
        folder,
        **{table: rows for table, rows in payroll.items() if table not in overrides},
    )


def test_missing_table_raises_and_empty_directory_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "fases.parquet").mkdir()
    tables = scan_payroll_tables(spark, str(tmp_path))
    assert collect_sorted_rows(tables.hires) == []
    with pytest.raises(SchemaError, match="there is no table cabliq"):
        tables.verify("fases", "cabliq")
