"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payslate.crosscheck import load_crosscheck_sql
from payslate.sources.schemas import ALL_SCHEMAS, SCHEMAS
from payslate.sources.tables import PayrollTables


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples. Dates and timestamps may be ISO strings, and decimals may be plain numbers."""

    def convert(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            f.name: convert(value, f.type)
            for f, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema: str | StructType, rows) -> DataFrame:
    """Build a DataFrame from tuples, given a DDL string or ``StructType`` schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_to_tables(folder: Path, **rows_by_table) -> str:
    """Append one Parquet file to each named table in ``folder``. Missing tables are created, empty if given no rows."""
    for table, schema in ALL_SCHEMAS.items():
        path = Path(folder) / f"{table}.parquet"
        if table in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(table, [])),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def read_tables(folder: Path) -> dict[str, list[tuple]]:
    """Read all payroll tables of a small dataset into memory as lists of tuples."""
    return {
        table: _to_tuples(pq.read_table(folder / f"{table}.parquet"))
        for table in ALL_SCHEMAS
    }


def sixteen_tables(tables: PayrollTables) -> dict[str, DataFrame]:
    """Convert the twelve input tables to the sixteen-table schema of the source payroll database."""
    return {table: tables[table] for table in SCHEMAS if table != "catalogo"} | {
        "empleado": tables.persons.select("ternro", "terape", "terape2", "ternom"),
        "tercero": tables.persons.select("ternro", "tersex", "nacionalnro"),
        "concepto": tables.concepts,
        "estr_cod": tables.structure_codes,
        "tipodocu": tables.document_types,
        "nacionalidad": tables.nationalities,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the payroll tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, folder: Path | str, query_name: str, statements=None
) -> None:
    """Assert that ``df`` has the same columns and rows, including duplicates, as the named cross-check SQL query."""
    actual = df.toArrow()
    expected = run_sql(folder, (statements or load_crosscheck_sql())[query_name])
    assert [column.lower() for column in actual.column_names] == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3]
        == list(expected_rows - actual_rows)[:3]
        == []
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit():
    """Return a context manager that fails each ledger table load between writing its rows and its ledger entry."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path):
        if "/ledger/" in path:
            raise SimulatedCrash
        original_write(writer, path)

    return patch.object(DataFrameWriter, "parquet", write_or_crash)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(tuple(map(_to_hashable, row)) for row in _to_tuples(table))


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.9e}"
    return tuple(value) if isinstance(value, list) else value
