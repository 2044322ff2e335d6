"""Ingest the payroll tables: validate them, copy them unchanged and publish them atomically."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.session import new_workspace_path, run_concurrently
from payslate.sources.files import glob_paths, generate_load_name
from payslate.sources.schemas import PRIMARY_KEYS, SCHEMAS
from payslate.sources.tables import PayrollTables, scan_payroll_tables, table_path

_PROFILE_TABLE = "profile"
_MAX_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


def load_tables(spark: SparkSession, tables: PayrollTables, target: str) -> str:
    """Validate ``tables``, copy all twelve to a new folder under ``target`` and return its path.

    The profile is written last and acts as the commit marker for :func:`get_latest_load_path`.
    A failed load therefore leaves the previous tables in use.
    """
    source_dfs = {table: tables[table] for table in SCHEMAS}
    check_keys(tables)
    folder = f"{target}/load={generate_load_name(spark, target)}"
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, table_path(folder, table))
            for table, df in source_dfs.items()
        ],
    )
    loaded_tables = PayrollTables(
        lambda table: spark.read.schema(source_dfs[table].schema).parquet(
            table_path(folder, table)
        )
    )
    profile_tables(loaded_tables).coalesce(1).write.parquet(
        table_path(folder, _PROFILE_TABLE)
    )
    return folder


def get_latest_load_path(spark: SparkSession, target: str) -> str:
    """Return the path of the latest completed load, which any job can use as its source."""
    profile_paths = glob_paths(
        spark, table_path(f"{target}/load=*", _PROFILE_TABLE) + "/part-*"
    )
    if not profile_paths:
        raise FileNotFoundError(f"{target} holds no finished load")
    return profile_paths[-1].rsplit("/", 2)[0]


def check_keys(tables: PayrollTables) -> None:
    """Raise ``KeyViolationError``, with examples, if any primary key is null or duplicated."""
    violations = (
        tables[table]
        .groupBy(F.col(key).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .filter("value IS NULL OR n_rows > 1")
        .select(
            F.format_string(
                f"{table}.{key} is %s in %d row(s)", "value", "n_rows"
            ).alias("violation")
        )
        for table, key in PRIMARY_KEYS.items()
    )
    if examples := reduce(DataFrame.union, violations).take(_MAX_EXAMPLES):
        raise KeyViolationError("; ".join(example.violation for example in examples))


def profile_tables(tables: PayrollTables) -> DataFrame:
    """Return row and null counts for every column of the twelve tables."""

    def profile_table(table: str) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count({name})" for name in SCHEMAS[table].names
        )
        return tables[table].selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS n_rows",
            f"map({null_counts_sql}) AS nulls",
        )

    return (
        reduce(DataFrame.union, map(profile_table, SCHEMAS))
        .select(
            "table_name", "n_rows", F.explode("nulls").alias("column_name", "n_nulls")
        )
        .select("table_name", "column_name", "n_rows", "n_nulls")
    )


def load_payroll_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the schemas and keys of all input tables, copy the tables and return a profile of the loaded data."""
    load_path = load_tables(
        spark, scan_payroll_tables(spark, folder), new_workspace_path(spark, "tables")
    )
    return spark.read.parquet(table_path(load_path, _PROFILE_TABLE))
