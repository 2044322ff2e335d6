"""Referential integrity checks for null and orphaned foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.lookups import create_small_dataframe
from payslate.sources.tables import PayrollTables, scan_payroll_tables

# (child table, column) -> (parent table, column)
FOREIGN_KEYS = {
    ("cabliq", "pronro"): ("proceso", "pronro"),
    ("detliq", "cliqnro"): ("cabliq", "cliqnro"),
    ("acu_liq", "cliqnro"): ("cabliq", "cliqnro"),
    ("cabliq", "empleado"): ("tercero", "ternro"),
    ("fases", "empleado"): ("tercero", "ternro"),
    ("emp_lic", "empleado"): ("tercero", "ternro"),
    ("ter_doc", "ternro"): ("tercero", "ternro"),
    ("his_estructura", "ternro"): ("tercero", "ternro"),
    ("detliq", "concnro"): ("catalogo", "concnro"),
    ("his_estructura", "estrnro"): ("catalogo", "estrnro"),
    ("ter_doc", "tidnro"): ("catalogo", "tidnro"),
    ("tercero", "nacionalnro"): ("catalogo", "nacionalnro"),
}


def check_foreign_keys(tables: PayrollTables) -> DataFrame:
    """Count total rows, null ids, orphaned rows and distinct orphaned ids for each foreign key.

    All foreign keys are checked in a single join, after both sides have been reduced to their distinct ids.
    """
    parents = list(dict.fromkeys(FOREIGN_KEYS.values()))

    def select_ids(table: str, column: str, **tags: int) -> DataFrame:
        return tables[table].selectExpr(
            f"{column} AS id", *(f"{value} AS {tag}" for tag, value in tags.items())
        )

    child_ids = (
        select_ids(*child, link=index, target=parents.index(FOREIGN_KEYS[child]))
        for index, child in enumerate(FOREIGN_KEYS)
    )
    parent_ids = (
        select_ids(*parent, target=index) for index, parent in enumerate(parents)
    )
    is_orphan = F.isnotnull("id") & F.isnull("found")
    counts = (
        reduce(DataFrame.union, child_ids)
        .groupBy("id", "target", "link")
        .count()
        .join(
            reduce(DataFrame.union, parent_ids)
            .distinct()
            .withColumn("found", F.lit(True)),
            ["id", "target"],
            "left",
        )
        .groupBy("link")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.isnull("id"), F.col("count"))).alias("n_null"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("n_orphans"),
            F.count_if(is_orphan).alias("n_orphan_ids"),
        )
    )
    fk_rows = [(index, *child) for index, child in enumerate(FOREIGN_KEYS)]
    fk_lookup = create_small_dataframe(
        counts.sparkSession, fk_rows, "link int, table_name string, column_name string"
    )
    return fk_lookup.join(counts, "link", "left").drop("link").fillna(0)


def audit_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and orphaned ids for every foreign key that the declaration relies on."""
    return check_foreign_keys(scan_payroll_tables(spark, folder))
