"""Extract the declarations' source facts as an audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from payslate.functions.money import grand_total
from payslate.operators.amounts import semi_join_facts
from payslate.plans.batches import Batches
from payslate.session import new_workspace_path
from payslate.sources.schemas import SCHEMAS
from payslate.sources.tables import table_path

_AMOUNT_COLUMNS = {"detliq": "dlimonto", "acu_liq": "almonto"}


def write_extract(batches: Batches, target: str) -> None:
    """Write the details and accumulators of the selected payslips, with their run id, as two new tables."""
    for table in _AMOUNT_COLUMNS:
        selected_facts = semi_join_facts(
            batches.tables[table], batches.selected.select("cliqnro", "pronro")
        )
        selected_facts.write.parquet(table_path(target, table))


def summarise_extract(spark: SparkSession, extract_path: str) -> DataFrame:
    """Return a stored extract's row count, payslip count and signed total per source table and run."""
    details, accumulators = (
        spark.read.schema(
            StructType([*SCHEMAS[table], StructField("pronro", LongType())])
        )
        .parquet(table_path(extract_path, table))
        .groupBy(F.lit(table).alias("source"), "pronro")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cliqnro").alias("n_payslips"),
            grand_total(amount_column).alias("amount"),
        )
        for table, amount_column in _AMOUNT_COLUMNS.items()
    )
    return details.union(accumulators)


def extract_declared_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts of every payslip that a valid request selects, and return the extract's control totals."""
    target = new_workspace_path(spark, "extract")
    write_extract(Batches.in_folder(spark, folder), target)
    return summarise_extract(spark, target)
