"""Queries for each step from payslip selection to line numbering, across all valid requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.line_rules import classify_line
from payslate.operators import lines
from payslate.plans.batches import Batches
from payslate.plans.declaration import LINE_KEYS, build_declaration_lines


def select_request_payslips(spark: SparkSession, folder: str) -> DataFrame:
    """Select the payslips in each request's run list. The request's company and dates are not used as filters."""
    return Batches.in_folder(spark, folder).payslips.selectExpr(
        "bpronro", "cliqnro", "pronro", "ternro AS empleado"
    )


def report_movement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one plain or hire line per payslip, plus one line per leave clipped to the run's period."""
    line_type = classify_line(F.col("codmovper")).alias("tipodelinea")
    date_cols = (F.col(name).cast("date") for name in ("fechadesde", "fechahasta"))
    return (
        Batches.in_folder(spark, folder)
        .lines()
        .select(*LINE_KEYS, "pronro", "empnro", line_type, *date_cols)
    )


def number_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number each batch's rows consecutively from 1, ordered by employee, run, movement and payslip."""
    sort_keys = ["ternro", "pronro", "codmovper", "cliqnro"]
    report_lines = build_declaration_lines(Batches.in_folder(spark, folder)).select(
        "bpronro", *sort_keys
    )
    return lines.number_report_lines(report_lines).select(
        "bpronro", "num_linea", *sort_keys
    )
