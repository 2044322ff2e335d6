"""Absence reports that merge overlapping leaves to avoid double counting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.dates import count_days_inclusive, truncate_to_month
from payslate.plans.payroll import Payroll
from payslate.sources.tables import scan_payroll_tables


def merge_leave_episodes(leaves: DataFrame) -> DataFrame:
    """Merge each employee's overlapping and adjacent leaves into episodes. Open-ended episodes have a null end date.

    Leaves are pre-aggregated by employee and start date, so window partitions hold at most one row per calendar day.
    """
    leaves_by_start = (
        leaves.dropna(subset=["ternro", "elfechadesde"])
        .filter("elfechahasta IS NULL OR elfechahasta >= elfechadesde")
        .groupBy("ternro", "elfechadesde")
        .agg(
            F.max(F.coalesce("elfechahasta", F.lit(date.max))).alias("reach"),
            F.bool_or(F.isnull("elfechahasta")).alias("is_open"),
            F.count_distinct(F.struct("elfechahasta")).alias("n_leaves"),
        )
    )
    employee_window = Window.partitionBy("ternro").orderBy("elfechadesde")
    previous_max_end = F.max("reach").over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        leaves_by_start.withColumn(
            "after_break", F.datediff("elfechadesde", previous_max_end) > 1
        )
        .withColumn("episode", F.count_if("after_break").over(employee_window))
        .groupBy("ternro", "episode")
        .agg(
            F.min("elfechadesde").alias("episode_start"),
            F.when(~F.bool_or("is_open"), F.max("reach")).alias("episode_end"),
            F.sum("n_leaves").alias("n_leaves"),
        )
        .withColumn("n_days", count_days_inclusive("episode_start", "episode_end"))
        .select("ternro", "episode_start", "episode_end", "n_days", "n_leaves")
    )


def compute_absence_rates(payroll: Payroll) -> DataFrame:
    """Compute calendar days on leave and their share of total employee-days per company and month."""
    first_month, last_month = (
        F.lit(month).cast("date") for month in payroll.month_span
    )
    from_month = F.greatest(truncate_to_month("episode_start"), first_month)
    to_month = F.least(truncate_to_month("episode_end"), last_month)
    month_end = F.last_day("month")
    overlap_days = count_days_inclusive(
        F.greatest("episode_start", "month"), F.least("episode_end", month_end)
    )
    monthly_absences = (
        merge_leave_episodes(payroll.tables.leaves)
        .filter(from_month <= to_month)
        .withColumn(
            "month",
            F.explode(F.sequence(from_month, to_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("ternro", "month")
        .agg(F.sum(overlap_days).alias("days"))
    )
    return (
        payroll.staff.join(monthly_absences, ["ternro", "month"], "left")
        .groupBy("empnro", "month")
        .agg(
            F.count("*").alias("n_staff"),
            F.count("days").alias("n_absent"),
            F.coalesce(F.sum("days"), F.lit(0)).alias("leave_days"),
        )
        .withColumn(
            "absence_rate",
            F.col("leave_days") / (F.col("n_staff") * F.dayofmonth(month_end)),
        )
    )


def leave_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each employee's continuous episodes of absence."""
    return merge_leave_episodes(
        scan_payroll_tables(spark, folder).leaves
    ).withColumnRenamed("ternro", "empleado")


def absence_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report leave days and the absence rate per company and month."""
    return compute_absence_rates(Payroll.in_folder(spark, folder))
