"""Headcount, turnover and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.dates import truncate_to_month, months_apart
from payslate.operators.lookups import broadcast_if_small
from payslate.plans.payroll import Payroll


def compute_staff_movements(payroll: Payroll) -> DataFrame:
    """Compute headcount, joiners, leavers and new hires (joiners hired that month) per company and month."""
    employee_window = Window.partitionBy("ternro", "empnro").orderBy("month")
    is_retained = (
        F.lag("month").over(employee_window).eqNullSafe(F.add_months("month", -1))
    )
    hire_months = payroll.tables.hires.select(
        "ternro", truncate_to_month("altfec").alias("month"), F.lit(True).alias("hired")
    )
    monthly_counts = broadcast_if_small(
        payroll.staff.withColumn("joined", ~is_retained)
        .join(hire_months.distinct(), ["ternro", "month"], "left")
        .groupBy("empnro", "month")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if("joined").alias("joiners"),
            F.count_if(F.col("joined") & F.col("hired")).alias("hires"),
        )
    )
    opening_headcount = monthly_counts.select(
        "empnro",
        F.add_months("month", 1).alias("month"),
        F.col("headcount").alias("before"),
    )
    return (
        monthly_counts.unionByName(opening_headcount, allowMissingColumns=True)
        .filter(F.col("month") <= monthly_counts.agg(F.max("month")).scalar())
        .groupBy("empnro", "month")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("before", "headcount", "joiners", "hires")
            )
        )
        .selectExpr(
            "empnro",
            "month",
            "headcount",
            "joiners",
            "before + joiners - headcount AS leavers",
            "hires",
        )
    )


def compute_cohort_retention(payroll: Payroll) -> DataFrame:
    """Compute the share of each cohort of first-time hires paid in the hire month and every later month on record."""
    first_month, last_month = (
        F.lit(month).cast("date") for month in payroll.month_span
    )
    cohort_members = (
        payroll.tables.hires.dropna()
        .groupBy("ternro")
        .agg(truncate_to_month(F.min("altfec")).alias("cohort"))
        .filter(F.col("cohort").between(first_month, last_month))
    )
    paid_counts = (
        payroll.dated_payslips.select("ternro", "month")
        .distinct()
        .join(cohort_members, "ternro")
        .groupBy("cohort", months_apart("month", "cohort").alias("months_after"))
        .agg(F.count("*").alias("n_paid"))
    )
    return (
        cohort_members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "months_after",
            F.explode(F.sequence(F.lit(0), months_apart(last_month, "cohort"))),
        )
        .join(paid_counts, ["cohort", "months_after"], "left")
        .fillna(0, subset=["n_paid"])
        .withColumn("retention", F.col("n_paid") / F.col("cohort_size"))
    )


def headcount_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly headcount, joiners and leavers per company. Declarations do not show these exits."""
    return compute_staff_movements(Payroll.in_folder(spark, folder))


def hire_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each monthly hire cohort that is still paid in later months."""
    return compute_cohort_retention(Payroll.in_folder(spark, folder))
