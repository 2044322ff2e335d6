"""A monthly pay index that controls for changes in workforce composition."""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.operators.lookups import create_small_dataframe
from payslate.plans.payroll import Payroll


def fit_pay_index(incomes: DataFrame, months: list[date]) -> DataFrame:
    """Fit employee and month fixed effects to log income by least squares, with the earliest month as the index base.

    ``incomes`` has one row per ``ternro`` and ``month``, and ``months`` lists every month that can occur. An
    employee's effect is the mean of their residuals, so demeaning eliminates it. That leaves one normal equation per
    month. Spark aggregates the coefficients in a single pass, and the system is solved exactly, without iterating
    over the data. Months not connected to the base month by a chain of shared employees get a null index.
    """
    employee_window = Window.partitionBy("ternro")
    log_income = F.log(F.col("income").cast("double"))
    month_weights = F.transform(
        F.lit(months).cast("array<date>"),
        lambda month: F.array_contains("paid", month).cast("double") / F.size("paid"),
    )
    equations = (
        incomes.select(
            "month",
            (log_income - F.avg(log_income).over(employee_window)).alias("deviation"),
            F.sort_array(F.collect_list("month").over(employee_window)).alias("paid"),
        )
        .groupBy("month", "paid")
        .agg(F.count("*").alias("n_employees"), F.sum("deviation").alias("deviation"))
        .groupBy("month")
        .agg(
            F.sum("n_employees").alias("n_employees"),
            F.sum("deviation").alias("deviation"),
            vector_to_array(
                Summarizer.sum(array_to_vector(month_weights), F.col("n_employees"))
            ).alias("overlap"),
        )
        .collect()
    )
    equations.sort(key=lambda equation: equation.month)
    rows = []
    if equations:
        overlap = np.array([row.overlap for row in equations])[
            :, [months.index(row.month) for row in equations]
        ]
        effects = _solve_month_effects(
            overlap, np.array([row.deviation for row in equations])
        )
        rows = [
            (
                row.month,
                row.n_employees,
                None if np.isnan(effect) else 100 * np.exp(effect),
            )
            for row, effect in zip(equations, effects)
        ]
    return create_small_dataframe(
        incomes.sparkSession, rows, "month date, n_employees bigint, pay_index double"
    )


def _solve_month_effects(overlap: np.ndarray, deviations: np.ndarray) -> np.ndarray:
    """Solve the normal equations with the first month's effect fixed at 0. Months not connected to it get NaN."""
    connected = overlap[0] > 0
    while (reachable := (overlap[connected] > 0).any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]
    coefficients = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        coefficients[np.ix_(free_idx, free_idx)], deviations[free_idx]
    )
    return effects


def constant_staff_pay_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the composition-adjusted monthly index of taxable income (earliest month = 100)."""
    payroll = Payroll.in_folder(spark, folder)
    months = payroll.runs.agg(F.collect_set("month")).first()[0]
    return fit_pay_index(payroll.incomes(["ternro", "month"]), months)
