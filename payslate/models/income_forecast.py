"""Forecast next month's taxable income per employee, for budgeting contributions."""

from collections.abc import Mapping
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.dates import months_apart
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint

MONTHS_PER_YEAR = 12
# When estimating an employee's current pay level, each income is weighted by this value divided by its age in months.
_LATEST_WEIGHT = 1_200


def forecast_incomes(history: DataFrame) -> DataFrame:
    """Return each employee's ``previous`` income and ``forecast`` for month 0, given ``ternro, months_back, income``.

    Log income is modelled as an employee pay level plus a month effect shared by all employees, which captures
    seasonal bonuses and general raises. Both are medians, making them robust to data entry errors, back pay and
    partial months. The level uses the employee's full history, weighted towards recent months. Each group holds only
    one employee's months, except for the month effects, which use an approximate percentile.
    """
    employee_window = Window.partitionBy("ternro")
    log_incomes = history.withColumn(
        "log_income", F.log(F.col("income").cast("double"))
    )
    effects = dict(
        log_incomes.withColumn(
            "deviation",
            F.col("log_income") - F.median("log_income").over(employee_window),
        )
        .groupBy("months_back")
        .agg(F.percentile_approx("deviation", 0.5))
        .collect()
    )
    effects[0] = _forecast_month_effect(effects)
    effect_map = F.map_from_arrays(F.lit(list(effects)), F.lit(list(effects.values())))
    weight = F.ceil(_LATEST_WEIGHT / F.col("months_back"))
    level = F.percentile(
        F.col("log_income") - effect_map[F.col("months_back")], 0.5, weight
    )
    previous = F.min_by("income", "months_back").alias("previous")
    return log_incomes.groupBy("ternro").agg(
        previous, F.exp(level + effects[0]).alias("forecast")
    )


def _forecast_month_effect(effects: Mapping[int, float]) -> float:
    """Return the effect of the same month last year plus the median year-over-year change.

    If that month is missing, fall back to the median of the latest three months.
    """
    yoy_changes = [
        effect - effects[lag + MONTHS_PER_YEAR]
        for lag, effect in effects.items()
        if lag + MONTHS_PER_YEAR in effects
    ]
    if MONTHS_PER_YEAR in effects:
        return effects[MONTHS_PER_YEAR] + median(yoy_changes or [0.0])
    return median([effects[lag] for lag in sorted(effects)[:3]] or [0.0])


def backtest_latest_month(incomes: DataFrame) -> DataFrame:
    """Forecast the latest month of ``ternro, month, income`` from earlier months and join the actual incomes."""
    incomes = checkpoint(incomes)
    target_month = F.lit(incomes.agg(F.max("month")).first()[0]).cast("date")
    history = incomes.select(
        "ternro", months_apart(target_month, "month").alias("months_back"), "income"
    )
    actuals = history.filter("months_back = 0").selectExpr("ternro", "income AS actual")
    forecasts = forecast_incomes(history.filter("months_back > 0"))
    return forecasts.join(actuals, "ternro").select(
        "ternro", "previous", "actual", "forecast"
    )


def forecast_taxable_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's taxable income forecast, backtested on the latest month."""
    return backtest_latest_month(
        Payroll.in_folder(spark, folder).incomes(["ternro", "month"])
    )
