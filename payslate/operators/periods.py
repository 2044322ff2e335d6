"""Match hires and leaves to payroll periods.

Joining an employee's payslips to their leaves and filtering on dates costs payslips x leaves for that employee.
Instead, each hire or leave is first tagged with the few distinct periods it falls in, using an equi-join on the
calendar month. Payslips then join on (employee, period), with no post-join filter needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.dates import truncate_to_month
from payslate.operators.lookups import broadcast_if_small

PERIOD_KEYS = ["profecini", "profecfin"]
EMPLOYEE_PERIOD_KEYS = ["ternro", *PERIOD_KEYS]


def build_period_calendar(runs: DataFrame) -> DataFrame:
    """Return one row per distinct run period and ``period_month`` it overlaps. Null or reversed periods are dropped."""
    periods = runs.filter("profecini <= profecfin").select(*PERIOD_KEYS).distinct()
    months = F.sequence(
        truncate_to_month("profecini"),
        truncate_to_month("profecfin"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return broadcast_if_small(periods.withColumn("period_month", F.explode(months)))


def join_hires_to_periods(hires: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each employee's earliest hire date ``altfec`` in every period that contains one."""
    joined = hires.withColumn("period_month", truncate_to_month("altfec")).join(
        calendar, "period_month"
    )
    return (
        joined.filter(_in_period("altfec"))
        .groupBy(*EMPLOYEE_PERIOD_KEYS)
        .agg(F.min("altfec").alias("altfec"))
    )


def is_valid_exit() -> Column:
    """Check that a ``bajas`` row has an employee and an exit date that is not before its hire date, if any."""
    return (
        F.isnotnull("ternro")
        & F.isnotnull("bajfec")
        & (F.isnull("altfec") | (F.col("altfec") <= F.col("bajfec")))
    )


def join_exits_to_periods(exits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per employee, distinct exit date ``bajfec`` and period that contains it."""
    exit_dates = exits.filter(is_valid_exit()).select("ternro", "bajfec").distinct()
    joined = exit_dates.withColumn("period_month", truncate_to_month("bajfec")).join(
        calendar, "period_month"
    )
    return joined.filter(_in_period("bajfec")).drop("period_month")


def join_leaves_to_periods(leaves: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per leave and period that contains its start or end date. Leaves are not merged or corrected."""
    months = F.array_distinct(
        F.array(truncate_to_month("elfechadesde"), truncate_to_month("elfechahasta"))
    )
    joined = leaves.withColumn("period_month", F.explode(months)).join(
        calendar, "period_month"
    )
    # A multi-month period can match on both dates; prefer the start date to avoid duplicates.
    match_date = F.coalesce(
        *(
            F.when(_in_period(date_col), F.col(date_col))
            for date_col in ("elfechadesde", "elfechahasta")
        )
    )
    return joined.filter(truncate_to_month(match_date) == F.col("period_month")).drop(
        "period_month"
    )


def join_spanning_leaves_to_periods(
    leaves: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per leave and period it spans: the leave starts before it, and ends after it or is open-ended."""
    period_starts = calendar.filter(
        F.col("period_month") == truncate_to_month("profecini")
    )
    # An open-ended leave has no last month, so match leaves against the months in which a period starts.
    start_months = F.lit(
        period_starts.agg(F.collect_set("period_month")).first()[0]
    ).cast("array<date>")
    start = F.col("elfechadesde")
    end = F.col("elfechahasta")
    covered_months = F.filter(
        start_months,
        lambda month: (month >= truncate_to_month(start))
        & (end.isNull() | (month < end)),
    )
    joined = leaves.withColumn("period_month", F.explode(covered_months)).join(
        period_starts, "period_month"
    )
    spans_period = (start < F.col("profecini")) & (
        end.isNull() | (end > F.col("profecfin"))
    )
    return joined.filter(spans_period).drop("period_month")


def _in_period(date_col: str) -> Column:
    return F.col(date_col).between(F.col("profecini"), F.col("profecfin"))
