"""Audit for payslips issued outside an employment period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import money_or_zero
from payslate.operators.amounts import semi_join_facts, sum_signed_slots
from payslate.operators.lookups import broadcast_if_small
from payslate.operators.periods import EMPLOYEE_PERIOD_KEYS, is_valid_exit
from payslate.operators.skew import SAMPLED, HotKeys, salted_join
from payslate.plans.layout import TAXABLE_INCOME
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint


def find_pay_outside_employment(payroll: Payroll) -> DataFrame:
    """Find payslips whose period ends before any hire date or starts after the exit that followed the latest hire.

    Each employee period is checked once against the employee's distinct hire and exit dates. Facts are aggregated
    only for the flagged payslips.
    """
    tables = payroll.tables
    runs = broadcast_if_small(tables.runs.filter("profecini <= profecfin"))
    payslips = tables.payslips.filter(F.isnotnull("ternro")).join(runs, "pronro")
    hires = tables.hires.groupBy("ternro").agg(F.collect_set("altfec").alias("hires"))
    exits = (
        tables.exits.filter(is_valid_exit())
        .groupBy("ternro")
        .agg(F.collect_set("bajfec").alias("exits"))
    )

    exits_since_hire = F.filter(
        "exits", lambda day: (day >= F.col("last_hire")) & (day < F.col("profecini"))
    )
    reason = F.when(F.isnull("last_hire"), "not_hired").when(
        F.isnotnull("exit_date"), "after_exit"
    )
    flagged_periods = (
        payslips.select(*EMPLOYEE_PERIOD_KEYS)
        .distinct()
        .join(hires.join(exits, "ternro", "left"), "ternro", "left")
        .withColumn(
            "last_hire",
            F.array_max(F.filter("hires", lambda day: day <= F.col("profecfin"))),
        )
        .withColumn("exit_date", F.array_max(exits_since_hire))
        .select(*EMPLOYEE_PERIOD_KEYS, reason.alias("reason"), "last_hire", "exit_date")
        .filter(F.isnotnull("reason"))
    )
    hot_keys = HotKeys.find(
        tables.payslips, "ternro", spread_by=["cliqnro"], fraction=SAMPLED
    )
    columns = ["cliqnro", "ternro", "pronro", "reason", "last_hire", "exit_date"]
    flagged_payslips = checkpoint(
        salted_join(payslips, flagged_periods, EMPLOYEE_PERIOD_KEYS, hot_keys).select(
            *columns
        )
    )

    slot_amounts = semi_join_facts(
        payroll.fed_amounts([TAXABLE_INCOME]), flagged_payslips.select("cliqnro")
    )
    totals = sum_signed_slots(slot_amounts, ["cliqnro"], {"taxable": [TAXABLE_INCOME]})
    return flagged_payslips.join(totals, "cliqnro", "left").withColumn(
        "taxable", money_or_zero("taxable")
    )


def audit_pay_outside_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Report payslips issued before a hire or after an exit, with their taxable income."""
    return find_pay_outside_employment(Payroll.in_folder(spark, folder))
