"""Contribution reports by institution and by employee."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.dates import months_apart
from payslate.functions.money import MONEY, grand_total, money_or_zero, slot_total
from payslate.functions.text import canonical_code
from payslate.operators.pivot import get_slot_amount, get_slot_code, pivot_amount_slots
from payslate.plans.batches import EMPLOYEE_KEYS, Batches
from payslate.plans.layout import (
    PENSION_CONTRIBUTION,
    STATE_PENSION_CONTRIBUTION,
    TAXABLE_INCOME,
)
from payslate.plans.payroll import Payroll

# Institution type -> (code slot identifying the institution, amount slots payable to it)
REMITTANCES = {
    "pension": (26, (28, 29, 30)),
    "health": (75, (70, 80, 81)),
    "compensation_fund": (83, (85, 90)),
    "accident": (96, (98,)),
}


def compute_remittances(batches: Batches) -> DataFrame:
    """Compute the amount due per batch and institution. Employees with multiple lines are counted once."""
    code_slots = [code_slot for code_slot, _ in REMITTANCES.values()]
    amount_slots = [slot for _, slots in REMITTANCES.values() for slot in slots]
    payments = (
        F.struct(
            F.lit(kind).alias("kind"),
            canonical_code(get_slot_code(code_slot)).alias("institution"),
            sum(money_or_zero(get_slot_amount(slot)) for slot in slots).alias(
                "payment"
            ),
        )
        for kind, (code_slot, slots) in REMITTANCES.items()
    )
    return (
        pivot_amount_slots(
            batches.fed_amounts(amount_slots), EMPLOYEE_KEYS, amount_slots
        )
        .join(batches.wide_codes(code_slots), EMPLOYEE_KEYS, "left")
        .select("bpronro", F.inline(F.array(*payments)))
        .filter("payment != 0")
        .groupBy("bpronro", "kind", "institution")
        .agg(F.count("*").alias("n_employees"), grand_total("payment").alias("amount"))
    )


def build_contribution_history(payroll: Payroll) -> DataFrame:
    """Compute taxable income and pension contributions per employee and paid month.

    The result includes the month-over-month change in income and year-to-date totals.
    """
    employee_window = Window.partitionBy("ternro").orderBy("month")
    ytd_window = Window.partitionBy("ternro", F.year("month")).orderBy("month")
    is_consecutive = months_apart("month", F.lag("month").over(employee_window)) == 1
    return (
        payroll.with_sums(
            payroll.dated_payslips,
            {"taxable": [TAXABLE_INCOME], "pension": [PENSION_CONTRIBUTION]},
        )
        .groupBy("ternro", "month")
        .agg(
            *(
                money_or_zero(slot_total(name)).alias(name)
                for name in ("taxable", "pension")
            )
        )
        .withColumns(
            {
                "taxable_change": F.when(
                    is_consecutive,
                    F.col("taxable") - F.lag("taxable").over(employee_window),
                ).cast(MONEY),
                "taxable_ytd": F.sum("taxable").over(ytd_window).cast(MONEY),
                "pension_ytd": F.sum("pension").over(ytd_window).cast(MONEY),
            }
        )
    )


def find_contribution_gaps(payroll: Payroll) -> DataFrame:
    """Find each employee's gaps of one or more months between two months with a pension contribution.

    ``n_paid_months`` counts the months within the gap in which the employee still received a payslip.
    """
    employee_window = Window.partitionBy("ternro").orderBy("month")
    previous_month = F.lag("month").over(employee_window)
    return (
        payroll.with_sums(
            payroll.dated_payslips,
            {"pension": [PENSION_CONTRIBUTION, STATE_PENSION_CONTRIBUTION]},
        )
        .groupBy("ternro", "month")
        .agg((F.sum("pension") != 0).alias("contributes"))
        .withColumn("paid_month_no", F.row_number().over(employee_window))
        .filter("contributes")
        .select(
            "ternro",
            F.add_months(previous_month, 1).alias("gap_start"),
            F.add_months("month", -1).alias("gap_end"),
            (months_apart("month", previous_month) - 1).alias("n_months"),
            (
                F.col("paid_month_no")
                - F.lag("paid_month_no").over(employee_window)
                - 1
            ).alias("n_paid_months"),
        )
        .filter("n_months > 0")
    )


def remittance_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the amount due per batch to each pension fund, health insurer, compensation fund and accident insurer."""
    return compute_remittances(Batches.in_folder(spark, folder))


def employee_contribution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report each employee's monthly contribution history."""
    return build_contribution_history(Payroll.in_folder(spark, folder))


def contribution_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps in each employee's monthly pension contributions."""
    return find_contribution_gaps(Payroll.in_folder(spark, folder))
