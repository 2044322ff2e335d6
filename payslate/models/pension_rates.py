"""Estimate each pension fund's effective contribution rate from payslips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.ordered import weighted_median
from payslate.plans.layout import PENSION_BASE, PENSION_CONTRIBUTION, PENSION_FUND
from payslate.plans.payroll import Payroll


def estimate_pension_rates(payroll: Payroll) -> DataFrame:
    """Return the lowest rate that minimises the sum of ``|contribution - rate * base|`` over each fund's payslips.

    Each term equals ``base * |contribution / base - rate|``, so the solution is the median of the per-payslip rates
    weighted by base. It needs no iteration and is robust to occasional data entry errors.
    """
    payslips = (
        payroll.with_sums(
            payroll.dated_payslips,
            {"base": [PENSION_BASE], "contribution": [PENSION_CONTRIBUTION]},
        )
        .filter("base != 0 AND contribution IS NOT NULL")
        .withColumn(
            "rate",
            F.abs(
                F.try_divide(
                    F.col("contribution").cast("double"), F.col("base").cast("double")
                )
            ),
        )
    )
    with_fund = payroll.with_code(payslips, PENSION_FUND, "fund").filter(
        F.isnotnull("fund")
    )
    medians = weighted_median(with_fund, ["fund"], "rate", weight=F.abs("base"))
    return medians.selectExpr("fund", "n_values AS n_payslips", "lower_median AS rate")


def fit_pension_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each pension fund's contribution rate, for comparison with the agreed rate."""
    return estimate_pension_rates(Payroll.in_folder(spark, folder))
