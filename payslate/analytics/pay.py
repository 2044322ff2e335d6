"""Payroll cost and income distribution reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.identity import decode_sex
from payslate.functions.money import grand_total_or_zero
from payslate.operators.ordered import weighted_median
from payslate.plans.layout import COST_CENTRE, TAXABLE_INCOME
from payslate.plans.payroll import Payroll

# Employer-paid slots: disability, work accidents (state and mutual insurer) and unemployment.
EMPLOYER_CHARGES = (29, 71, 98, 102)


def compute_cost_centre_totals(payroll: Payroll) -> DataFrame:
    """Roll up income and employer charges by company, cost centre and month.

    ``level`` ranges from 0 (finest grain) to 3 (grand total).
    """
    measures = {"taxable": [TAXABLE_INCOME], "employer_charges": EMPLOYER_CHARGES}
    group_cols = ["empnro", "cost_centre", "month"]
    payslip_totals = payroll.with_sums(
        payroll.dated_payslips.filter(F.isnotnull("empnro")), measures
    )
    return (
        payroll.with_code(payslip_totals, COST_CENTRE, "cost_centre")
        .rollup(*group_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.count("*").alias("n_payslips"),
            F.count_distinct("ternro").alias("n_employees"),
            *(grand_total_or_zero(name).alias(name) for name in measures),
        )
        .select("level", *group_cols, "n_payslips", "n_employees", *measures)
    )


def compute_median_pay_by_sex(payroll: Payroll) -> DataFrame:
    """Compute the exact median income by sex per company and month, using the declaration's sex coding."""
    sex_by_person = payroll.tables.persons.select(
        "ternro", decode_sex(F.col("tersex")).alias("sex")
    )
    incomes = payroll.incomes(["ternro", "empnro", "month"]).join(
        sex_by_person, "ternro"
    )
    median = ((F.col("lower_median") + F.col("upper_median")) / 2).cast("double")

    def get_metric_for_sex(sex: str, metric: Column) -> Column:
        return F.max(F.when(F.col("sex") == sex, metric))

    return (
        weighted_median(incomes, ["empnro", "month", "sex"], "income")
        .groupBy("empnro", "month")
        .agg(
            F.coalesce(get_metric_for_sex("M", F.col("n_values")), F.lit(0)).alias(
                "n_male"
            ),
            F.coalesce(get_metric_for_sex("F", F.col("n_values")), F.lit(0)).alias(
                "n_female"
            ),
            get_metric_for_sex("M", median).alias("median_male"),
            get_metric_for_sex("F", median).alias("median_female"),
        )
        .withColumn("median_ratio", F.col("median_female") / F.col("median_male"))
    )


def get_top_incomes(payroll: Payroll, top_n: int = 10) -> DataFrame:
    """Return each company's ``top_n`` incomes per year and their share of its payroll. Ties are broken by lowest id.

    The rank filter lets each task shuffle only its local top rows per company and year.
    """
    incomes = payroll.incomes(["ternro", "empnro", "year"])
    totals = incomes.groupBy("empnro", "year").agg(F.sum("income").alias("total"))
    rank_window = Window.partitionBy("empnro", "year").orderBy(
        F.desc("income"), "ternro"
    )
    share = F.col("income").cast("double") / F.col("total").cast("double")
    return (
        incomes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals, ["empnro", "year"])
        .select(
            "empnro",
            "year",
            "place",
            "ternro",
            F.col("income").alias("taxable"),
            share.alias("share"),
        )
    )


def cost_centre_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report taxable income and employer charges by company, cost centre and month, with subtotals."""
    return compute_cost_centre_totals(Payroll.in_folder(spark, folder))


def pay_gap_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Report the median taxable income of men and women per company and month."""
    return compute_median_pay_by_sex(Payroll.in_folder(spark, folder))


def top_earners(spark: SparkSession, folder: str) -> DataFrame:
    """Report each company's ten highest taxable incomes per year."""
    return get_top_incomes(Payroll.in_folder(spark, folder))
