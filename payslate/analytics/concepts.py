"""Pay concept statistics: distinct employee counts, amount distributions and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.amounts import semi_join_facts
from payslate.operators.itemsets import find_maximal_itemsets
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.plans.payroll import Payroll
from payslate.session import new_workspace_path
from payslate.sources.tables import scan_payroll_tables

ALL_YEARS = 0
# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Amounts below this limit have at most 15 digits, so they round-trip through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 10**11

MIN_SUPPORT = Fraction(1, 5)


def write_employee_sketches(payroll: Payroll, output_path: str) -> DataFrame:
    """Write and return a table of detail counts and HyperLogLog sketches of employee ids per concept and year."""
    payslips = payroll.dated_payslips.select(
        "cliqnro", "ternro", F.year("month").alias("year")
    )
    sketches = (
        semi_join_facts(payroll.tables.details.filter(F.isnotnull("concnro")), payslips)
        .groupBy("concnro", "year")
        .agg(
            F.count("*").alias("n_details"),
            F.hll_sketch_agg("ternro", _HLL_LG_CONFIG_K).alias("employees"),
        )
    )
    sketches.write.parquet(output_path)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(output_path)


def estimate_distinct_employees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees per concept and year by merging one or more sets of stored sketches.

    The estimate across all years is reported as year 0.
    """
    return (
        sketches.withColumn("year", F.explode(F.array("year", F.lit(ALL_YEARS))))
        .groupBy("concnro", "year")
        .agg(
            F.sum("n_details").alias("n_details"),
            F.hll_sketch_estimate(F.hll_union_agg("employees")).alias(
                "approx_employees"
            ),
        )
    )


def compute_amount_quantiles(details: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum and four approximate quantiles of each concept's amounts.

    Each reported quantile is an observed amount of that concept.
    """
    amounts = details.select("concnro", "dlimonto").dropna()
    summary = broadcast_if_small(
        amounts.groupBy("concnro").agg(
            F.count("*").alias("n_values"),
            F.min("dlimonto").alias("min_amount"),
            F.percentile_approx(
                "dlimonto", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max("dlimonto").alias("max_amount"),
        )
    )
    # percentile_approx uses doubles. Where precision may be lost, a second pass finds the nearest observed amount.
    over_limit = summary.filter(
        F.greatest(F.abs("min_amount"), F.abs("max_amount")) >= _EXACT_DOUBLE_LIMIT
    )
    estimates = [F.col("estimates")[index] for index in range(len(QUANTILES))]
    nearest_exprs = (
        F.min(F.struct(F.abs(F.col("dlimonto") - estimate), "dlimonto"))["dlimonto"]
        for estimate in estimates
    )
    nearest_amounts = (
        filter_by_ids(amounts, over_limit, "concnro")
        .join(over_limit, "concnro")
        .groupBy("concnro")
        .agg(F.array(*nearest_exprs).alias("nearest"))
    )
    quantiles = (
        F.coalesce("nearest", "estimates")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    )
    columns = ["concnro", "n_values", "min_amount", *quantiles, "max_amount"]
    return summary.join(nearest_amounts, "concnro", "left").select(*columns)


def find_concept_itemsets(
    details: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find the maximal frequent itemsets of concepts that occur in at least ``min_support`` of the payslips.

    Infrequent concepts are pruned before baskets are built. At most (details per payslip) / ``min_support``
    concepts remain, which bounds the basket size regardless of the number of payslips.
    """
    items = details.select("cliqnro", "concnro").dropna()
    n_baskets = items.select("cliqnro").distinct().count()
    min_count = math.ceil(min_support * n_baskets)
    frequent_items = [
        row.concnro
        for row in items.groupBy("concnro")
        .count()
        .filter(F.col("count") >= min_count)
        .collect()
    ]
    baskets = (
        items.filter(F.col("concnro").isin(frequent_items))
        .groupBy("cliqnro")
        .agg(F.sort_array(F.collect_set("concnro")).alias("items"))
    )
    return find_maximal_itemsets(
        baskets.select("items"), frequent_items, min_count
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("concepts"),
        F.size("items").alias("n_concepts"),
        F.col("count").alias("n_payslips"),
        F.try_divide("count", F.lit(n_baskets)).alias("support"),
    )


def approx_employees_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approximate distinct employee count for each pay concept, per year and overall."""
    return estimate_distinct_employees(
        write_employee_sketches(
            Payroll.in_folder(spark, folder), new_workspace_path(spark, "sketches")
        )
    )


def approx_pay_item_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate quantiles of each pay concept's amounts."""
    return compute_amount_quantiles(scan_payroll_tables(spark, folder).details)


def pay_item_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Report the maximal sets of pay concepts that co-occur on at least 20% of payslips."""
    return find_concept_itemsets(scan_payroll_tables(spark, folder).details)
