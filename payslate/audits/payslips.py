"""Pre-declaration payslip audits: duplicate detection, outlier detection and monetary unit sampling."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import GRAND_TOTAL, MONEY
from payslate.operators.amounts import semi_join_facts
from payslate.operators.lookups import broadcast_if_small
from payslate.operators.ordered import running_total, weighted_median
from payslate.operators.skew import HotKeys, salted_join
from payslate.plans.layout import TAXABLE_INCOME
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint
from payslate.sources.tables import scan_payroll_tables

OUTLIER_FACTOR = 20
SAMPLING_INTERVAL = 50_000_000

_DETAIL_COLUMNS = ["concnro", "dlimonto", "dlicant"]
_GROUP_KEY = ["signature", "ternro", "pronro", "n_details"]
_ORIGINAL_ID_COLUMN = "original_cliqnro"


def find_duplicate_payslips(payslips: DataFrame, details: DataFrame) -> DataFrame:
    """Find payslips with the same run, employee and detail rows (in any order) as a payslip with a lower id.

    An order-independent hash identifies candidates without collecting any payslip's details. Each candidate is
    then compared exactly with only the lowest id in its group, avoiding an all-pairs comparison. Candidates that
    differ (hash collisions) are compared with each other in the next iteration.
    """
    summaries = details.groupBy("cliqnro").agg(
        F.count("*").alias("n_details"),
        F.sum("dlimonto").cast(MONEY).alias("amount"),
        _content_hash().alias("signature"),
    )
    hashed_payslips = (
        payslips.dropna()
        .join(summaries, "cliqnro")
        .withColumn("signature", F.xxhash64(*_GROUP_KEY))
    )
    unresolved = checkpoint(hashed_payslips)
    duplicate_dfs = []
    while not duplicate_dfs or not unresolved.isEmpty():
        candidates = checkpoint(_find_duplicate_candidates(unresolved))
        unresolved = checkpoint(
            candidates.join(
                _find_mismatched_candidates(candidates, details), "cliqnro", "left_semi"
            ).drop(_ORIGINAL_ID_COLUMN)
        )
        duplicate_dfs.append(candidates.join(unresolved, "cliqnro", "left_anti"))
    duplicates = reduce(DataFrame.unionByName, duplicate_dfs)
    return duplicates.selectExpr(
        "cliqnro",
        _ORIGINAL_ID_COLUMN,
        "pronro",
        "ternro AS empleado",
        "n_details",
        "amount",
    )


def _find_duplicate_candidates(payslips: DataFrame) -> DataFrame:
    """Return payslips that share a signature with a lower id, each paired with the lowest id in its group."""
    groups = payslips.groupBy(*_GROUP_KEY).agg(
        F.min("cliqnro").alias(_ORIGINAL_ID_COLUMN), F.count("*").alias("size")
    )
    hot_keys = HotKeys.find(payslips, "signature", spread_by=["cliqnro"])
    return salted_join(
        payslips, groups.filter("size > 1").drop("size"), _GROUP_KEY, hot_keys
    ).filter(f"cliqnro > {_ORIGINAL_ID_COLUMN}")


def _find_mismatched_candidates(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Return candidates with a detail row that occurs a different number of times in the original payslip.

    A one-way comparison is sufficient because both payslips have the same number of detail rows.
    """
    pairs = candidates.select("cliqnro", _ORIGINAL_ID_COLUMN)
    payslip_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("cliqnro")
    ).distinct()
    detail_counts = (
        semi_join_facts(details, payslip_ids)
        .groupBy("cliqnro", *_DETAIL_COLUMNS)
        .count()
    )
    detail_counts = checkpoint(
        detail_counts.select(
            "cliqnro", F.struct(*_DETAIL_COLUMNS, "count").alias("entry")
        )
    )
    original_hot_keys = HotKeys.find(pairs, _ORIGINAL_ID_COLUMN, spread_by=["cliqnro"])
    payslip_hot_keys = HotKeys.find(detail_counts, "cliqnro", spread_by=["entry"])
    original_details = salted_join(
        detail_counts,
        pairs.select(F.col(_ORIGINAL_ID_COLUMN).alias("cliqnro")).distinct(),
        ["cliqnro"],
        payslip_hot_keys,
    )
    candidate_details = salted_join(detail_counts, pairs, ["cliqnro"], payslip_hot_keys)
    original_details = original_details.withColumnRenamed(
        "cliqnro", _ORIGINAL_ID_COLUMN
    )
    return salted_join(
        candidate_details,
        original_details,
        [_ORIGINAL_ID_COLUMN, "entry"],
        original_hot_keys,
        how="left_anti",
    )


def _content_hash() -> Column:
    """Return an order-independent aggregate that sums detail row hashes, split into three parts to avoid overflow."""
    row_hash = F.xxhash64(*_DETAIL_COLUMNS, *map(F.isnull, _DETAIL_COLUMNS))
    return F.struct(
        *(F.sum(F.shiftright(row_hash, shift) % (1 << 22)) for shift in (0, 21, 42))
    )


def find_amount_outliers(details: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find detail amounts more than ``factor`` times the median absolute deviation (MAD) from their concept's median.

    Both medians are exact lower medians. A concept with a MAD of 0 has no outliers.
    """
    amounts = details.select("cliqnro", "concnro", "dlimonto").dropna(
        subset=["concnro", "dlimonto"]
    )
    histogram = checkpoint(amounts.groupBy("concnro", "dlimonto").count())
    deviation = F.abs(F.col("dlimonto") - F.col("median_amount"))

    medians = weighted_median(histogram, ["concnro"], "dlimonto", F.col("count"))
    medians = broadcast_if_small(
        medians.selectExpr("concnro", "lower_median AS median_amount")
    )
    deviations = histogram.join(medians, "concnro").withColumn("deviation", deviation)
    mad_by_concept = weighted_median(
        deviations, ["concnro"], "deviation", F.col("count")
    )
    mad_by_concept = broadcast_if_small(
        mad_by_concept.selectExpr("concnro", "lower_median AS mad").filter("mad > 0")
    )
    return (
        amounts.join(mad_by_concept, "concnro")
        .join(medians, "concnro")
        .filter(deviation > factor * F.col("mad"))
        .select(
            "cliqnro", "concnro", "dlimonto", "median_amount", F.col("mad").cast(MONEY)
        )
    )


def draw_monetary_unit_sample(
    payroll: Payroll, interval: int | Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Select the payslips at which a company's running total reaches or crosses a multiple of ``interval``.

    The running total accumulates absolute taxable income in payslip id order.
    """
    if interval <= 0:
        raise ValueError("the sampling interval must be positive")
    weighted_payslips = (
        payroll.with_sums(
            payroll.payslips.filter(F.isnotnull("empnro")),
            {"taxable": [TAXABLE_INCOME]},
        )
        .select("cliqnro", "empnro", F.abs("taxable").cast(MONEY).alias("weight"))
        .filter("weight > 0")
    )
    total = F.col("running_total")
    end_bucket, start_bucket = (
        F.call_function("div", amount, F.lit(interval))
        for amount in (total, total - F.col("weight"))
    )
    return (
        running_total(
            weighted_payslips, ["empnro"], ["cliqnro"], "weight", "running_total"
        )
        .withColumns(
            {
                "running_total": total.cast(GRAND_TOTAL),
                "hits": end_bucket - start_bucket,
            }
        )
        .filter("hits > 0")
    )


def audit_duplicate_payslips(spark: SparkSession, folder: str) -> DataFrame:
    """Report payslips duplicated under different ids, which are double-counted in an employee's declared totals."""
    tables = scan_payroll_tables(spark, folder)
    return find_duplicate_payslips(tables.payslips, tables.details)


def pay_item_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report detail amounts that are outliers for their concept, such as data entry errors."""
    return find_amount_outliers(scan_payroll_tables(spark, folder).details)


def sample_payslips_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of each company's payslips, weighted by taxable income."""
    return draw_monetary_unit_sample(Payroll.in_folder(spark, folder))
