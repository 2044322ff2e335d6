"""Audits of request run lists, run coverage and changes between declarations of the same period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.money import MONEY, money_or_zero, slot_total
from payslate.functions.text import plain_id
from payslate.operators.amounts import (
    map_facts_to_slots,
    semi_join_facts,
    union_amount_sources,
)
from payslate.operators.lookups import broadcast_if_small
from payslate.operators.requests import RULE_SETS, filter_payslips_by_runs
from payslate.plans.batches import Batches


def check_run_lists(batches: Batches) -> DataFrame:
    """Return a verdict and the referenced run's payslip count for each token in each valid request's run list."""
    token = F.col("token")
    tokens = (
        batches.requests.select("*", F.posexplode("runs").alias("position", "token"))
        .withColumn("token_no", F.col("position") + 1)
        .withColumn(
            "pronro",
            F.when(token.rlike(r"\A *[0-9]{1,18} *\z"), token.try_cast("bigint")),
        )
        .withColumn("seen_before", F.array_position("runs", token) < F.col("token_no"))
    )
    runs = batches.tables.runs.withColumn("on_record", F.lit(True))
    payslip_counts = batches.tables.payslips.groupBy("pronro").agg(
        F.count("*").alias("n_payslips")
    )
    verdict = (
        F.when(F.isnull("pronro"), "not_a_number")
        .when(F.isnull(plain_id(token)), "untidy")
        .when(F.col("seen_before"), "repeated")
        .when(F.isnull("on_record"), "unknown_run")
        .when(F.col("empnro") != F.col("empresa"), "other_company")
        .when(F.to_date("profecfin") < F.to_date("fecha_desde"), "outside_dates")
        .when(F.to_date("profecini") > F.to_date("fecha_hasta"), "outside_dates")
        .otherwise("ok")
    )
    return (
        tokens.join(runs, "pronro", "left")
        .join(payslip_counts, "pronro", "left")
        .select(
            "bpronro",
            "token_no",
            "token",
            "pronro",
            verdict.alias("verdict"),
            "n_payslips",
        )
        .fillna(0, subset=["n_payslips"])
    )


def compute_run_coverage(batches: Batches) -> DataFrame:
    """For each run that is in the runs table or has payslips, count the valid requests that list it, per rule set."""
    runs = batches.tables.runs.select("pronro", F.lit(True).alias("known"))
    counts_by_run = (
        batches.tables.payslips.filter(F.isnotnull("pronro"))
        .groupBy("pronro")
        .agg(
            F.count("*").alias("n_payslips"),
            F.count_distinct("ternro").alias("n_employees"),
        )
    )
    rule_set_counts = {
        f"n_{rule_set}": F.count_if(F.col("repnro") == rule_set)
        for rule_set in RULE_SETS.values()
    }
    request_stats = batches.listed.groupBy("pronro").agg(
        *(count.alias(name) for name, count in rule_set_counts.items()),
        F.max("bpronro").alias("last_bpronro"),
        F.when(F.count("*") == 1, "once").otherwise("repeated").alias("status"),
    )
    count_defaults = dict.fromkeys(["n_payslips", "n_employees", *rule_set_counts], 0)
    return (
        runs.join(counts_by_run, "pronro", "full")
        .join(request_stats, "pronro", "left")
        .fillna({"known": False, "status": "undeclared", **count_defaults})
    )


def find_amendments(batches: Batches) -> DataFrame:
    """Return the slot totals that changed since the previous request for the same company, dates and payment type.

    Both sides of each pair are summed in one aggregation. Facts are read only for pairs whose run lists differ.
    """
    request_window = Window.partitionBy(
        "empresa", "fecha_desde", "fecha_hasta", "tipo_pago"
    ).orderBy("bpronro")
    request_pairs = (
        batches.requests.withColumn(
            "previous_bpronro", F.lag("bpronro").over(request_window)
        )
        .withColumn("previous_runs", F.lag("runs").over(request_window))
        .filter("runs != previous_runs")
        .select(
            "bpronro",
            "previous_bpronro",
            F.explode(F.array("bpronro", "previous_bpronro")).alias("side"),
        )
    )
    pair_runs = broadcast_if_small(
        request_pairs.join(batches.listed.withColumnRenamed("bpronro", "side"), "side")
    )
    tables, mappings = batches.tables, batches.feeds()
    payslips = filter_payslips_by_runs(tables.payslips, pair_runs).filter(
        F.isnotnull("ternro")
    )
    facts = semi_join_facts(
        union_amount_sources(tables.details, tables.accumulators, mappings), payslips
    )
    old_total, new_total = (
        money_or_zero(
            slot_total(F.when(F.col("side") == F.col(batch_column), F.col("value")))
        )
        for batch_column in ("previous_bpronro", "bpronro")
    )
    return (
        map_facts_to_slots(facts.join(pair_runs, "pronro"), mappings, on=["repnro"])
        .groupBy("bpronro", "previous_bpronro", "ternro", "confnrocol")
        .agg(old_total.alias("old_valor"), new_total.alias("new_valor"))
        .filter("old_valor != new_valor")
        .withColumn("difference", (F.col("new_valor") - F.col("old_valor")).cast(MONEY))
    )


def audit_run_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Check request run lists for typos, unknown runs and runs from other companies or periods."""
    return check_run_lists(Batches.in_folder(spark, folder))


def audit_run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each payroll run was never declared, declared once or declared repeatedly."""
    return compute_run_coverage(Batches.in_folder(spark, folder))


def declaration_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes per employee and slot between successive declarations of a period."""
    return find_amendments(Batches.in_folder(spark, folder))
