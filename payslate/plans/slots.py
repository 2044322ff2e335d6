"""Slot values per request and employee, in long and wide format, and their lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import GRAND_TOTAL
from payslate.operators import pivot
from payslate.operators.amounts import (
    SOURCE_KEY,
    map_facts_to_slots,
    preaggregate_by_employee,
)
from payslate.operators.codes import join_structures_as_of
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.rules import structure_feeds
from payslate.plans.batches import EMPLOYEE_KEYS, Batches
from payslate.plans.layout import AMOUNT_SLOTS, CODE_SLOTS


def total_amount_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Sum details and accumulators into every slot that the rules map them to, per request and employee."""
    return (
        Batches.in_folder(spark, folder)
        .amounts()
        .select("bpronro", "ternro", "confnrocol", "valor")
    )


def resolve_code_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve one code per request, employee and slot from active assignments and constants."""
    return (
        Batches.in_folder(spark, folder)
        .codes()
        .select("bpronro", "ternro", "confnrocol", "valor")
    )


def pivot_amount_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the declaration's 58 amount slots to one row per request and employee, before line rules and defaults."""
    batches = Batches.in_folder(spark, folder)
    wide_df = pivot.pivot_amount_slots(
        batches.fed_amounts(AMOUNT_SLOTS), EMPLOYEE_KEYS, AMOUNT_SLOTS
    )
    slot_cols = (pivot.get_slot_amount(slot).alias(f"a{slot}") for slot in AMOUNT_SLOTS)
    return batches.employees.join(wide_df, EMPLOYEE_KEYS, "left").select(
        "bpronro", "ternro", *slot_cols
    )


def pivot_code_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the declaration's 12 code slots to one row per request and employee, before defaults."""
    batches = Batches.in_folder(spark, folder)
    wide_df = batches.wide_codes(CODE_SLOTS)
    slot_cols = (pivot.get_slot_code(slot).alias(f"c{slot}") for slot in CODE_SLOTS)
    return batches.employees.join(wide_df, EMPLOYEE_KEYS, "left").select(
        "bpronro", "ternro", *slot_cols
    )


def trace_slot_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each batch's slot amounts by source concept or accumulator.

    Facts are aggregated to one row per batch and source before the rules are applied. Employee counts are exact,
    and facts fan out per request only after they have been partitioned by employee.
    """
    batches = Batches.in_folder(spark, folder)
    slot_mappings = batches.feeds()
    group_keys = ["bpronro", "repnro", *SOURCE_KEY]
    metric_cols = ["n_facts", "amount", "quantity"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    facts = batches.run_facts(slot_mappings, in_parts=True).withColumn(
        "n_facts", F.lit(1)
    )
    source_totals = (
        preaggregate_by_employee(facts, SOURCE_KEY, metric_cols, batches.n_selected)
        .join(batches.listed, "pronro")
        .groupBy("ternro", *group_keys)
        .agg(*sum_exprs)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_employees"), *sum_exprs)
    )
    return map_facts_to_slots(source_totals, slot_mappings, on=["repnro"]).select(
        "bpronro",
        "confnrocol",
        "kind",
        "source_id",
        (F.col("n_facts") * F.col("copies")).alias("n_values"),
        "n_employees",
        F.col("value").cast(GRAND_TOTAL).alias("signed_total"),
    )


def structures_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's structures and codes as of the request's end date, for the types its rules reference."""
    batches = Batches.in_folder(spark, folder)
    tables = batches.tables
    structure_types = broadcast_if_small(
        structure_feeds(batches.rules).select("repnro", "tenro").distinct()
    )
    assignments = filter_by_ids(tables.assignments, structure_types, "tenro").filter(
        F.isnotnull("estrnro")
    )
    codes = tables.structure_codes.groupBy("estrnro").agg(
        F.sort_array(F.collect_set("nrocod")).alias("codes")
    )
    group_keys = ["bpronro", "ternro", "tenro", "estrnro"]
    return (
        join_structures_as_of(
            batches.employees_at_end,
            assignments,
            "fecha_hasta",
            batches.hot_in_assignments,
        )
        .join(structure_types, ["repnro", "tenro"])
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_assignments"), F.min("htetdesde").alias("since"))
        .join(broadcast_if_small(codes), "estrnro", "left")
        .select(
            *group_keys,
            "n_assignments",
            "since",
            F.coalesce("codes", F.array()).alias("codes"),
        )
    )
