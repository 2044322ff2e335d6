"""Audits of mapping rules: validity, concept coverage and differences between rule sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import grand_total, money_or_zero, slot_total
from payslate.functions.text import canonical_code, integer_text
from payslate.operators.amounts import (
    SOURCE_KEY,
    map_facts_to_slots,
    preaggregate_by_employee,
    semi_join_facts,
    union_amount_sources,
)
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.requests import RULE_SETS, STANDARD_RULE_SET
from payslate.operators.rules import (
    ACCUMULATOR,
    CONCEPT_AMOUNT,
    CONCEPT_KINDS,
    RULE_KINDS,
    STRUCTURE_TYPE,
    build_amount_mappings,
    map_concepts_to_slots,
)
from payslate.sources.tables import PayrollTables, scan_payroll_tables


def check_mapping_rules(tables: PayrollTables) -> DataFrame:
    """Return each distinct rule with its occurrence count, its match count across the full tables and a verdict."""
    concept_counts = (
        tables.details.groupBy("concnro").count().join(tables.concepts, "concnro")
    )
    match_counts = (
        _count_matches(
            CONCEPT_AMOUNT,
            concept_counts,
            integer_text(F.col("conccod")),
            F.sum("count"),
        )
        .union(
            _count_matches(
                ACCUMULATOR, tables.accumulators, F.col("acunro"), F.count("*")
            )
        )
        .union(
            _count_matches(
                STRUCTURE_TYPE, tables.assignments, F.col("tenro"), F.count("*")
            )
        )
    )
    kind = canonical_code("conftipo")
    is_countable = F.col("matches_like").isin(
        CONCEPT_AMOUNT, ACCUMULATOR, STRUCTURE_TYPE
    )
    verdict = (
        F.when(
            F.isnull("repnro") | ~F.col("repnro").isin(*RULE_SETS.values()),
            "other_report",
        )
        .when(F.isnull(kind) | ~kind.isin(*RULE_KINDS), "unknown_kind")
        .when(F.isnull("confnrocol"), "no_slot")
        .when(F.col("n_copies") > 1, "repeated")
        .when(F.col("n_matches") == 0, "dead")
        .otherwise("ok")
    )
    rule_columns = tables.rules.columns
    return (
        tables.rules.groupBy(*rule_columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn(
            "matches_like",
            F.when(kind.isin(*CONCEPT_KINDS), CONCEPT_AMOUNT).otherwise(kind),
        )
        .join(match_counts, ["matches_like", "confval"], "left")
        .select(
            *rule_columns,
            "n_copies",
            F.when(is_countable, F.coalesce("n_matches", F.lit(0))).alias("n_matches")
        )
        .withColumn("verdict", verdict)
    )


def _count_matches(
    kind: str, df: DataFrame, match_key: Column, count_expr: Column
) -> DataFrame:
    return df.groupBy(
        F.lit(kind).alias("matches_like"), match_key.alias("confval")
    ).agg(count_expr.alias("n_matches"))


def find_unmapped_concepts(tables: PayrollTables) -> DataFrame:
    """Return the unmapped concepts in the details for each rule set, with the reason, counts and total amount."""
    rule_sets = list(RULE_SETS.values())
    mapped_concepts = broadcast_if_small(
        map_concepts_to_slots(
            tables.rules.filter(F.col("repnro").isin(rule_sets)), tables.concepts
        )
        .groupBy(F.col("source_id").alias("concnro"))
        .agg(
            F.array_except(F.lit(rule_sets), F.collect_set("repnro")).alias(
                "unmapped_in"
            )
        )
    )
    reason = (
        F.when(F.isnull("in_catalogue"), "unknown_concept")
        .when(F.isnull(integer_text(F.col("conccod"))), "bad_code")
        .otherwise("no_rule")
    )
    # Most details belong to concepts that every rule set maps, so drop them before the distinct payslip count.
    return (
        tables.details.filter(F.isnotnull("concnro"))
        .join(
            mapped_concepts.filter(F.size("unmapped_in") == 0), "concnro", "left_anti"
        )
        .groupBy("concnro")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cliqnro").alias("n_payslips"),
            grand_total("dlimonto").alias("amount"),
        )
        .join(mapped_concepts, "concnro", "left")
        .join(
            tables.concepts.withColumn("in_catalogue", F.lit(True)), "concnro", "left"
        )
        .withColumn("repnro", F.explode(F.coalesce("unmapped_in", F.lit(rule_sets))))
        .select(
            "repnro",
            "concnro",
            reason.alias("reason"),
            "n_rows",
            "n_payslips",
            "amount",
        )
    )


def rule_set_differences(
    tables: PayrollTables, base: int, alternatives: Sequence[int]
) -> DataFrame:
    """Count the (run, employee) totals that would rise or fall relative to ``base``, per alternative rule set and slot.

    A slot with identical mappings in all the rule sets cannot differ, so its facts are not read.
    """
    rule_sets = [base, *alternatives]
    mappings = broadcast_if_small(
        build_amount_mappings(
            tables.rules.filter(F.col("repnro").isin(rule_sets)), tables.concepts
        )
    )
    differing_mappings = (
        mappings.groupBy(*mappings.drop("repnro").columns)
        .count()
        .filter(F.col("count") < len(rule_sets))
    )
    mappings = filter_by_ids(mappings, differing_mappings, "confnrocol")
    payslips = tables.payslips.dropna()
    facts = semi_join_facts(
        union_amount_sources(tables.details, tables.accumulators, mappings),
        payslips,
        in_parts=True,
    )
    facts = preaggregate_by_employee(
        facts, SOURCE_KEY, ["amount", "quantity"], payslips.count()
    )

    def sum_for_rule_set(rule_set: int) -> Column:
        return money_or_zero(
            slot_total(F.when(F.col("repnro") == rule_set, F.col("value")))
        )

    alternative_totals = (
        F.struct(
            F.lit(rule_set).alias("repnro"), sum_for_rule_set(rule_set).alias("other")
        )
        for rule_set in alternatives
    )
    return (
        map_facts_to_slots(facts, mappings)
        .groupBy("ternro", "pronro", "confnrocol")
        .agg(
            sum_for_rule_set(base).alias("base"),
            F.array(*alternative_totals).alias("others"),
        )
        .select("confnrocol", "base", F.inline("others"))
        .groupBy("repnro", "confnrocol")
        .agg(
            F.count_if(F.col("other") > F.col("base")).alias("n_raised"),
            F.count_if(F.col("other") < F.col("base")).alias("n_lowered"),
            grand_total("base").alias("base_total"),
            grand_total("other").alias("other_total"),
        )
        .filter("n_raised + n_lowered > 0")
    )


def audit_mapping_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unmatched, duplicate and ignored mapping rules."""
    return check_mapping_rules(scan_payroll_tables(spark, folder))


def audit_unmapped_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pay concepts that no rule maps to the declaration, with their amounts."""
    return find_unmapped_concepts(scan_payroll_tables(spark, folder))


def compare_rule_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare slot totals for the entire payroll under each alternative rule set against the standard one."""
    alternatives = [
        rule_set for rule_set in RULE_SETS.values() if rule_set != STANDARD_RULE_SET
    ]
    return rule_set_differences(
        scan_payroll_tables(spark, folder), STANDARD_RULE_SET, alternatives
    )
