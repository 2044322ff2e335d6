"""Resolve mapping rules against the code lists into mappings from source id to slot.

Resolving the rules first keeps string matching and many-to-many joins on the small tables. The facts and the
assignment history then join to a single lookup table by id.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.text import canonical_code, integer_text, code_sort_key

# Rule kinds: a concept's amount, a concept's quantity (two spellings), an accumulator, a structure type, a constant.
CONCEPT_AMOUNT = "CO"
CONCEPT_QUANTITY = ("PCO", "CCO")
ACCUMULATOR = "AC"
STRUCTURE_TYPE = "TE"
CONSTANT = "CTE"

CONCEPT_KINDS = (CONCEPT_AMOUNT, *CONCEPT_QUANTITY)
RULE_KINDS = (*CONCEPT_KINDS, ACCUMULATOR, STRUCTURE_TYPE, CONSTANT)


def filter_mapping_rules(rules: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Return the rules of the given kinds that have a slot, adding the normalised ``kind``. Duplicates are kept."""
    with_kind = rules.withColumn("kind", canonical_code("conftipo"))
    return with_kind.filter(F.col("kind").isin(list(kinds)) & F.isnotnull("confnrocol"))


def filter_by_slots(rules: DataFrame, slots: Collection[int] | None) -> DataFrame:
    """Filter rules or mappings to the given slots, or return all of them if ``slots`` is ``None``."""
    return (
        rules
        if slots is None
        else rules.filter(F.col("confnrocol").isin(sorted(slots)))
    )


def map_concepts_to_slots(rules: DataFrame, concepts: DataFrame) -> DataFrame:
    """Join each concept rule to every concept whose code, parsed as an integer, equals the rule's value."""
    concept_codes = concepts.select(
        F.col("concnro").alias("source_id"),
        integer_text(F.col("conccod")).alias("confval"),
    )
    joined = filter_mapping_rules(rules, CONCEPT_KINDS).join(concept_codes, "confval")
    return joined.select(
        "repnro", "confnrocol", "kind", F.lit(True).alias("is_detail"), "source_id"
    )


def map_accumulators_to_slots(rules: DataFrame) -> DataFrame:
    """Return the accumulator rules in the same schema as :func:`map_concepts_to_slots`."""
    source_id = F.col("confval").cast("bigint").alias("source_id")
    accumulator_rules = filter_mapping_rules(rules, [ACCUMULATOR]).filter(
        F.isnotnull("confval")
    )
    return accumulator_rules.select(
        "repnro", "confnrocol", "kind", F.lit(False).alias("is_detail"), source_id
    )


def build_amount_mappings(rules: DataFrame, concepts: DataFrame) -> DataFrame:
    """Build the mappings for the amount slots: ``repnro, confnrocol, kind, is_detail, source_id, copies``.

    Every duplicate of a rule counts. Duplicates collapse into the ``copies`` multiplier to avoid fanning out fact rows.
    """
    mappings = map_concepts_to_slots(rules, concepts).unionByName(
        map_accumulators_to_slots(rules)
    )
    return mappings.groupBy(*mappings.columns).agg(
        F.count("*").cast("int").alias("copies")
    )


def structure_feeds(rules: DataFrame) -> DataFrame:
    """Map structure types to code slots: ``repnro, confnrocol, tenro``."""
    structure_rules = filter_mapping_rules(rules, [STRUCTURE_TYPE])
    return structure_rules.select(
        "repnro", "confnrocol", F.col("confval").alias("tenro")
    ).distinct()


def resolve_constant_code(number: Column, text: Column) -> Column:
    """Return a constant rule's code: its text, falling back to its number if the text is null or blank."""
    return F.when(F.rtrim(text) != "", text).otherwise(number.cast("string"))


def build_constant_mappings(rules: DataFrame) -> DataFrame:
    """Build the constant code slot mappings that apply to every employee: ``repnro, confnrocol, code``."""
    code = code_sort_key(resolve_constant_code(F.col("confval"), F.col("confval2")))
    return (
        filter_mapping_rules(rules, [CONSTANT])
        .select("repnro", "confnrocol", code.alias("code"))
        .distinct()
    )
