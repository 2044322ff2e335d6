"""Resolve effective-dated assignments and constant rules to one code per slot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.dates import OPEN_END_DATE
from payslate.functions.text import code_sort_key
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.rules import build_constant_mappings
from payslate.operators.skew import SAMPLED, HotKeys, salted_join


def code_book(structure_codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a lookup table of every candidate ``code`` (see :func:`code_sort_key`) and its zero-based global ``rank``.

    Structure codes are keyed by ``estrnro``, and constants by ``repnro`` and ``confnrocol``.
    """
    structure_sort_keys = structure_codes.select(
        "estrnro", code_sort_key(F.col("nrocod")).alias("code")
    )
    codes = structure_sort_keys.unionByName(
        build_constant_mappings(rules), allowMissingColumns=True
    )
    sorted_codes = codes.agg(F.sort_array(F.collect_set("code")).alias("codes"))
    return broadcast_if_small(
        codes.join(
            sorted_codes.select(F.posexplode("codes").alias("rank", "code")), "code"
        )
    )


def distinct_by_person(
    df: DataFrame, column: str, n_partitions: int | None = None
) -> DataFrame:
    """Return the distinct pairs of ``ternro`` and non-null ``column``, such as a batch or a period end date.

    Grouping by person alone leaves the result partitioned for the join with the assignments. That join fans out rows
    whose shuffle size is very small, so set ``n_partitions`` explicitly when there are many persons.
    """
    persons = df.groupBy("ternro").agg(F.collect_set(column).alias(column))
    return (
        persons.repartition(n_partitions, "ternro") if n_partitions else persons
    ).withColumn(column, F.explode(column))


def hot_in_assignments(assignments: DataFrame) -> HotKeys:
    """Find the persons with enough assignments to require salting in joins."""
    return HotKeys.find(
        assignments,
        "ternro",
        spread_by=["estrnro", "htetdesde", "htethasta"],
        fraction=SAMPLED,
    )


def filter_active_assignments(
    assignments: DataFrame, df: DataFrame, as_of_col: str
) -> DataFrame:
    """Keep the assignments whose validity period overlaps the range of ``as_of_col`` in ``df``."""
    as_of = F.col(as_of_col).cast("timestamp_ntz")
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bounds = df.agg(F.min(as_of).cast("string"), F.max(as_of).cast("string")).first()
    earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    validity = _validity_bounds()
    return assignments.filter(
        (validity["_from"] <= latest) & (validity["_to"] >= earliest)
    )


def join_structures_as_of(
    employees: DataFrame, assignments: DataFrame, as_of_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Join each row of ``employees`` to all of that person's assignments active at ``as_of_col``.

    Dates are cast to midnight, so an assignment is no longer active in the evening of its last day.
    """
    intervals = assignments.withColumns(_validity_bounds())
    employees_as_of = employees.withColumn(
        "_at", F.col(as_of_col).cast("timestamp_ntz")
    )
    joined = salted_join(intervals, employees_as_of, ["ternro"], hot_keys)
    return joined.filter("_at BETWEEN _from AND _to").drop("_at", "_from", "_to")


def _validity_bounds() -> dict[str, Column]:
    return {
        "_from": F.col("htetdesde").cast("timestamp_ntz"),
        "_to": F.coalesce("htethasta", F.lit(OPEN_END_DATE)).cast("timestamp_ntz"),
    }


def join_structure_codes(assignments: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Join each assignment to every code of its structure, dropping assignments with an unknown structure."""
    return assignments.join(code_lookup.select("estrnro", "code", "rank"), "estrnro")


def join_constants(employees: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Join each row of ``employees`` to every constant in its rule set."""
    return employees.join(code_lookup.drop("estrnro"), "repnro")


def union_code_sources(
    employees: DataFrame,
    assignments: DataFrame,
    mappings: DataFrame,
    code_lookup: DataFrame,
    as_of_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Union the candidate codes from structure ``mappings`` and constants for each row of ``employees``.

    ``employees`` must have ``ternro``, ``repnro`` and ``as_of_col``. Adds ``confnrocol``, ``code``, ``rank`` and
    ``assigned``, which is false for constants.
    """
    active_assignments = join_structures_as_of(
        employees, filter_by_ids(assignments, mappings, "tenro"), as_of_col, hot_keys
    )
    assigned_codes = join_structure_codes(
        active_assignments.join(mappings, ["repnro", "tenro"]), code_lookup
    )
    columns = [*employees.columns, "confnrocol", "code", "rank"]
    return assigned_codes.select(*columns, F.lit(True).alias("assigned")).unionByName(
        join_constants(employees, code_lookup).select(
            *columns, F.lit(False).alias("assigned")
        )
    )


def resolve_code_slots(
    candidates: DataFrame, keys: Sequence[str], code_lookup: DataFrame
) -> DataFrame:
    """Return ``keys, confnrocol, valor``: each slot's highest-ranked code as raw text. Constants rank like any code."""
    raw_codes = code_lookup.select("rank", F.col("code.raw").alias("valor")).distinct()
    max_ranks = candidates.groupBy(*keys, "confnrocol").agg(F.max("rank").alias("rank"))
    return max_ranks.join(raw_codes, "rank").select(*keys, "confnrocol", "valor")
