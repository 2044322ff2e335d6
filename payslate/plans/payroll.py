"""Query all payslips by company and month under one rule set, independently of report requests."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.dates import truncate_to_month
from payslate.functions.money import slot_total
from payslate.operators import codes
from payslate.operators.amounts import (
    map_facts_to_slots,
    sum_signed_slots,
    union_amount_sources,
)
from payslate.operators.lookups import broadcast_if_small
from payslate.operators.requests import STANDARD_RULE_SET
from payslate.operators.rules import (
    build_amount_mappings,
    filter_by_slots,
    structure_feeds,
)
from payslate.operators.skew import HotKeys, salted_join
from payslate.plans.layout import TAXABLE_INCOME
from payslate.sources.tables import PayrollTables, scan_payroll_tables


class Payroll:
    """Base datasets shared by the analyses and models. A payslip takes its company and month from its run."""

    def __init__(self, tables: PayrollTables, rule_set: int = STANDARD_RULE_SET):
        self.tables = tables
        self.rule_set = rule_set

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Payroll":
        """Load a folder of Parquet tables with the standard rule set."""
        return cls(scan_payroll_tables(spark, folder))

    @cached_property
    def runs(self) -> DataFrame:
        """Payroll runs with the month of their end date: ``pronro, empnro, profecfin, month``."""
        month = truncate_to_month("profecfin").alias("month")
        return broadcast_if_small(
            self.tables.runs.select("pronro", "empnro", "profecfin", month)
        )

    @cached_property
    def payslips(self) -> DataFrame:
        """Payslips inner-joined to their run: ``cliqnro, pronro, ternro, empnro, profecfin, month``."""
        return self.tables.payslips.join(self.runs, "pronro")

    @cached_property
    def dated_payslips(self) -> DataFrame:
        """Payslips with a non-null employee and month."""
        return self.payslips.filter("ternro IS NOT NULL AND month IS NOT NULL")

    @cached_property
    def staff(self) -> DataFrame:
        """Employees paid per company and month: distinct ``ternro, empnro, month``."""
        return (
            self.dated_payslips.filter(F.isnotnull("empnro"))
            .select("ternro", "empnro", "month")
            .distinct()
        )

    @cached_property
    def month_span(self) -> tuple[date | None, date | None]:
        """The earliest and latest months in which any employee has a payslip."""
        return tuple(self.dated_payslips.agg(F.min("month"), F.max("month")).first())

    def feeds(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return the rule set's mappings for the given amount slots (all by default)."""
        return broadcast_if_small(
            build_amount_mappings(self._rules(slots), self.tables.concepts)
        )

    def fed_amounts(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return every signed ``value`` mapped to the given slots (all by default), with its ``cliqnro``."""
        mappings = self.feeds(slots)
        return map_facts_to_slots(
            union_amount_sources(
                self.tables.details, self.tables.accumulators, mappings
            ),
            mappings,
        )

    def with_sums(
        self, payslips: DataFrame, measures: Mapping[str, Collection[int]]
    ) -> DataFrame:
        """Add a column per measure with the payslip's signed sum over its slots, or null if no values map to them."""
        slot_values = self.fed_amounts(
            {slot for slots in measures.values() for slot in slots}
        )
        return payslips.join(
            sum_signed_slots(slot_values, ["cliqnro"], measures), "cliqnro", "left"
        )

    def with_code(self, payslips: DataFrame, slot: int, output_col: str) -> DataFrame:
        """Add ``output_col`` with the employee's code in ``slot`` as of the run's end date, or null if missing."""
        keys = ["ternro", "profecfin"]
        rules = self._rules([slot])
        assignments = self.tables.assignments
        employees = codes.distinct_by_person(self.dated_payslips, "profecfin")
        employees = employees.withColumn("repnro", F.lit(self.rule_set))
        mappings = broadcast_if_small(structure_feeds(rules))
        code_lookup = codes.code_book(self.tables.structure_codes, rules)
        candidates = codes.union_code_sources(
            employees,
            assignments,
            mappings,
            code_lookup,
            "profecfin",
            codes.hot_in_assignments(assignments),
        )
        resolved_codes = codes.resolve_code_slots(candidates, keys, code_lookup).select(
            *keys, F.col("valor").alias(output_col)
        )
        hot_keys = HotKeys.find(self.tables.payslips, "ternro", spread_by=["cliqnro"])
        return salted_join(payslips, resolved_codes, keys, hot_keys, how="left")

    def incomes(self, keys: Sequence[str]) -> DataFrame:
        """Return positive taxable ``income`` totals by ``keys`` (any of ``ternro, empnro, month, year``)."""
        payslips = self.dated_payslips.withColumn("year", F.year("month")).dropna(
            subset=list(keys)
        )
        payslip_incomes = self.with_sums(payslips, {"taxable": [TAXABLE_INCOME]})
        return (
            payslip_incomes.groupBy(*keys)
            .agg(slot_total("taxable").alias("income"))
            .filter("income > 0")
        )

    def _rules(self, slots: Collection[int] | None) -> DataFrame:
        return filter_by_slots(
            self.tables.rules.filter(F.col("repnro") == self.rule_set), slots
        )
