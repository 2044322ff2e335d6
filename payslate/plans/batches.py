"""Bind report requests to the payroll tables to select their payslips and compute their slot values."""

from collections.abc import Callable, Collection, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators import amounts, codes, lines, pivot, requests
from payslate.operators.identity import select_tax_ids
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.periods import build_period_calendar
from payslate.operators.rules import (
    build_amount_mappings,
    filter_by_slots,
    structure_feeds,
)
from payslate.operators.skew import SAMPLED, HotKeys
from payslate.session import (
    checkpoint,
    run_concurrently,
    locked_cached_property,
    estimate_num_tasks,
)
from payslate.sources.tables import PayrollTables, scan_payroll_tables

# The employee id comes first because sorts compare a prefix of the first key, and batch ids have low cardinality.
EMPLOYEE_KEYS = ["ternro", "bpronro"]
DECLARED_RUN_KEYS = ["pronro", "repnro"]
_END_DATE_COL = "fecha_hasta"


class Batches:
    """A set of report requests that are processed together.

    The batch id ``bpronro`` is part of every key, so a single scan of the facts serves all requests, and each
    batch produces the same result as if it were processed alone.
    """

    def __init__(self, tables: PayrollTables, decoded: DataFrame):
        self.tables = tables
        self.decoded = decoded
        self._run_sums: DataFrame | None = None

    @classmethod
    def of(
        cls,
        tables: PayrollTables,
        batch_ids: Sequence[int] | None = None,
        day_first: bool = True,
    ) -> "Batches":
        """Load the requests with the given ids, or all requests by default."""
        raw_df = (
            tables.requests
            if batch_ids is None
            else requests.lookup_batch_request(tables.requests, batch_ids)
        )
        return cls(
            tables, broadcast_if_small(requests.decode_requests(raw_df, day_first))
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Batches":
        """Load all requests from a folder of Parquet tables."""
        return cls.of(scan_payroll_tables(spark, folder))

    def where(self, condition: Column | str) -> "Batches":
        """Filter the requests by a ``condition`` on their decoded fields."""
        return Batches(self.tables, self.decoded.filter(condition))

    def of_employees(self, employees: DataFrame) -> "Batches":
        """Restrict the payslips to the ``ternro`` values in ``employees``, without changing those employees' rows."""
        payslips = filter_by_ids(
            self.tables["cabliq"],
            employees.selectExpr("ternro AS empleado").distinct(),
            "empleado",
        )
        return Batches(self.tables.replacing(cabliq=checkpoint(payslips)), self.decoded)

    def summed_once(self, slots: Collection[int]) -> "Batches":
        """Return a copy limited to these amount slots, with their per-run sums eagerly checkpointed for reuse."""
        sums = (
            self.fed_amounts(slots)
            .groupBy(*EMPLOYEE_KEYS, "pronro", "confnrocol")
            .agg(F.sum("value").alias("value"))
        )
        preaggregated = copy(self)
        preaggregated._run_sums = checkpoint(sums)
        return preaggregated

    def latest_id(self) -> int | None:
        """Return the highest valid request id, or None if there are no valid requests."""
        latest = self.requests.select("bpronro").orderBy(F.desc("bpronro")).first()
        return latest and latest.bpronro

    @locked_cached_property
    def requests(self) -> DataFrame:
        """The valid decoded requests."""
        return requests.filter_valid_requests(self.decoded)

    @locked_cached_property
    def listed(self) -> DataFrame:
        """The exploded run list of each request: ``bpronro, repnro, pronro``."""
        return broadcast_if_small(requests.explode_run_list(self.requests))

    @locked_cached_property
    def rules(self) -> DataFrame:
        """The mapping rules of the requested rule sets."""
        return filter_by_ids(self.tables.rules, self.requests, "repnro")

    @locked_cached_property
    def runs(self) -> DataFrame:
        """The requested runs that exist in the runs table, with their company and period."""
        return broadcast_if_small(
            filter_by_ids(self.tables.runs, self.listed, "pronro")
        )

    @locked_cached_property
    def calendar(self) -> DataFrame:
        """The periods of the requested runs by calendar month."""
        return build_period_calendar(self.runs)

    @locked_cached_property
    def selected(self) -> DataFrame:
        """One row per payslip selected by any request: ``cliqnro, pronro, ternro``."""
        return requests.filter_payslips_by_runs(self.tables.payslips, self.listed)

    @locked_cached_property
    def n_selected(self) -> int:
        """The number of selected payslips."""
        return self.selected.count()

    @property
    def width(self) -> int:
        """The number of partitions to use when repartitioning the selected payslips by employee."""
        return estimate_num_tasks(
            self.selected.sparkSession, self.n_selected, amounts.PAYSLIPS_PER_TASK
        )

    @locked_cached_property
    def payslips(self) -> DataFrame:
        """One row per request and selected payslip: ``bpronro, repnro, cliqnro, pronro, ternro``."""
        return self.selected.join(self.listed, "pronro")

    @locked_cached_property
    def hot_in_payslips(self) -> HotKeys:
        """Hot employee keys in the selected payslips, which need salting in joins."""
        return HotKeys.find(self.selected, "ternro", spread_by=["cliqnro"])

    @locked_cached_property
    def hot_in_leaves(self) -> HotKeys:
        """Hot employee keys in the leaves table."""
        return HotKeys.find(
            self.tables.leaves,
            "ternro",
            spread_by=["fechadesde", "fechahasta"],
            fraction=SAMPLED,
        )

    @locked_cached_property
    def hot_in_tax_ids(self) -> HotKeys:
        """Hot employee keys in the tax id rows."""
        return HotKeys.find(
            select_tax_ids(self.tables.documents),
            "ternro",
            spread_by=["nrodoc"],
            fraction=SAMPLED,
        )

    @locked_cached_property
    def hot_in_assignments(self) -> HotKeys:
        """Hot employee keys in the assignments table."""
        return codes.hot_in_assignments(self.tables.assignments)

    @locked_cached_property
    def code_book(self) -> DataFrame:
        """Lookup table of every code that the requested rule sets can produce, with its rank."""
        return codes.code_book(self.tables.structure_codes, self.rules)

    @locked_cached_property
    def structure_feeds(self) -> DataFrame:
        """Mappings from structure types to code slots for each requested rule set."""
        return broadcast_if_small(structure_feeds(self.rules))

    @locked_cached_property
    def employees(self) -> DataFrame:
        """Each request's distinct employees: ``bpronro, ternro``."""
        return (
            self.payslips.filter(F.isnotnull("ternro"))
            .select(*EMPLOYEE_KEYS)
            .distinct()
        )

    @locked_cached_property
    def employees_at_end(self) -> DataFrame:
        """Each request's distinct employees, with its rule set (``repnro``) and end date (``fecha_hasta``)."""
        num_partitions = (
            self.width if self.n_selected > amounts.PAYSLIPS_PER_TASK else None
        )
        employee_runs = self.selected.filter(F.isnotnull("ternro")).select(
            "ternro", "pronro"
        )
        # Without repartitioning, a single task would sort all the payslips of an input file, once per request.
        employee_runs = (
            employee_runs.repartition(num_partitions, "ternro")
            if num_partitions
            else employee_runs
        )
        employees = codes.distinct_by_person(
            self.per_request(employee_runs), "bpronro", num_partitions
        )
        return employees.join(
            self.requests.select("bpronro", "repnro", _END_DATE_COL), "bpronro"
        )

    @locked_cached_property
    def assignments(self) -> DataFrame:
        """Assignments that may be active on a request's end date, prefiltered to avoid shuffling the full history."""
        return codes.filter_active_assignments(
            self.tables.assignments, self.requests, _END_DATE_COL
        )

    def feeds(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return each requested rule set's mappings for the given amount slots (all by default)."""
        return broadcast_if_small(
            build_amount_mappings(
                filter_by_slots(self.rules, slots), self.tables.concepts
            )
        )

    def run_facts(self, mappings: DataFrame, in_parts: bool = False) -> DataFrame:
        """Return one row per fact referenced by ``mappings``, for selected payslips with a non-null employee."""
        facts = amounts.union_amount_sources(
            self.tables.details, self.tables.accumulators, mappings
        )
        return amounts.semi_join_facts(
            facts, self.selected.filter(F.isnotnull("ternro")), in_parts
        )

    def facts(self, mappings: DataFrame) -> DataFrame:
        """Return the rows of :meth:`run_facts`, repeated for each request that lists their run.

        Facts are joined to payslips before the fan-out by request and rule, so each fact is shuffled only once.
        """
        return self.run_facts(mappings).join(self.listed, "pronro")

    def fed_amounts(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return every signed ``value`` that each request's rule set maps to the given slots."""
        if self._run_sums is not None:
            return filter_by_slots(self._run_sums, slots)
        mappings, *_ = self._together(
            lambda: self.feeds(slots),
            lambda: self.selected,
            lambda: self.tables.verify("detliq", "acu_liq"),
        )
        return amounts.map_facts_to_slots(self.facts(mappings), mappings, on=["repnro"])

    def fed_by_run(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return the signed slot values with a partition column, per declared run and rule set, not per request."""
        mappings, rule_sets, *_ = self._together(
            lambda: self.feeds(slots),
            lambda: broadcast_if_small(
                self.listed.select(*DECLARED_RUN_KEYS).distinct()
            ),
            lambda: self.selected,
            lambda: self.tables.verify("detliq", "acu_liq"),
        )
        return amounts.map_facts_to_slots(
            self.run_facts(mappings, in_parts=True).join(rule_sets, "pronro"),
            mappings,
            on=["repnro"],
        )

    def fed_by_employee(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return partial sums of :meth:`fed_amounts`, partitioned by employee so that slot totals need no shuffle."""
        sums = amounts.preaggregate_by_employee(
            self.fed_by_run(slots), ["repnro", "confnrocol"], ["value"], self.n_selected
        )
        return sums.join(self.listed, DECLARED_RUN_KEYS)

    def amounts(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return slot totals per request and employee."""
        return amounts.total_amount_slots(self.fed_by_employee(slots), EMPLOYEE_KEYS)

    def fed_codes(self, slots: Collection[int] | None = None) -> DataFrame:
        """Return every candidate ``code`` that a request's rule set maps to the given slots as of its end date."""
        employees, assignments, mappings, code_lookup, hot_keys = self._together(
            lambda: self.employees_at_end,
            lambda: self.assignments,
            lambda: filter_by_slots(self.structure_feeds, slots),
            lambda: self.code_book,
            lambda: self.hot_in_assignments,
        )
        return filter_by_slots(
            codes.union_code_sources(
                employees, assignments, mappings, code_lookup, _END_DATE_COL, hot_keys
            ),
            slots,
        )

    def codes(self, slots: Collection[int] | None = None) -> DataFrame:
        """Resolve the candidate codes to one per request, employee and slot."""
        return codes.resolve_code_slots(
            self.fed_codes(slots), EMPLOYEE_KEYS, self.code_book
        )

    def wide_codes(self, slots: Sequence[int]) -> DataFrame:
        """Pivot the resolved codes of the given slots to one row per request and employee."""
        return pivot.pivot_code_slots(
            self.fed_codes(slots), EMPLOYEE_KEYS, slots, self.code_book
        )

    def lines(
        self, spanning_leaves: bool = False, include_exits: bool = False
    ) -> DataFrame:
        """Build plain, hire, leave and optional exit lines for payslips whose run exists, without person details."""
        return self.per_request(self.run_lines(spanning_leaves, include_exits))

    def run_lines(
        self, spanning_leaves: bool = False, include_exits: bool = False
    ) -> DataFrame:
        """Build the rows of :meth:`lines` without ``bpronro``, once each even if several requests list their run."""
        hires, calendar, payslip_hot_keys, leave_hot_keys = self._together(
            lambda: self.tables.hires,
            lambda: self.calendar,
            lambda: self.hot_in_payslips,
            lambda: self.hot_in_leaves,
        )
        payslips = lines.join_run_period(self.selected, self.runs)
        with_hires = lines.mark_hires(payslips, hires, calendar, payslip_hot_keys)
        leave_intervals = lines.join_leave_intervals(
            payslips,
            self.tables.leaves,
            calendar,
            payslip_hot_keys,
            leave_hot_keys,
            spanning_leaves,
        )
        report_lines = lines.append_leave_lines(
            lines.seed_report_lines(with_hires), leave_intervals
        )
        if include_exits:
            exit_lines = lines.join_exits(
                payslips, self.tables.exits, calendar, payslip_hot_keys
            )
            report_lines = report_lines.unionByName(
                exit_lines, allowMissingColumns=True
            )
        return report_lines.select(
            "ternro",
            "cliqnro",
            "codmovper",
            "pronro",
            "empnro",
            "fechadesde",
            "fechahasta",
        )

    def per_request(self, df: DataFrame) -> DataFrame:
        """Repeat each row of ``df`` for every request that lists its run, adding the request's ``bpronro``."""
        return df.join(self.listed, "pronro").select("bpronro", *df.columns)

    def _together(self, *steps: Callable) -> list:
        """Load and profile independent inputs concurrently, as each step is a small job that mostly waits."""
        return run_concurrently(self.decoded.sparkSession, steps)
