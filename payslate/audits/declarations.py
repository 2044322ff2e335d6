"""Audits for dropped records, double-counted amounts and conflicting codes in declarations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.dates import count_days_inclusive
from payslate.functions.line_rules import is_first_line
from payslate.functions.money import grand_total, money_or_zero
from payslate.operators.amounts import (
    map_facts_to_slots,
    semi_join_facts,
    union_amount_sources,
)
from payslate.operators.identity import select_tax_ids
from payslate.operators.lines import join_run_period
from payslate.operators.periods import (
    EMPLOYEE_PERIOD_KEYS,
    join_spanning_leaves_to_periods,
)
from payslate.operators.pivot import get_slot_amount, pivot_amount_slots
from payslate.operators.skew import salted_join
from payslate.plans.batches import EMPLOYEE_KEYS, Batches
from payslate.plans.declaration import build_section
from payslate.plans.issues import find_input_issues
from payslate.plans.layout import (
    FIELDS,
    TAXABLE_INCOME,
    get_amount_slots,
    get_report_fields,
)
from payslate.plans.options import CORRECTED, DEFAULT_OPTIONS, DeclarationOptions
from payslate.session import checkpoint


def find_dropped_payslips(batches: Batches) -> DataFrame:
    """Find selected payslips that yield no declaration row, with the first failed check and signed taxable income."""
    tables = batches.tables
    reason = (
        F.when(F.isnull("run_on_record"), "no_run")
        .when(F.isnull("ternro"), "no_employee")
        .when(F.isnull("n_tax_ids"), "no_person")
        .when(F.col("n_tax_ids") == 0, "no_tax_id")
    )
    dropped = checkpoint(
        salted_join(
            batches.selected,
            _count_tax_ids(batches),
            ["ternro"],
            batches.hot_in_payslips,
            how="left",
        )
        .join(
            batches.runs.select("pronro", F.lit(True).alias("run_on_record")),
            "pronro",
            "left",
        )
        .select(
            "cliqnro",
            "pronro",
            F.col("ternro").alias("empleado"),
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )
    slot_mappings = batches.feeds([TAXABLE_INCOME])
    facts = union_amount_sources(tables.details, tables.accumulators, slot_mappings)
    slot_amounts = map_facts_to_slots(
        semi_join_facts(facts, dropped.select("cliqnro")), slot_mappings
    )
    taxable = slot_amounts.groupBy("cliqnro", "repnro").agg(
        F.sum("value").alias("taxable")
    )
    return (
        dropped.join(batches.listed, "pronro")
        .join(taxable, ["cliqnro", "repnro"], "left")
        .select(
            "bpronro",
            "cliqnro",
            "empleado",
            "reason",
            money_or_zero("taxable").alias("taxable"),
        )
    )


def find_missed_leaves(batches: Batches) -> DataFrame:
    """Find selected payslips with a leave that spans the entire period and therefore produces no declaration line."""
    spanning_leaves = (
        join_spanning_leaves_to_periods(batches.tables.leaves, batches.calendar)
        .groupBy(*EMPLOYEE_PERIOD_KEYS)
        .agg(
            F.count("*").alias("n_leaves"),
            F.count_if(F.isnull("elfechahasta")).alias("n_open"),
            F.min("elfechadesde").alias("first_start"),
        )
    )
    payslips = join_run_period(batches.selected, batches.runs)
    period_days = count_days_inclusive("profecini", "profecfin").alias("period_days")
    return (
        salted_join(
            payslips, spanning_leaves, EMPLOYEE_PERIOD_KEYS, batches.hot_in_payslips
        )
        .join(batches.listed, "pronro")
        .select(
            "bpronro",
            "cliqnro",
            "ternro",
            "n_leaves",
            "n_open",
            "first_start",
            period_days,
        )
    )


def reconcile_totals(batches: Batches) -> DataFrame:
    """Reconcile amounts due with declared totals per batch, for taxable income and the first-line-only amounts.

    An employee's total is due once but may appear on several rows or none. Row counts are derived without building
    the declaration.
    """
    first_line_slots = get_amount_slots(
        field for field in FIELDS if field.first_line_only
    )
    count_col_by_slot = {
        TAXABLE_INCOME: "n_lines",
        **dict.fromkeys(first_line_slots, "n_first_lines"),
    }
    slots = list(count_col_by_slot)
    line_counts = (
        batches.lines()
        .groupBy(*EMPLOYEE_KEYS)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_first_line(F.col("codmovper"))).alias("n_first_lines"),
        )
    )
    slot_structs = (
        F.struct(
            F.lit(slot).alias("confnrocol"),
            money_or_zero(get_slot_amount(slot)).alias("due"),
            F.coalesce(F.col(count_col) * F.col("n_tax_ids"), F.lit(0)).alias(
                "times_shown"
            ),
        )
        for slot, count_col in count_col_by_slot.items()
    )
    amount_due = F.col("due")
    n_occurrences = F.col("times_shown")
    return (
        batches.employees.join(
            pivot_amount_slots(batches.fed_amounts(slots), EMPLOYEE_KEYS, slots),
            EMPLOYEE_KEYS,
            "left",
        )
        .join(line_counts, EMPLOYEE_KEYS, "left")
        .join(_count_tax_ids(batches), "ternro", "left")
        .select("bpronro", F.inline(F.array(*slot_structs)))
        .groupBy("bpronro", "confnrocol")
        .agg(
            grand_total(amount_due).alias("due"),
            grand_total(amount_due * n_occurrences).alias("declared"),
            grand_total(amount_due * F.greatest(n_occurrences - 1, F.lit(0))).alias(
                "overstated"
            ),
            grand_total(F.when(n_occurrences == 0, amount_due).otherwise(0)).alias(
                "understated"
            ),
        )
    )


def find_code_conflicts(batches: Batches) -> DataFrame:
    """Find code slots with conflicting codes, reporting the selected code and whether it came only from a constant."""
    group_cols = [*EMPLOYEE_KEYS, "confnrocol"]
    return (
        batches.fed_codes()
        .filter(F.isnotnull("code.raw"))
        .groupBy(*group_cols, "code.canonical")
        .agg(F.max("code.raw").alias("raw"), F.bool_or("assigned").alias("assigned"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_codes"),
            F.max(F.struct("canonical", "raw", "assigned")).alias("best"),
        )
        .filter("n_codes > 1")
        .selectExpr(
            "bpronro",
            "ternro",
            "confnrocol",
            "n_codes",
            "best.raw AS winner",
            "NOT best.assigned AS constant_won",
        )
    )


def compare_options(
    batches: Batches, options: DeclarationOptions, field_names: Sequence[str]
) -> DataFrame:
    """Compare each batch's row count and totals of the given money fields under the default options and ``options``."""
    batches = batches.summed_once(
        get_amount_slots(
            [
                *get_report_fields(DEFAULT_OPTIONS, field_names),
                *get_report_fields(options, field_names),
            ]
        )
    )

    def compute_totals(section_options: DeclarationOptions, suffix: str) -> DataFrame:
        agg_exprs = F.count("*").alias("n_rows" + suffix), *(
            grand_total(name).alias(name + suffix) for name in field_names
        )
        return (
            build_section(batches, field_names, section_options)
            .groupBy("bpronro")
            .agg(*agg_exprs)
        )

    return compute_totals(DEFAULT_OPTIONS, "").join(
        compute_totals(options, "_corrected"), "bpronro"
    )


def _count_tax_ids(batches: Batches) -> DataFrame:
    """Count tax id rows per person, including persons with none."""
    counts = (
        select_tax_ids(batches.tables.documents)
        .groupBy("ternro")
        .agg(F.count("*").alias("n_tax_ids"))
    )
    return (
        batches.tables.persons.select("ternro")
        .join(counts, "ternro", "left")
        .fillna(0, subset=["n_tax_ids"])
    )


def audit_dropped_payslips(spark: SparkSession, folder: str) -> DataFrame:
    """Report requested payslips missing from the declarations, with the reason and the affected taxable income."""
    return find_dropped_payslips(Batches.in_folder(spark, folder))


def audit_missed_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Report leaves that span an entire payroll period and therefore produce no declaration line."""
    return find_missed_leaves(Batches.in_folder(spark, folder))


def audit_declared_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report amounts overstated by repeated lines or understated because of hire lines and dropped employees."""
    return reconcile_totals(Batches.in_folder(spark, folder))


def audit_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report employees whose fund, insurer or cost centre was resolved from conflicting codes."""
    return find_code_conflicts(Batches.in_folder(spark, folder))


def audit_input_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Report the tax ids, concept codes and fund codes that each batch cannot use without correction."""
    return find_input_issues(Batches.in_folder(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how enabling all corrections affects row count, income, pension contribution and indemnity per batch."""
    return compare_options(
        Batches.in_folder(spark, folder),
        CORRECTED,
        ["renta_imp", "cotizobligafp", "aportindem"],
    )
