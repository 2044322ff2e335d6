"""Build the social-security contribution declaration by joining report lines, persons and slot values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.amounts import PARTITION_COLUMN
from payslate.operators.identity import (
    join_health_document,
    join_nationality,
    join_person_identity,
)
from payslate.operators.lines import (
    LINE_ORDER,
    LINE_ORDER_BY_END,
    number_report_lines,
    sort_report_lines,
)
from payslate.operators.ordered import RangePartitioner
from payslate.operators.pivot import pivot_amount_slots, pivot_code_slots
from payslate.operators.skew import salted_join
from payslate.plans.batches import DECLARED_RUN_KEYS, EMPLOYEE_KEYS, Batches
from payslate.plans.layout import (
    Field,
    get_amount_slots,
    get_code_slots,
    project_report_layout,
    get_report_fields,
)
from payslate.plans.options import DEFAULT_OPTIONS, DeclarationOptions
from payslate.session import checkpoint, run_concurrently
from payslate.sources.tables import PayrollTables

LINE_KEYS = ["bpronro", "ternro", "cliqnro", "codmovper"]


def build_declaration(
    batches: Batches, options: DeclarationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build all 114 columns for every valid request in ``batches``, ordered by batch and line number.

    Lines are numbered while the rows are still narrow, and the full layout is projected last. The result has evenly
    sized partitions of consecutive lines, so it can be written by batch with few files and no further shuffle or sort.
    """
    return build_declaration_with_payslip_ids(batches, options).drop("cliqnro")


def build_declaration_with_payslip_ids(
    batches: Batches, options: DeclarationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the declaration with an extra ``cliqnro`` column that identifies each row's source payslip."""
    fields = get_report_fields(options)
    sort_keys = LINE_ORDER_BY_END if options.exit_lines else LINE_ORDER
    lines, partitioner, pivots = _range_partition_inputs(
        batches, options, fields, ["bpronro", *sort_keys]
    )
    lines_with_slots = _join_copartitioned(
        number_report_lines(lines, sort_keys, partitioner), pivots
    )
    return project_report_layout(
        sort_report_lines(lines_with_slots), fields, options, keep=["cliqnro"]
    )


def build_unnumbered_declaration(
    batches: Batches, options: DeclarationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the unsorted declaration without line numbers. Rows stay clustered by employee for better compression."""
    fields = [
        field for field in get_report_fields(options) if field.name != "num_linea"
    ]
    lines, partitioner, pivots = _range_partition_inputs(
        batches, options, fields, [*EMPLOYEE_KEYS, *LINE_ORDER[1:]]
    )
    return project_report_layout(
        _join_copartitioned(partitioner.deal(lines), pivots), fields, options
    )


def build_section(
    batches: Batches,
    names: Sequence[str],
    options: DeclarationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the named declaration fields, along with each line's batch, employee, payslip and movement keys.

    Only the facts and assignments that those fields depend on are read, and the lines are not numbered.
    """
    fields = get_report_fields(options, names)
    lines = _build_lines_with_slots(batches, options, fields)
    return project_report_layout(
        _join_batch_header(lines, batches), fields, options, keep=LINE_KEYS
    ).toDF(*LINE_KEYS, *names)


def build_declaration_lines(
    batches: Batches, options: DeclarationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the declaration rows without slot values: one per line and tax id row of a known person."""
    return batches.per_request(_build_lines_with_identity(batches, options))


def _build_lines_with_identity(
    batches: Batches, options: DeclarationOptions
) -> DataFrame:
    """Join lines to person details before the per-request fan-out, so each row is shuffled and stored only once."""
    steps = [
        lambda: _build_persons(batches.tables, options),
        lambda: batches.hot_in_payslips,
        lambda: batches.hot_in_leaves,
        lambda: batches.hot_in_tax_ids,
        lambda: batches.calendar,
    ]
    persons, payslip_hot_keys, leave_hot_keys, tax_id_hot_keys, _ = run_concurrently(
        batches.selected.sparkSession, steps
    )
    lines = batches.run_lines(options.full_leave_overlap, options.exit_lines)
    identities = join_person_identity(
        persons, batches.tables.documents, tax_id_hot_keys
    )
    return salted_join(
        lines,
        identities,
        ["ternro"],
        payslip_hot_keys | leave_hot_keys,
        tax_id_hot_keys,
    )


def _build_persons(tables: PayrollTables, options: DeclarationOptions) -> DataFrame:
    persons = join_nationality(tables.persons, tables.nationalities)
    if options.match_health_document:
        persons = join_health_document(persons, tables.documents, tables.document_types)
    return persons


def _range_partition_inputs(
    batches: Batches,
    options: DeclarationOptions,
    fields: Sequence[Field],
    sort_keys: Sequence[str],
) -> tuple[DataFrame, RangePartitioner, list[DataFrame]]:
    """Return the lines with header columns, their range partitioner, and the co-partitioned code and amount pivots.

    ``sort_keys`` must start with the batch and employee ids, in either order, followed by the run id.
    """
    code_slots = get_code_slots(fields)
    amount_slots = get_amount_slots(fields)
    group_keys = sort_keys[: len(EMPLOYEE_KEYS) + options.totals_per_run]

    def build_lines_and_partitioner() -> tuple[DataFrame, RangePartitioner]:
        request_lines = batches.per_request(
            checkpoint(_build_lines_with_identity(batches, options))
        )
        return request_lines, RangePartitioner(request_lines, sort_keys)

    steps = [
        build_lines_and_partitioner,
        lambda: batches.fed_codes(code_slots),
        lambda: batches.fed_by_run(amount_slots),
    ]
    (lines, partitioner), mapped_codes, mapped_amounts = run_concurrently(
        batches.selected.sparkSession, steps
    )

    def fan_out_to_partitions(run_sums: DataFrame) -> DataFrame:
        return partitioner.reach(
            run_sums.join(batches.listed, DECLARED_RUN_KEYS), len(group_keys)
        )

    run_keys = [PARTITION_COLUMN, "ternro", *DECLARED_RUN_KEYS]
    pivots = [
        pivot_code_slots(
            mapped_codes,
            group_keys[:2],
            code_slots,
            batches.code_book,
            partial(partitioner.reach, n_keys=2),
        ),
        pivot_amount_slots(
            mapped_amounts,
            [RangePartitioner.column, *group_keys],
            amount_slots,
            fan_out_to_partitions,
            first_by=run_keys,
        ),
    ]
    return _join_batch_header(lines, batches), partitioner, pivots


def _join_copartitioned(lines: DataFrame, pivots: Sequence[DataFrame]) -> DataFrame:
    for pivot in pivots:
        *join_keys, _slots_col = (
            name for name in pivot.columns if name != RangePartitioner.column
        )
        lines = lines.join(
            pivot.hint("merge"), [RangePartitioner.column, *join_keys], "left"
        )
    return lines


def _build_lines_with_slots(
    batches: Batches, options: DeclarationOptions, fields: Sequence[Field]
) -> DataFrame:
    """Join lines to the slots required by ``fields``. Lines, codes and amounts are prepared concurrently."""
    steps = [lambda: build_declaration_lines(batches, options)]
    if code_slots := get_code_slots(fields):
        steps.append(lambda: batches.wide_codes(code_slots))
    if amount_slots := get_amount_slots(fields):
        group_keys = (
            [*EMPLOYEE_KEYS, "pronro"] if options.totals_per_run else EMPLOYEE_KEYS
        )
        steps.append(
            lambda: pivot_amount_slots(
                batches.fed_amounts(amount_slots), group_keys, amount_slots
            )
        )
    lines, *pivots = run_concurrently(batches.selected.sparkSession, steps)
    hot_keys = batches.hot_in_payslips | batches.hot_in_leaves | batches.hot_in_tax_ids
    for pivot in pivots:
        *join_keys, _slots_col = pivot.columns
        lines = salted_join(lines, pivot, join_keys, hot_keys, how="left")
    return lines


def _join_batch_header(lines: DataFrame, batches: Batches) -> DataFrame:
    headers = batches.requests.select(
        "bpronro", "titulo", "tipo_pago", "fecha_desde", "fecha_hasta"
    )
    return lines.join(headers, "bpronro")


def contribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full 114-column declaration for the latest valid request from the raw tables."""
    batches = Batches.in_folder(spark, folder)
    return build_declaration(batches.where(F.col("bpronro") == batches.latest_id()))
