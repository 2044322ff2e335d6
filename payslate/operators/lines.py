"""Build declaration lines: one per payslip, plus one per leave of absence or exit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.line_rules import EXIT, HIRE, LEAVE, PLAIN
from payslate.operators.ordered import RangePartitioner, number_rows
from payslate.operators.periods import (
    EMPLOYEE_PERIOD_KEYS,
    join_exits_to_periods,
    join_hires_to_periods,
    join_leaves_to_periods,
    join_spanning_leaves_to_periods,
)
from payslate.operators.skew import NO_HOT_KEYS, HotKeys, salted_join

# Declarations are sorted by employee, run and movement. The other columns are deterministic tie-breakers.
LINE_ORDER = [
    "ternro",
    "pronro",
    "codmovper",
    "cliqnro",
    "fechadesde",
    "fechahasta",
    "nrodoc",
]
# Exit lines have only an end date, so declarations that include them sort all lines of a payslip by end date.
LINE_ORDER_BY_END = [
    "ternro",
    "pronro",
    "codmovper",
    "cliqnro",
    "fechahasta",
    "fechadesde",
    "nrodoc",
]


def join_run_period(payslips: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's company and period. Payslips without a matching run are dropped."""
    return payslips.join(runs, "pronro")


def mark_hires(
    payslips: DataFrame,
    hires: DataFrame,
    calendar: DataFrame,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add ``altfec``: the employee's earliest hire date in the payslip's period, or null."""
    return salted_join(
        payslips,
        join_hires_to_periods(hires, calendar),
        EMPLOYEE_PERIOD_KEYS,
        hot_keys,
        how="left",
    )


def seed_report_lines(payslips: DataFrame) -> DataFrame:
    """Create each payslip's base line: a hire line starting on ``altfec`` if set, else a plain line without dates."""
    movement = F.when(F.isnull("altfec"), PLAIN).otherwise(HIRE)
    null_date = F.lit(None).cast("date")
    return payslips.withColumns(
        {"codmovper": movement, "fechahasta": null_date}
    ).withColumnRenamed("altfec", "fechadesde")


def clip_leave_to_period() -> dict[str, Column]:
    """Clip the leave's start and end dates to the period. A null leave bound defaults to the period's."""
    return {
        "fechadesde": F.greatest("elfechadesde", "profecini"),
        "fechahasta": F.least("elfechahasta", "profecfin"),
    }


def join_leave_intervals(
    payslips: DataFrame,
    leaves: DataFrame,
    calendar: DataFrame,
    payslip_hot_keys: HotKeys = NO_HOT_KEYS,
    leave_hot_keys: HotKeys = NO_HOT_KEYS,
    include_spanning: bool = False,
) -> DataFrame:
    """Return one line per payslip and leave that starts or ends in its period or, with ``include_spanning``, spans it."""
    matched = join_leaves_to_periods(leaves, calendar)
    if include_spanning:
        matched = matched.unionByName(join_spanning_leaves_to_periods(leaves, calendar))
    clipped = matched.withColumns({"codmovper": F.lit(LEAVE), **clip_leave_to_period()})
    return salted_join(
        payslips, clipped, EMPLOYEE_PERIOD_KEYS, payslip_hot_keys, leave_hot_keys
    )


def join_exits(
    payslips: DataFrame,
    exits: DataFrame,
    calendar: DataFrame,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return one exit line, ending on the exit date, per payslip and distinct exit date in its period."""
    period_exits = join_exits_to_periods(exits, calendar).withColumnRenamed(
        "bajfec", "fechahasta"
    )
    return salted_join(
        payslips,
        period_exits.withColumn("codmovper", F.lit(EXIT)),
        EMPLOYEE_PERIOD_KEYS,
        hot_keys,
    )


def append_leave_lines(lines: DataFrame, leave_lines: DataFrame) -> DataFrame:
    """Union ``lines`` with ``leave_lines``. Each leave line keeps its payslip id."""
    return lines.unionByName(leave_lines.select(*lines.columns))


def number_report_lines(
    lines: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    partitioner: RangePartitioner | None = None,
) -> DataFrame:
    """Add ``num_linea``, from 1 to N in each batch, without moving a whole batch to one task.

    If given, ``partitioner`` must partition the lines by batch and ``order``; each line ends up in its range partition.
    """
    add_row_numbers = partitioner.number if partitioner else number_rows
    return add_row_numbers(
        lines,
        ["bpronro"],
        [name for name in order if name in lines.columns],
        "num_linea",
    )


def sort_report_lines(numbered_lines: DataFrame) -> DataFrame:
    """Sort lines into declaration order. They must still be in the range partitions they were numbered in."""
    return numbered_lines.sortWithinPartitions("bpronro", "num_linea")
