"""Streaming jobs for leaves of absence. Duplicate leaves are dropped, however late they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payslate.functions.dates import count_days_inclusive
from payslate.operators.lines import join_leave_intervals, join_run_period
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.periods import (
    PERIOD_KEYS,
    join_leaves_to_periods,
    build_period_calendar,
)
from payslate.operators.skew import HotKeys
from payslate.session import checkpoint, new_workspace_path
from payslate.sources.ledger import LedgerTable, UpsertTable
from payslate.streaming.job import StreamingJob

WINDOW_WEEKS = 4

_LINE_DATE_COLS = ["elfechadesde", "elfechahasta", "fechadesde", "fechahasta"]
_WINDOW_METRIC_COLS = ["n_leaves", "n_open", "leave_days"]


class LeaveLines(StreamingJob):
    """Appends a clipped line for every new leave and payslip whose period contains the leave's start or end date."""

    @cached_property
    def table(self) -> LedgerTable:
        """The output lines, partitioned by micro-batch. Date columns are timestamps if the source has any."""
        source_types = {
            dtype
            for table in ("emp_lic", "proceso")
            for _, dtype in self.tables()[table].dtypes
        }
        date_type = "timestamp_ntz" if "timestamp_ntz" in source_types else "date"
        columns = [
            "cliqnro bigint",
            "empleado bigint",
            *(f"{name} {date_type}" for name in _LINE_DATE_COLS),
            "epoch bigint",
        ]
        return LedgerTable(
            self.spark, f"{self.target}/lines", ", ".join(columns), part="epoch"
        )

    def writer(self) -> DataStreamWriter:
        self.tables().verify("proceso", "cabliq")
        return (
            self.arriving("emp_lic").dropDuplicates().writeStream.foreachBatch(self.add)
        )

    def add(self, leaves: DataFrame, epoch: int) -> None:
        """Write the lines for a micro-batch of new leaves, overwriting the output of any earlier attempt."""
        lines = self.lines_of(
            checkpoint(leaves.withColumnRenamed("empleado", "ternro"))
        )
        self.table.replace(
            lines.withColumn("epoch", F.lit(epoch)), self.epoch_id(epoch)
        )

    def lines_of(self, leaves: DataFrame) -> DataFrame:
        """Build the lines for ``leaves``, reading only the payslips of runs with a matching period."""
        tables = self.tables()
        runs = broadcast_if_small(tables.runs)
        calendar = build_period_calendar(runs)
        matched_runs = runs.join(
            join_leaves_to_periods(leaves, calendar).select(*PERIOD_KEYS).distinct(),
            PERIOD_KEYS,
        )
        payslips = filter_by_ids(tables.payslips, matched_runs, "pronro")
        payslip_hot_keys = HotKeys.find(payslips, "ternro", spread_by=["cliqnro"])
        leave_hot_keys = HotKeys.find(
            leaves, "ternro", spread_by=["elfechadesde", "elfechahasta"]
        )
        lines = join_leave_intervals(
            join_run_period(payslips, runs),
            leaves,
            calendar,
            payslip_hot_keys,
            leave_hot_keys,
        )
        return lines.selectExpr("cliqnro", "ternro AS empleado", *_LINE_DATE_COLS)

    def result(self) -> DataFrame:
        """Return the stored lines, with both the original and the clipped leave dates."""
        return self.table.read().drop("epoch")


class LeaveWindows(StreamingJob):
    """Counts leaves by start date in four-week sliding windows, one beginning every Monday."""

    @property
    def table(self) -> UpsertTable:
        """The output table of window aggregates."""
        schema = "window_start date, n_leaves bigint, n_open bigint, leave_days bigint"
        return UpsertTable(self.spark, f"{self.target}/windows", schema, self._latest)

    def writer(self) -> DataStreamWriter:
        # Use date arithmetic, because event-time windows over dates would shift with the session's time zone.
        week_start = F.date_sub("elfechadesde", F.weekday("elfechadesde"))
        window_starts = F.array(
            *(F.date_sub(week_start, 7 * weeks) for weeks in range(WINDOW_WEEKS))
        )
        return (
            self.arriving("emp_lic")
            .dropna(subset=["empleado", "elfechadesde"])
            .dropDuplicates()
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start")
            .agg(
                F.count("*").alias("n_leaves"),
                F.count_if(F.isnull("elfechahasta")).alias("n_open"),
                F.sum(
                    F.greatest(
                        count_days_inclusive("elfechadesde", "elfechahasta"), F.lit(0)
                    )
                ).alias("leave_days"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(lambda updates, _epoch: self.table.merge(updates))
        )

    def result(self) -> DataFrame:
        """Return each window's leave count, open-ended leave count and total unclipped days of closed leaves."""
        window_end = F.date_add("window_start", 7 * WINDOW_WEEKS - 1).alias(
            "window_end"
        )
        return self.table.read().select(
            "window_start", window_end, *_WINDOW_METRIC_COLS
        )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        """Keep each window's latest metrics. They never decrease, so max gives the latest and replays are idempotent."""
        return versions.groupBy("window_start").agg(
            *(F.max(name).alias(name) for name in _WINDOW_METRIC_COLS)
        )


def stream_leave_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all leaves into a new table of clipped leave lines."""
    return LeaveLines(
        spark, folder, new_workspace_path(spark, "leave-lines")
    ).catch_up()


def stream_leave_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all leaves into counts per sliding four-week window."""
    return LeaveWindows(
        spark, folder, new_workspace_path(spark, "leave-windows")
    ).catch_up()
