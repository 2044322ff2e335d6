"""Maintain the latest assignment per person and structure type from a stream of assignment changes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payslate.analytics.assignments import PERSON_TYPE_KEY, is_complete_assignment
from payslate.session import new_workspace_path
from payslate.sources.ledger import LedgerTable, UpsertTable
from payslate.streaming.job import StreamingJob


class CurrentAssignments(StreamingJob):
    """Upserts the assignment with the latest start date per person and type, and quarantines incomplete rows.

    The latest row is chosen by value, not arrival order, so late data, duplicates and reruns all give the same table.
    """

    @property
    def table(self) -> UpsertTable:
        """The output table of current assignments."""
        return UpsertTable(self.spark, f"{self.target}/current", self._columns, _latest)

    @property
    def quarantine(self) -> LedgerTable:
        """The quarantined rows, partitioned by micro-batch."""
        return LedgerTable(
            self.spark,
            f"{self.target}/quarantine",
            f"{self._columns}, epoch bigint",
            part="epoch",
        )

    @cached_property
    def _columns(self) -> str:
        return self.tables().assignments.schema.toDDL()

    def writer(self) -> DataStreamWriter:
        return self.arriving("his_estructura").writeStream.foreachBatch(self.apply)

    def apply(self, changes: DataFrame, epoch: int) -> None:
        """Merge one micro-batch of changes."""
        incomplete_df = changes.filter(~is_complete_assignment()).withColumn(
            "epoch", F.lit(epoch)
        )
        self.quarantine.replace(incomplete_df, self.epoch_id(epoch))
        self.table.merge(changes.filter(is_complete_assignment()))

    def result(self) -> DataFrame:
        """Return the latest assignment per person and type."""
        return self.table.read()


def _latest(assignments: DataFrame) -> DataFrame:
    """Keep the latest row per person and type. The rank filter lets each task drop older rows before the shuffle."""
    latest_first = (
        F.desc("htetdesde"),
        F.desc("estrnro"),
        F.desc_nulls_first("htethasta"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*PERSON_TYPE_KEY).orderBy(*latest_first)
    )
    return assignments.withColumn("rank", rank).filter("rank = 1").drop("rank")


def stream_current_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full assignment history into a new table of current assignments."""
    return CurrentAssignments(
        spark, folder, new_workspace_path(spark, "current-assignments")
    ).catch_up()
