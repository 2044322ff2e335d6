"""Streaming job that processes the queue of report requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from payslate.jobs.report_store import ReportStore
from payslate.operators.headcounts import totals_with_headcount
from payslate.plans.batches import Batches
from payslate.plans.options import DEFAULT_OPTIONS, DeclarationOptions
from payslate.session import new_workspace_path
from payslate.streaming.job import StreamingJob


@dataclass
class RequestQueue(StreamingJob):
    """Builds the declaration for each incoming request and writes it to the report store at ``target``.

    The requests in a micro-batch are processed together and overwrite their stored rows, so replaying a micro-batch
    after a restart creates no duplicates.
    """

    options: DeclarationOptions = DEFAULT_OPTIONS
    day_first: bool = True

    def writer(self) -> DataStreamWriter:
        self.tables().verify()
        return self.arriving("batch_proceso").writeStream.foreachBatch(self.declare)

    def declare(self, requests: DataFrame, _epoch: int) -> None:
        """Write declarations for the valid ``requests`` and quarantine the invalid ones."""
        batches = Batches.of(
            self.tables().replacing(batch_proceso=requests), day_first=self.day_first
        )
        ReportStore(self.spark, self.target).replace(batches, self.options)

    def result(self) -> DataFrame:
        """Return the stored row count, headcount and total pension base per batch and movement code."""
        report_df = (
            ReportStore(self.spark, self.target)
            .report.read()
            .withColumnRenamed("CodmovPer", "codmovper")
        )
        return totals_with_headcount(
            report_df,
            ["bpronro", "codmovper"],
            {"rentaimponibleafp_total": "RentaImponibleAFP"},
        )


def stream_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the request queue into a new report store and summarise the output."""
    return RequestQueue(
        spark, folder, new_workspace_path(spark, "request-queue")
    ).catch_up()
