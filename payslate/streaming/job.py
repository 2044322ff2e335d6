"""Base class for streaming jobs: file sources, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payslate.sources.tables import PayrollTables, scan_payroll_tables, table_path

# Unbounded state would outgrow the heap, so use the RocksDB state store unless the session configures another.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default the file source ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass
class StreamingJob(ABC):
    """A job that streams the Parquet tables in ``source`` and writes its output and checkpoint to ``target``."""

    spark: SparkSession
    source: str
    target: str
    max_files_per_trigger: int | None = None

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume with the trigger interval ``every``. Without one, process all available data and stop."""
        writer = self.writer().option("checkpointLocation", f"{self.target}/checkpoint")
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _override_state_settings(self.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def arriving(self, table: str) -> DataFrame:
        """Read ``table`` as a stream with its declared schema. Existing files must be compatible with that schema."""
        reader = self.spark.readStream.schema(self.tables()[table].schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # The file source cannot stream a single file by name, but a glob matches both files and folders.
        return reader.parquet(table_path(self.source, f"{{{table}}}"))

    def tables(self) -> PayrollTables:
        """Open the current state of the source tables for batch reads."""
        return scan_payroll_tables(self.spark, self.source)

    def epoch_id(self, epoch: int) -> DataFrame:
        """Return the micro-batch id as a single-row DataFrame with the column ``epoch``."""
        return self.spark.range(epoch, epoch + 1, numPartitions=1).toDF("epoch")


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily fill in unset state store settings. A stream copies them at startup, so they need not persist."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
