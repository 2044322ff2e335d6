"""Partitioned Parquet tables with atomic writes.

Overwriting partitions in place can fail halfway, and cannot empty a partition. Here every write is a *load* into
its own folder, and becomes visible only once it is committed to the ledger, a small Parquet transaction log::

    rows/load=00000002-9f1c0b7e/bpronro=7008/part-....parquet
    ledger/load=00000002-51d2a8c0/part-....parquet

Older entries that are still needed are periodically compacted into one snapshot file under ``summary``, so that a read
opens only a few log files. Stored files are never modified or deleted. Appends and replacements may run concurrently.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payslate.operators.lookups import (
    MAX_PUSHED_IDS,
    broadcast_if_small,
    create_small_dataframe,
)
from payslate.sources.files import list_loads, glob_paths, generate_load_name

APPEND = "append"
REPLACE = "replace"
RECEIPT = "receipt"
_ENTRY_SCHEMA = "action string, id bigint, folder string, committed string"
# Number of recent entries left out of a snapshot, as some may still be in flight. Twice as many trigger a snapshot.
_RECENT_ENTRIES = 16
# Number of loads at one level of an upsert table that are compacted into a single load at the next level.
_LOADS_PER_FOLD = 8


class LedgerTable:
    """A table at ``path``, partitioned by the integer column ``part``. It is created by its first load."""

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part

    def append(self, df: DataFrame, partitions: DataFrame) -> None:
        """Append ``df`` and record ``partitions`` as written, including those without rows."""
        self.load(df, {APPEND: partitions.select(self.part)})

    def replace(
        self, df: DataFrame, partitions: DataFrame, receipts: DataFrame | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``. A partition with no rows in ``df`` becomes empty.

        ``receipts`` is a single column with the ids of the inputs that this load has processed. They are committed
        atomically with the data, which lets a job skip inputs it has already processed.
        """
        self.load(df, {REPLACE: partitions.select(self.part), RECEIPT: receipts})

    def load(self, df: DataFrame, ids: Mapping[str, DataFrame | None]) -> None:
        """Stage and commit ``df``. ``ids`` maps each ledger action to a single column of ids."""
        self.commit(self.stage(df), ids)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder and return its name. Readers do not see the data until :meth:`commit`."""
        folder = generate_load_name(self.spark, f"{self.path}/rows")
        writer = df.to(StructType.fromDDL(self.schema)).write.option(
            "compression", "zstd"
        )
        writer.partitionBy(self.part).parquet(f"{self.path}/rows/load={folder}")
        return folder

    def commit(self, folder: str, ids: Mapping[str, DataFrame | None]) -> None:
        """Commit a staged ``folder`` to the ledger. ``ids`` maps each action to a single column of ids."""
        self._summarise_if_due()
        commit_id = generate_load_name(self.spark, f"{self.path}/ledger")
        entries = create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        for action, ids_df in ids.items():
            if ids_df is not None:
                entries = entries.union(
                    ids_df.select(
                        F.lit(action), ids_df[0], F.lit(folder), F.lit(commit_id)
                    )
                )
        self._write_entries(entries, f"ledger/load={commit_id}")

    def read(self) -> DataFrame:
        """Read the current rows, listing only active loads and excluding their superseded partitions."""
        versions = broadcast_if_small(
            _mark_superseded(self._entries()).filter(F.col("action") != RECEIPT)
        )
        active_loads = sorted(
            row.folder
            for row in versions.filter("NOT superseded")
            .select("folder")
            .distinct()
            .collect()
        )
        df = self._read_loads("rows", active_loads, self.schema)

        superseded_df = versions.filter(
            F.col("superseded") & F.col("folder").isin(active_loads)
        ).selectExpr("concat(folder, '/', id)")
        version_key = F.concat_ws("/", "load", self.part)
        superseded_rows = superseded_df.take(MAX_PUSHED_IDS + 1)
        if len(superseded_rows) > MAX_PUSHED_IDS:
            df = df.join(superseded_df, version_key == superseded_df[0], "left_anti")
        elif superseded_rows:
            df = df.filter(~version_key.isin([row[0] for row in superseded_rows]))
        return df.select(*StructType.fromDDL(self.schema).names)

    def written_parts(self) -> DataFrame:
        """Return the distinct partitions recorded by committed loads, as a single column ``part``."""
        return (
            self._entries()
            .filter(F.col("action") != RECEIPT)
            .select(F.col("id").alias(self.part))
            .distinct()
        )

    def receipts(self, name: str) -> DataFrame:
        """Return the ids of all processed inputs, as a single column ``name``."""
        return (
            self._entries()
            .filter(F.col("action") == RECEIPT)
            .select(F.col("id").alias(name))
        )

    def superseded_folders(self) -> list[str]:
        """List the partition folders that later loads have replaced, for cleanup by a retention policy."""
        superseded_df = _mark_superseded(
            self._read_loads("ledger", self.entry_names(), _ENTRY_SCHEMA)
        ).filter("superseded")
        return [
            f"{self.path}/rows/load={row.folder}/{self.part}={row.id}"
            for row in superseded_df.toLocalIterator()
        ]

    def entry_names(self) -> list[str]:
        """List the names of the ledger entries, oldest first."""
        return list_loads(self.spark, f"{self.path}/ledger")

    def _entries(self) -> DataFrame:
        snapshot_names, recent_names = self._entry_files()
        snapshot_df = self._read_loads("summary", snapshot_names, _ENTRY_SCHEMA)
        return snapshot_df.union(
            self._read_loads("ledger", recent_names, _ENTRY_SCHEMA)
        ).drop("load")

    def _entry_files(self) -> tuple[list[str], list[str]]:
        """Return the names of the latest complete snapshot (named after its last entry), if any, and later entries."""
        snapshot_paths = glob_paths(self.spark, f"{self.path}/summary/load=*/*.parquet")
        snapshot_names = [
            path.split("/")[-2].removeprefix("load=") for path in snapshot_paths[-1:]
        ]
        return snapshot_names, [
            name for name in self.entry_names() if [name] > snapshot_names
        ]

    def _summarise_if_due(self) -> None:
        if len(recent_names := self._entry_files()[1]) >= 2 * _RECENT_ENTRIES:
            cutoff = recent_names[-_RECENT_ENTRIES - 1]
            older_entries = _mark_superseded(
                self._entries().filter(F.col("committed") <= cutoff)
            )
            is_active = F.bool_or(
                (F.col("action") != RECEIPT) & ~F.col("superseded")
            ).over(Window.partitionBy("folder"))
            retained_entries = older_entries.withColumn("live", is_active).filter(
                "live OR NOT superseded"
            )
            self._write_entries(
                retained_entries.drop("live", "superseded"), f"summary/load={cutoff}"
            )

    def _write_entries(self, entries: DataFrame, folder: str) -> None:
        # Write a single file so that the entries appear atomically. The folder may already exist from a failed attempt.
        entries.coalesce(1).write.mode("append").option("maxRecordsPerFile", 0).parquet(
            f"{self.path}/{folder}"
        )

    def _read_loads(self, folder: str, loads: list[str], schema: str) -> DataFrame:
        base_path = f"{self.path}/{folder}"
        schema = f"{schema}, load string"
        if not loads:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/load={load}" for load in loads))


class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with the changes, not the table. Requires a single writer.

    Changes are appended, and ``combine`` merges all versions of a key into one at read time. Every few loads are
    compacted into one at the next level, which keeps both read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._levels = LedgerTable(spark, path, f"{schema}, level int", part="level")
        self._combine = combine

    def merge(self, changes: DataFrame, receipts: DataFrame | None = None) -> None:
        """Upsert ``changes`` and record ``receipts``, the ids of their source inputs, in the same commit."""
        spark = self._levels.spark
        load_number = len(self._levels.entry_names()) + 1
        level = 0
        while load_number % _LOADS_PER_FOLD ** (level + 1) == 0:
            level += 1
        existing_df = (
            self._levels.read()
            if level
            else create_small_dataframe(spark, [], self._levels.schema)
        )
        # Put the existing rows first so that the union runs in this session: a stream's own session has AQE disabled.
        union_df = (
            existing_df.filter(F.col("level") < level)
            .drop("level")
            .unionByName(changes)
        )
        df = self._combine(union_df).withColumn("level", F.lit(level))
        self._levels.load(
            df,
            {
                APPEND: spark.range(level, level + 1),
                REPLACE: spark.range(level),
                RECEIPT: receipts,
            },
        )

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        versions = self._levels.read().drop("level")
        return (
            self._combine(versions) if len(self._levels.entry_names()) > 1 else versions
        )

    def receipts(self, name: str) -> DataFrame:
        """Return the ids of all processed inputs, as a single column ``name``."""
        return self._levels.receipts(name)


def _mark_superseded(entries: DataFrame) -> DataFrame:
    """Flag entries whose partition was replaced by a later load. Receipt entries are never superseded."""
    last_replace = F.max(F.when(F.col("action") == REPLACE, F.col("committed"))).over(
        Window.partitionBy("id")
    )
    is_older = F.col("committed") < F.coalesce(last_replace, F.lit(""))
    return entries.withColumn("superseded", (F.col("action") != RECEIPT) & is_older)
