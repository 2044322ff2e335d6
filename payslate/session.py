"""Spark session setup and the shared checkpoint directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only: these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One declaration generates more classes than the default codegen cache holds, so each later one would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression dominates the planning of a 114-column projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_HINT_LOGGER = "org.apache.spark.sql.catalyst.analysis.HintErrorLogger"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("payslate").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Control tables always have a broadcast hint, and Spark warns each time one is used outside a join.
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _HINT_LOGGER, "ERROR"
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the task count needed to keep the cores busy with at most about ``rows_per_task`` rows per task.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, a poor predictor of task memory, and it
    never exceeds the session's shuffle partition count.
    """
    return max(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        math.ceil(n_rows / rows_per_task),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine takes a temporary folder. A cluster has to name a shared one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="payslate-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the checkpoint directory, for a job with no explicit target."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, funcs: Sequence[Callable]) -> list:
    """Run independent ``funcs`` in threads so that their Spark jobs run concurrently, and return the results."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
