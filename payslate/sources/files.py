"""File listing helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def list_loads(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the ``load=<name>`` subfolders of ``folder``, oldest first. ``folder`` may be a glob."""
    return sorted(
        path.rpartition("load=")[2] for path in glob_paths(spark, f"{folder}/load=*")
    )


def generate_load_name(spark: SparkSession, folder: str) -> str:
    """Generate a load name that sorts after all those in ``folder`` and is unique across concurrent writers."""
    existing_loads = list_loads(spark, folder)
    sequence_number = (
        int(existing_loads[-1].partition("-")[0]) + 1 if existing_loads else 1
    )
    return f"{sequence_number:08d}-{uuid.uuid4().hex[:8]}"
