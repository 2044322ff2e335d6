"""DataFrame helpers shared by the text operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.lookups import broadcast_if_small
from payslate.operators.skew import HotKeys, salted_join
from payslate.session import new_workspace_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. The regex skips separators that are already a single space."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def pack_row(columns: Sequence[str] | None) -> Column:
    """Pack ``columns`` (all by default) into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*(columns or ["*"])).alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the :func:`pack_row` struct and append ``new_columns``, which replace any columns of the same name."""
    row_columns = {
        name: df["row"][name]
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    }
    return df.select(
        *(column.alias(name) for name, column in {**row_columns, **new_columns}.items())
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as a write finishes, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared workspace and read it back.

    Unlike a checkpoint, the result is compressed and supports pruning.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def spread_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per ``key``, salting hot keys by the ``salt_by`` column."""
    return salted_join(df, lookup, [key], HotKeys.find(df, key, [salt_by]), how=how)


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` into rows that match ``lookup`` on ``key`` (None if ``lookup`` is empty) and unmatched rows.

    Matched rows include the lookup's columns. Its keys are usually few and hot, so it is broadcast if its measured
    size is small; otherwise a salted join is used.
    """
    maybe_broadcast = broadcast_if_small(lookup)
    if maybe_broadcast.isEmpty():
        return None, df
    if maybe_broadcast is not lookup:
        return df.join(maybe_broadcast, key), df.join(maybe_broadcast, key, "left_anti")
    lookup = materialise(lookup, "listed-keys")
    hot_keys = HotKeys.find(df, key, [salt_by])
    return salted_join(df, lookup, [key], hot_keys), salted_join(
        df, lookup, [key], hot_keys, how="left_anti"
    )
