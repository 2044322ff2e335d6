"""Joins against control data (requests, runs, rules, code lists) that is normally small but never assumed to be."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payslate.session import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_PUSHED_IDS = 1_000
# Size of the id bitmap, which caps its broadcast at about a million 64-bit words.
_BITMAP_BITS = 1 << 26


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and, if it is small, return a snapshot of it with a broadcast hint.

    A larger DataFrame is returned unchanged and uses a shuffle join. Spark's own estimate is unreliable here: it
    multiplies the sizes of joined tables, and the facts are already shuffled by the time AQE has actual sizes.
    The snapshot also guarantees that the rows measured are the rows broadcast, and that all steps of a job see the
    same rules even if the source changes mid-job.
    """
    limited_df = df.limit(MAX_BROADCAST_ROWS + 1)
    if any("string" in dtype or "array" in dtype for _, dtype in df.dtypes):
        # Variable-length rows can be arbitrarily large, so also stop collecting at the first row past the byte limit.
        row_bytes = F.octet_length(F.struct(*df.columns).cast("string"))
        running_window = Window.partitionBy(F.spark_partition_id()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        limited_df = limited_df.withColumn(
            "_bytes", F.sum(row_bytes).over(running_window)
        ).filter(F.col("_bytes") - row_bytes <= MAX_BROADCAST_BYTES)
    collected = limited_df.toArrow()
    snapshot = collected.select(df.columns)
    is_truncated = (
        "_bytes" in limited_df.columns
        and (pc.max(collected["_bytes"]).as_py() or 0) > MAX_BROADCAST_BYTES
    )
    if (
        is_truncated
        or snapshot.num_rows > MAX_BROADCAST_ROWS
        or snapshot.nbytes > MAX_BROADCAST_BYTES
    ):
        return df
    return F.broadcast(df.sparkSession.createDataFrame(snapshot, df.schema))


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Return the ``rows`` whose integer ``column`` occurs in ``ids_df``.

    A short id list becomes a literal predicate, which prunes partitions and row groups or is pushed down to the
    source database. A long one uses a semi-join, and only the id range is pushed down.
    """
    ids_df = ids_df.select(column).filter(F.isnotnull(column))
    limit = min(MAX_PUSHED_IDS, MAX_BROADCAST_ROWS)
    if len(id_rows := ids_df.take(limit + 1)) > limit:
        id_rows = ids_df.distinct().take(limit + 1)
    if len(ids := sorted({int(row[0]) for row in id_rows})) > limit:
        within_range = F.col(column).between(
            *ids_df.agg(F.min(column), F.max(column)).first()
        )
        return rows.filter(within_range).join(ids_df, column, "left_semi")
    return rows.filter(f"{column} IN ({', '.join(map(str, ids))})" if ids else "false")


def split_by_candidate_ids(
    rows: DataFrame, ids_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose integer ``column`` may occur in ``ids_df`` and the rest.

    Null counts as an id. Only a bounded-size bitmap is broadcast, regardless of the number of ids. Bit collisions
    cause false positives, so the candidates still need an exact join.
    """
    bit_index = f"int(pmod(coalesce({column}, 0), {_BITMAP_BITS}))"
    word_index = F.expr(f"{bit_index} DIV 64")
    bit_mask = F.expr(f"shiftleft(1L, {bit_index} % 64)")
    bitmap = checkpoint(
        ids_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow lets Spark see their size and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
