"""Row numbers, running totals and medians over groups of any size.

A window function processes each group in one task. These operators range-partition on (group, order) instead, so a
large group spans consecutive partitions, and offset each partition by the total of the preceding ones. Range bounds
are sampled, so the partitioned rows are checkpointed: later passes and retried tasks all see the same partitions.
"""

import math
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from payslate.operators.lookups import broadcast_if_small
from payslate.operators.packs import repartition_packed
from payslate.session import checkpoint, get_shuffle_partitions, estimate_num_tasks

_RANGE_ID_COL = "_slice"
_GROUP_KEY_COL = "_group"
_SORT_BUCKET_COL = "_stretch"
_ROWS_PER_SORT_BUCKET = 250_000
_WIDE_ROWS_PER_PARTITION = 125_000
_SAMPLES_PER_PARTITION = 400


class RangePartitioner:
    """Splits ``rows`` into evenly sized range partitions by ``order``, with bounds that are computed once.

    Several DataFrames can therefore be co-partitioned, then grouped, joined and numbered without another shuffle.
    This sorts wide rows without ever shuffling them at full width.
    """

    column = _RANGE_ID_COL

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        # The bounds are embedded in the query plan, so stop before the first string column, which may be long or PII.
        fields = (rows.schema[name] for name in order)
        self._fields = list(
            takewhile(lambda field: field.dataType != StringType(), fields)
        )
        self._n_rows = n_rows = rows.count()
        self._width = max(
            estimate_num_tasks(rows.sparkSession, n_rows, _WIDE_ROWS_PER_PARTITION), 2
        )
        sample = rows.sample(
            fraction=min(self._width * _SAMPLES_PER_PARTITION / max(n_rows, 1), 1.0),
            seed=0,
        )
        sorted_keys = F.sort_array(
            F.collect_list(F.struct(*(field.name for field in self._fields)))
        )
        bounds = F.filter(
            "sample",
            lambda _, i: (i > 0)
            & (i.cast("bigint") * self._width % F.col("n") < self._width),
        )
        sample_summary = sample.agg(
            sorted_keys.alias("sample"), F.count("*").alias("n")
        )
        self._bounds = sample_summary.select(
            F.to_json(F.array_distinct(bounds))
        ).first()[0]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by range and store each row's partition id in :attr:`column`."""
        return self._send(rows.withColumn(_RANGE_ID_COL, self._search(self._fields)))

    def reach(self, rows: DataFrame, n_keys: int) -> DataFrame:
        """Replicate ``rows``, which have only the first ``n_keys`` sort columns, to every partition their key spans."""
        first_id, last_id = (
            self._search(self._fields[:n_keys], inclusive)
            for inclusive in (False, True)
        )
        return self._send(
            rows.withColumn(_RANGE_ID_COL, F.explode(F.sequence(first_id, last_id)))
        )

    def number(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
    ) -> DataFrame:
        """Repartition ``rows`` and number them like :func:`number_rows`. The input is read twice and must not change."""
        with_range_id = rows.withColumn(_RANGE_ID_COL, self._search(self._fields))
        with_offsets = _join_partition_summary(
            with_range_id,
            broadcast_if_small(
                _summarise_partitions(with_range_id, keys, F.count("*"))
            ),
            keys,
        )
        local_row_number = F.row_number().over(
            Window.partitionBy(_RANGE_ID_COL, *keys).orderBy(*order)
        )
        return self._send(with_offsets).select(
            *with_range_id.columns, (F.col("_before") + local_row_number).alias(name)
        )

    def _send(self, rows: DataFrame) -> DataFrame:
        return repartition_packed(rows, self._width, _RANGE_ID_COL, self._n_rows)

    def _search(self, fields: list, inclusive: bool = True) -> Column:
        """Count the bounds below a row's ``fields`` by binary search. Equal bounds count if ``inclusive``."""
        key = F.struct(*(field.name for field in fields))
        bounds = F.from_json(F.lit(self._bounds), ArrayType(StructType(fields)))

        def advance(position: Column, step: Column) -> Column:
            bound = F.get(bounds, position + step - 1)
            return F.when(
                bound <= key if inclusive else bound < key, position + step
            ).otherwise(position)

        steps = [
            1 << power for power in reversed(range((self._width - 1).bit_length()))
        ]
        # Make the result non-nullable so that the null filters Spark infers for joins do not repeat the search.
        return F.coalesce(F.aggregate(F.lit(steps), F.lit(0), advance), F.lit(0))


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: consecutive row numbers from 1 within each group of ``keys``, ascending by ``order``.

    Each row also gets a sort bucket id in ``_stretch``, for :func:`restore_order`. A bucket is one range partition, or
    several adjacent ones when the session has far more shuffle partitions than the data needs.
    """
    spark = rows.sparkSession
    sorted_df = _slice(rows, keys, order).sortWithinPartitions(*keys, *order)
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    summary = broadcast_if_small(
        _summarise_partitions(
            indexed_df, keys, F.count("*"), F.min("_position").alias("_first")
        )
    )

    n_rows = summary.agg(F.sum("_held")).first()[0] or 0
    n_buckets = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_SORT_BUCKET
    )
    partitions_per_bucket = math.ceil(get_shuffle_partitions(spark) / n_buckets)
    return _join_partition_summary(indexed_df, summary, keys).select(
        *rows.columns,
        (F.col("_before") + F.col("_position") - F.col("_first") + 1).alias(name),
        (F.col(_RANGE_ID_COL) / partitions_per_bucket)
        .cast("int")
        .alias(_SORT_BUCKET_COL),
    )


def restore_order(numbered_df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Sort the output of :func:`number_rows` by group and row number.

    Repartitioning by sort bucket avoids the sampling pass of ``orderBy``, which would run the joins twice.
    """
    bucketed = numbered_df.repartitionById(
        get_shuffle_partitions(numbered_df.sparkSession), F.col(_SORT_BUCKET_COL)
    )
    return bucketed.sortWithinPartitions(*keys, name).drop(_SORT_BUCKET_COL)


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the cumulative sum of ``value_col`` within each group by ``order``, including ties."""
    partitioned = checkpoint(_slice(rows, keys, order))
    summary = broadcast_if_small(
        _summarise_partitions(partitioned, keys, F.sum(value_col))
    )
    return _join_partition_summary(partitioned, summary, keys).select(
        *rows.columns, _running_total(keys, order, value_col).alias(name)
    )


def weighted_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute the exact weighted median of each group's non-null values: ``keys, n_values, lower_median, upper_median``.

    The lower median is the smallest value with at least half of the weight at or below it, and the upper median
    the smallest with more than half. Weights must be positive and default to 1. Equal values are aggregated before
    the shuffle, and only the partitions that contain the median are sorted.
    """
    histogram = (
        rows.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(
            F.count("*").alias("_count"),
            (F.count("*") if weight is None else F.sum(weight)).alias("_weight"),
        )
    )
    partitioned = checkpoint(_slice(histogram, keys, [value_col]))
    group_window = Window.partitionBy(_GROUP_KEY_COL)
    median_partitions = broadcast_if_small(
        _summarise_partitions(
            partitioned, keys, F.sum("_weight"), F.sum("_count").alias("n_values")
        )
        .withColumns(
            {
                "_total": F.sum("_held").over(group_window),
                "n_values": F.sum("n_values").over(group_window),
            }
        )
        .filter("2 * _before <= _total AND 2 * (_before + _held) >= _total")
    )
    return (
        _join_partition_summary(partitioned, median_partitions, keys)
        .withColumn(
            "_excess",
            2 * _running_total(keys, [value_col], "_weight") - F.col("_total"),
        )
        .groupBy(*keys, "n_values")
        .agg(
            F.min(F.when(F.col("_excess") >= 0, F.col(value_col))).alias(
                "lower_median"
            ),
            F.min(F.when(F.col("_excess") > 0, F.col(value_col))).alias("upper_median"),
        )
    )


def _slice(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    return partitioned.withColumn(_RANGE_ID_COL, F.spark_partition_id())


def _summarise_partitions(
    partitioned: DataFrame, keys: Sequence[str], subtotal: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's subtotal per partition (``_held``) and its total over preceding partitions (``_before``)."""
    preceding_window = (
        Window.partitionBy(_GROUP_KEY_COL)
        .orderBy(_RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy(_RANGE_ID_COL, *keys)
        .agg(subtotal.alias("_held"), *extra_aggs)
        .withColumn(_GROUP_KEY_COL, F.struct(*keys))
        .drop(*keys)
        .withColumn(
            "_before", F.coalesce(F.sum("_held").over(preceding_window), F.lit(0))
        )
    )


def _join_partition_summary(
    partitioned: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows to their partition's summary. Keys are compared as a struct, which makes the join null-safe."""
    return partitioned.withColumn(_GROUP_KEY_COL, F.struct(*keys)).join(
        summary, [_RANGE_ID_COL, _GROUP_KEY_COL]
    )


def _running_total(keys: Sequence[str], order: Sequence[str], value_col: str) -> Column:
    local_total = F.sum(value_col).over(
        Window.partitionBy(_RANGE_ID_COL, *keys).orderBy(*order)
    )
    return F.col("_before") + F.coalesce(local_total, F.lit(0))
