"""Salted joins for data where a few keys dominate one side, such as the collective record for casual workers.

AQE splits a skewed join only if both sides come directly from a shuffle, which is not the case when many lines join
to one aggregated row of totals. It also detects skew by compressed size, which understates a repeated key.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.session import get_shuffle_partitions

MIN_HOT_ROWS = 2_000
# Fraction of a full table to sample for key counts when a job needs only part of it.
SAMPLED = 0.05
# Use more salt buckets per hot key than strictly needed, because several may hash to the same partition.
_OVERSPLIT_FACTOR = 4
_MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column``, including null, that are too frequent for one task, with salt bucket counts in ``pieces``.

    Rows are salted with a hash of the ``spread_by`` columns and their source partition id. This also spreads exact
    duplicates, and a retried task assigns the same salts as the first attempt.
    """

    column: str = ""
    spread_by: Sequence[str] = ()
    pieces: Mapping[int | str | None, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls, df: DataFrame, column: str, spread_by: Sequence[str], fraction: float = 1.0
    ) -> "HotKeys":
        """Find the keys in ``df`` with more rows than half an average shuffle partition.

        The counts affect how a join runs, not its result, so sampling a ``fraction`` of a large table is enough. Only
        the top thousand keys are salted; any other key has under a thousandth of the rows and is joined unsalted.
        """
        counts = (
            df.select(column).sample(fraction=fraction, seed=0).groupBy(column).count()
        )
        return cls.among(
            df,
            column,
            spread_by,
            counts.filter(F.col("count") > MIN_HOT_ROWS * fraction),
            fraction,
        )

    @classmethod
    def among(
        cls,
        df: DataFrame,
        column: str,
        spread_by: Sequence[str],
        counts: DataFrame,
        fraction: float = 1.0,
    ) -> "HotKeys":
        """Like :meth:`find`, but using precomputed ``counts``: (candidate key, count) rows for a ``fraction`` of ``df``."""
        top_keys = counts.orderBy(counts[1].desc()).take(_MAX_HOT_KEYS)
        if not top_keys:
            return cls(column)
        threshold = (
            df.count() * fraction / (2 * get_shuffle_partitions(df.sparkSession))
        )
        bucket_counts = {
            key: math.ceil(_OVERSPLIT_FACTOR * count / threshold)
            for key, count in top_keys
            if count > threshold
        }
        return cls(column, spread_by if bucket_counts else (), bucket_counts)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        """Merge the hot keys of both sides of a join, keeping the larger bucket count per key."""
        bucket_counts = {
            key: max(count, self.pieces.get(key, 1))
            for key, count in other.pieces.items()
        }
        return HotKeys(
            self.column or other.column,
            (*self.spread_by, *other.spread_by),
            {**self.pieces, **bucket_counts},
        )

    def split(
        self, skewed_df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt_col`` to ``skewed_df``, and replicate each row of ``other_df`` once per salt bucket of its key."""
        n_buckets = self._pieces_of_key()
        salt = F.pmod(F.hash(F.spark_partition_id(), *self.spread_by), n_buckets)
        return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _pieces_of_key(self) -> Column:
        key = F.col(self.column)
        n_buckets = F.when(key.isNull(), self.pieces.get(None, 1)).otherwise(1)
        if non_null_counts := {
            value: count for value, count in self.pieces.items() if value is not None
        }:
            buckets_by_key = F.map_from_arrays(
                F.lit(list(non_null_counts)), F.lit(list(non_null_counts.values()))
            )
            n_buckets = F.coalesce(F.try_element_at(buckets_by_key, key), n_buckets)
        return n_buckets


NO_HOT_KEYS = HotKeys()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys = NO_HOT_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Return ``left.join(right, on, how)`` with each side's hot keys salted. Without hot keys, this is a plain join."""
    if how != "inner" and (right_hot_keys.pieces or not how.startswith("left")):
        raise ValueError(f"a {how} join would keep the repeated rows")
    salt_cols = []
    if left_hot_keys.pieces:
        left, right = left_hot_keys.split(left, right, "_left_piece")
        salt_cols.append("_left_piece")
    if right_hot_keys.pieces:
        right, left = right_hot_keys.split(right, left, "_right_piece")
        salt_cols.append("_right_piece")
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)
