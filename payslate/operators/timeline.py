"""Flatten overlapping date ranges into a timeline with one value per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payslate.operators.skew import SAMPLED, HotKeys, salted_join
from payslate.session import checkpoint

# Any range between the years 1 and 9999 can be decomposed into blocks of up to 2**21 days.
_MAX_BLOCK_LEVEL = 21


def flatten_ranges(
    ranges: DataFrame, keys: Sequence[str], start_col: str, end_col: str, value_col: str
) -> DataFrame:
    """Flatten ranges into maximal non-overlapping ``valid_from, valid_to`` intervals of equal value per ``keys``.

    Ranges must be non-null and are inclusive at both ends. Where they overlap, the latest start takes precedence,
    with ties broken by the highest value, and an older range resumes when a newer one ends. The effective value can
    only change on a range's start date or the day after its end, so only those boundary days are processed. This
    bounds each window partition by the number of calendar days.
    """
    day_ranges = ranges.select(
        *keys,
        F.unix_date(F.to_date(start_col)).alias("first"),
        (F.unix_date(F.to_date(end_col)) + 1).alias("stop"),
        F.col(value_col).alias("value"),
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    segments = checkpoint(
        day_ranges.selectExpr(
            *keys, "stack(2, first, 1, value, stop, -1, NULL) AS (day, change, starter)"
        )
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"), F.max("starter").alias("starter"))
        .withColumns(
            {
                "n_covering": F.sum("change").over(day_window),
                "stop": F.lead("day").over(day_window),
            }
        )
        .filter("n_covering > 0")
        .select(*keys, "day", "stop", "starter")
    )
    started_df = segments.filter(F.isnotnull("starter")).withColumnRenamed(
        "starter", "value"
    )
    resumed_df = _lookup_latest_covering_value(
        segments.filter(F.isnull("starter")).drop("starter"), day_ranges, keys
    )
    is_new = (F.lag("value").over(day_window) != F.col("value")) | (
        F.lag("stop").over(day_window) != F.col("day")
    )
    return (
        started_df.unionByName(resumed_df)
        .withColumn("is_new", is_new)
        .withColumn("stretch", F.count_if("is_new").over(day_window))
        .groupBy(*keys, "stretch")
        .agg(
            F.date_from_unix_date(F.min("day")).alias("valid_from"),
            F.date_from_unix_date(F.max("stop") - 1).alias("valid_to"),
            F.max("value").alias(value_col),
        )
        .drop("stretch")
    )


def _lookup_latest_covering_value(
    days: DataFrame, day_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``value`` of the latest-starting range that covers each ``day``, avoiding a range join.

    Each range is decomposed into aligned blocks of 1, 2, 4, ... days, at most two of each size, and only the
    highest-precedence range is kept per block. A day falls in exactly one block of each size, so the lookup is an
    equi-join.
    """
    block_keys = [*keys, "level", "block"]
    hot_keys = HotKeys.find(
        day_ranges, keys[0], spread_by=["first", "stop", "value"], fraction=SAMPLED
    )
    latest_per_block = (
        salted_join(
            day_ranges.distinct(),
            days.select(*keys).distinct(),
            keys,
            hot_keys,
            how="left_semi",
        )
        .selectExpr("*", "explode(sequence(0, length(bin(stop - first)) - 1)) AS level")
        .selectExpr(
            "*", "-shiftright(-first, level) AS low", "shiftright(stop, level) AS high"
        )
        .filter("low < high")
        # Blocks low..high-1 are fully covered. Only the first and last can lack a sibling to merge with one level up.
        .selectExpr(
            "*",
            "explode(array(IF(low % 2 != 0, low, NULL), IF(high % 2 != 0, high - 1, NULL))) AS block",
        )
        .groupBy(*block_keys)
        .agg(F.max(F.struct("first", "value")).alias("winner"))
    )
    return (
        days.selectExpr("*", f"explode(sequence(0, {_MAX_BLOCK_LEVEL})) AS level")
        .selectExpr("*", "shiftright(day, level) AS block")
        .join(latest_per_block, block_keys)
        .groupBy(*days.columns)
        .agg(F.max("winner")["value"].alias("value"))
    )
