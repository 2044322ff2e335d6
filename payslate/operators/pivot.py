"""Pivot mapped slot values into one wide row per employee.

Values are aggregated map-side, and the number of joins and shuffles does not depend on the number of slots.
The slots are nested in one struct column, which later joins and sorts copy as a block instead of field by field.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.money import MONEY

RepartitionFn = Callable[[DataFrame], DataFrame]


def pivot_amount_slots(
    slot_values: DataFrame,
    keys: Sequence[str],
    slots: Sequence[int],
    repartition: RepartitionFn | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` with the signed sum of each slot, to be read with :func:`get_slot_amount`.

    Whole parts and non-zero fractional parts (in ten-thousandths) are summed separately, as integers. This is exact far
    beyond the range of the money type, and several times faster than decimals when every row updates dozens of sums.

    If ``repartition`` is given, values are pre-aggregated by ``first_by``. ``repartition`` then shuffles the partial sums
    to their target partitions and adds ``keys``. Each slot stays a separate column, which compresses best when packed.
    """
    stack_expr = "stack(2, true, bigint(value), false, bigint((value - bigint(value)) * 10000)) AS (is_whole, units)"
    sum_exprs = (
        F.expr(f"sum(IF(confnrocol = {slot}, units, NULL)) AS a{slot}")
        for slot in slots
    )
    whole, fraction = (
        F.expr(f"any_value(IF({condition}, totals, NULL), true)")
        for condition in ("is_whole", "NOT is_whole")
    )
    units = slot_values.selectExpr("*", stack_expr).filter("is_whole OR units != 0")
    slot_cols = [f"a{slot}" for slot in slots]
    sums = units.groupBy(*(first_by if repartition else keys), "is_whole").agg(
        *sum_exprs
    )
    if repartition:
        sums = (
            repartition(sums)
            .groupBy(*keys, "is_whole")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in slot_cols))
        )
    return (
        sums.selectExpr(*keys, "is_whole", f"struct({', '.join(slot_cols)}) AS totals")
        .groupBy(*keys)
        .agg(
            F.struct(whole.alias("whole"), fraction.alias("fraction")).alias("amounts")
        )
    )


def get_slot_amount(slot: int) -> Column:
    """Return a slot's absolute total from the output of :func:`pivot_amount_slots`, or null if it has no amount."""
    return F.expr(
        f"CAST(abs(amounts.whole.a{slot} + coalesce(amounts.fraction.a{slot}, 0) * 0.0001) AS {MONEY})"
    )


def get_amounts_as_doubles(slots: Sequence[int]) -> Column:
    """Return the absolute totals of ``slots`` as an array of doubles for numerical work, with 0 for missing amounts."""

    def combine_parts(whole: Column, fraction: Column) -> Column:
        return F.abs(
            F.coalesce(whole, F.lit(0)) + F.coalesce(fraction, F.lit(0)) / 10000
        )

    parts = (
        F.array(*(f"amounts.{part}.a{slot}" for slot in slots))
        for part in ("whole", "fraction")
    )
    return F.zip_with(*parts, combine_parts).alias("totals")


def pivot_code_slots(
    candidates: DataFrame,
    keys: Sequence[str],
    slots: Sequence[int],
    code_lookup: DataFrame,
    repartition: RepartitionFn | None = None,
) -> DataFrame:
    """Return one row per ``keys`` with the maximum code of each slot, to be read with :func:`get_slot_code`.

    The aggregation takes the maximum rank, which avoids a sort, and only those ranks are resolved in ``code_lookup``.
    ``repartition`` shuffles the rows to their target partitions before the lookup, while they are still small.
    """
    rank_exprs = (
        F.expr(f"max(IF(confnrocol = {slot}, rank, NULL)) AS c{slot}") for slot in slots
    )
    codes_by_rank = code_lookup.agg(F.sort_array(F.collect_set("code"))["raw"]).scalar()
    max_ranks = candidates.groupBy(*keys).agg(*rank_exprs)
    max_ranks = (repartition(max_ranks) if repartition else max_ranks).withColumn(
        "by_rank", codes_by_rank
    )
    codes = F.struct(*(F.expr(f"by_rank[c{slot}] AS c{slot}") for slot in slots))
    return max_ranks.withColumn("codes", codes).drop(
        "by_rank", *(f"c{slot}" for slot in slots)
    )


def get_slot_code(slot: int) -> Column:
    """Return a slot's code from the output of :func:`pivot_code_slots`, or null if it has no code."""
    return F.col(f"codes.c{slot}")
