"""Aggregate payslip details and accumulators into slot totals."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.functions.money import slot_total
from payslate.operators import lookups
from payslate.operators.lookups import filter_by_ids
from payslate.operators.packs import repartition_packed
from payslate.operators.rules import CONCEPT_QUANTITY
from payslate.operators.skew import HotKeys
from payslate.session import estimate_num_tasks

SOURCE_KEY = ["is_detail", "source_id"]
PARTITION_COLUMN = "_part"
PAYSLIPS_PER_TASK = 60_000

_BYTES_PER_ID = 8
_FACT_SAMPLE_FRACTION = 0.01
# The payslip id range is split into at most about 2**_ID_BUCKET_BITS buckets, which bounds their broadcast size.
_ID_BUCKET_BITS = 21
# Minimum average number of blocks of consecutive payslip ids per partition, to keep partitions balanced.
_BLOCKS_PER_PARTITION = 64


def union_amount_sources(
    details: DataFrame,
    accumulators: DataFrame,
    mappings: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union both fact tables as ``cliqnro, is_detail, source_id, amount, quantity`` plus the ``keep`` columns.

    If ``mappings`` is given, only the concepts and accumulators it references are read.
    """
    if mappings is not None:
        details = filter_by_ids(
            details,
            mappings.filter("is_detail").selectExpr("source_id AS concnro"),
            "concnro",
        )
        accumulators = filter_by_ids(
            accumulators,
            mappings.filter("NOT is_detail").selectExpr("source_id AS acunro"),
            "acunro",
        )
    detail_facts = details.selectExpr(
        "cliqnro", "true", "concnro", "dlimonto", "dlicant", *keep
    )
    accumulator_facts = accumulators.selectExpr(
        "cliqnro", "false", "acunro", "almonto", "NULL", *keep
    )
    return detail_facts.union(accumulator_facts).toDF(
        "cliqnro", *SOURCE_KEY, "amount", "quantity", *keep
    )


def semi_join_facts(
    facts: DataFrame, payslips: DataFrame, in_parts: bool = False
) -> DataFrame:
    """Return each detail or accumulator row of ``payslips`` once, with its payslip's columns (ids or dates only).

    This is the pipeline's largest join, so payslip statistics are computed first. Facts have no run id, but payslip
    ids increase over time, so pushing their range down to the scan lets a recent month skip the files of all earlier
    months. The payslips are broadcast if small enough. Otherwise only facts in id buckets that contain one of the
    payslips are shuffled, with hot keys salted. Each task then hash-joins its facts to a bounded number of payslips,
    so the facts are never sorted.

    ``in_parts`` is for callers that then aggregate by employee, which requires few payslips per task, so the
    broadcast is also capped at ``MAX_BROADCAST_ROWS``. It adds ``PARTITION_COLUMN``; including that column in the
    grouping keys avoids a second shuffle of the facts. Consecutive ids share a partition. Hashing ids individually
    would scatter each task's rows across all partitions, in packed batches that get smaller and compress worse as
    the payroll grows.
    """
    n_payslips, min_id, max_id = payslips.agg(
        F.count("*"), F.min("cliqnro"), F.max("cliqnro")
    ).first()
    facts = facts.filter(F.col("cliqnro").between(min_id, max_id))
    fits_broadcast = (
        n_payslips * len(payslips.columns) * _BYTES_PER_ID
        <= lookups.MAX_BROADCAST_BYTES
    )
    if fits_broadcast and not (in_parts and n_payslips > lookups.MAX_BROADCAST_ROWS):
        joined = facts.join(F.broadcast(payslips), "cliqnro")
        return joined.withColumn(PARTITION_COLUMN, F.lit(0)) if in_parts else joined
    bucket = F.shiftright(
        "cliqnro", max((max_id - min_id).bit_length() - _ID_BUCKET_BITS, 0)
    )
    payslip_buckets = F.broadcast(payslips.select(bucket.alias("_bucket")).distinct())
    facts = facts.join(payslip_buckets, bucket == F.col("_bucket"), "left_semi")
    hot_keys = HotKeys.find(
        facts, "cliqnro", spread_by=[], fraction=_FACT_SAMPLE_FRACTION
    )
    join_keys = ["cliqnro"]
    n_partitions = estimate_num_tasks(facts.sparkSession, n_payslips, PAYSLIPS_PER_TASK)
    if hot_keys.pieces:
        facts, payslips = hot_keys.split(facts, payslips, "_piece")
        join_keys.append("_piece")
    if in_parts:
        block_id = F.expr(
            f"cliqnro DIV {max(n_payslips // (n_partitions * _BLOCKS_PER_PARTITION), 1)}"
        )
        partition_id = F.pmod(F.hash(block_id, *join_keys[1:]), F.lit(n_partitions))
        facts, payslips = (
            repartition_packed(
                df.withColumn(PARTITION_COLUMN, partition_id),
                n_partitions,
                PARTITION_COLUMN,
                n_payslips,
            )
            for df in (facts, payslips)
        )
        join_keys.append(PARTITION_COLUMN)
    else:
        facts, payslips = (
            df.repartition(n_partitions, *join_keys) for df in (facts, payslips)
        )
    return facts.join(payslips.hint("shuffle_hash"), join_keys).drop("_piece")


def preaggregate_by_employee(
    facts: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    n_payslips: int,
) -> DataFrame:
    """Compute partial sums of ``sum_cols`` per ``pronro``, ``ternro`` and ``group_cols``, partitioned by employee.

    ``facts`` covers ``n_payslips`` payslips and comes from :func:`semi_join_facts` with ``in_parts`` set. The sums
    for a run and employee are shuffled as one row of arrays, so their keys are sent once, and a skewed employee
    produces one row per partition and run. Replicating the result per request and grouping it by employee plus any
    other columns then needs no shuffle.
    """
    base_keys = [PARTITION_COLUMN, "pronro", "ternro"]
    struct_cols = [*group_cols, *sum_cols]
    return (
        facts.groupBy(*base_keys, *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .groupBy(*base_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*struct_cols))).alias("sums"))
        .select(
            "pronro",
            "ternro",
            *(F.col("sums")[name].alias(name) for name in struct_cols),
        )
        .repartition(
            estimate_num_tasks(facts.sparkSession, n_payslips, PAYSLIPS_PER_TASK),
            "ternro",
        )
        .select("pronro", "ternro", F.inline(F.arrays_zip(*struct_cols)))
    )


def select_measure(kind: Column, amount: Column, quantity: Column) -> Column:
    """Select a fact's quantity or amount, depending on the rule kind."""
    return F.when(kind.isin(*CONCEPT_QUANTITY), quantity).otherwise(amount)


def map_facts_to_slots(
    facts: DataFrame, mappings: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fact and matching mapping, with the signed ``value`` it adds to slot ``confnrocol``.

    ``on`` lists additional join keys, such as the rule set.
    """
    measure = select_measure(F.col("kind"), F.col("amount"), F.col("quantity"))
    value = F.when(F.col("copies") == 1, measure).otherwise(measure * F.col("copies"))
    return (
        facts.join(mappings, [*on, *SOURCE_KEY])
        .withColumn("value", value)
        .drop("amount", "quantity")
    )


def total_amount_slots(slot_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, confnrocol, valor``: the absolute value of each slot's sum, or null if all its values are null."""
    return slot_values.groupBy(*keys, "confnrocol").agg(
        slot_total("value").alias("valor")
    )


def sum_signed_slots(
    slot_values: DataFrame, keys: Sequence[str], measures: Mapping[str, Collection[int]]
) -> DataFrame:
    """Group by ``keys`` and compute the signed sum of each measure's slots, for a small number of ``measures``."""
    sums = (
        F.sum(F.when(F.col("confnrocol").isin(list(slots)), F.col("value"))).alias(name)
        for name, slots in measures.items()
    )
    return slot_values.groupBy(*keys).agg(*sums)
