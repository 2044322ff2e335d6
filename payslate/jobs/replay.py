"""Build the point-in-time history of declared totals from late-arriving details and accumulators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import MONEY
from payslate.operators.amounts import (
    map_facts_to_slots,
    semi_join_facts,
    union_amount_sources,
)
from payslate.operators.filings import fact_changes
from payslate.operators.ordered import number_rows, running_total
from payslate.plans.batches import Batches
from payslate.session import checkpoint, new_workspace_path

_TOTAL_KEY = ["bpronro", "ternro", "confnrocol"]


def total_history(batches: Batches, filings: DataFrame) -> DataFrame:
    """Return one row per request, employee, slot and timestamp at which ``filings`` change the absolute total.

    Original facts are summed only for employees affected by a filing. That baseline seeds the running total as a
    delta with a null timestamp.
    """
    tables, mappings = batches.tables, batches.feeds()
    details, accumulators = (
        fact_changes(tables, filings, table) for table in ("detliq", "acu_liq")
    )
    facts = union_amount_sources(details, accumulators, keep=["novfec", "n_copies"])
    facts = semi_join_facts(facts, batches.selected.filter(F.isnotnull("ternro"))).join(
        batches.listed, "pronro"
    )
    grouped_facts = map_facts_to_slots(facts, mappings, on=["repnro"]).groupBy(
        *_TOTAL_KEY, F.col("novfec").alias("valid_from")
    )
    deltas = checkpoint(
        grouped_facts.agg(
            F.sum(F.col("value") * F.col("n_copies")).alias("change")
        ).filter("change != 0")
    )

    deltas_with_baseline = deltas.unionByName(
        _compute_baseline_sums(batches, deltas), allowMissingColumns=True
    )
    old_total = F.abs(F.col("total") - F.col("change")).cast(MONEY)
    new_total = F.abs("total").cast(MONEY)
    versions = (
        running_total(
            deltas_with_baseline, _TOTAL_KEY, ["valid_from"], "change", "total"
        )
        .select(
            *_TOTAL_KEY,
            "valid_from",
            old_total.alias("old_valor"),
            new_total.alias("new_valor")
        )
        .filter("valid_from IS NOT NULL AND old_valor != new_valor")
    )
    numbered_versions = number_rows(
        checkpoint(versions), _TOTAL_KEY, ["valid_from"], "version"
    )
    end_times = numbered_versions.selectExpr(
        *_TOTAL_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    history = numbered_versions.join(end_times, [*_TOTAL_KEY, "version"], "left")
    return history.select(
        *_TOTAL_KEY, "valid_from", "valid_to", "old_valor", "new_valor"
    )


def _compute_baseline_sums(batches: Batches, deltas: DataFrame) -> DataFrame:
    """Compute pre-filing totals for the keys in ``deltas``. Joining on employee alone avoids reshuffling the facts."""
    total_key = F.struct("bpronro", "confnrocol")
    affected_batches = batches.of_employees(deltas)
    changed_keys = (
        deltas.groupBy("ternro")
        .agg(F.collect_set(total_key).alias("changed"))
        .repartition(affected_batches.width, "ternro")
    )
    mapped_facts = affected_batches.fed_by_employee().join(
        changed_keys.hint("shuffle_hash"), "ternro"
    )
    return (
        mapped_facts.filter(F.array_contains("changed", total_key))
        .groupBy(*_TOTAL_KEY)
        .agg(F.sum("value").alias("change"))
    )


def replay_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay late-arriving details and accumulators in event-time order into a new history table of slot totals."""
    batches = Batches.in_folder(spark, folder)
    target = new_workspace_path(spark, "total-history")
    history = total_history(batches, batches.tables["novedad"])
    history.write.parquet(target)
    return spark.read.schema(history.schema).parquet(target)
