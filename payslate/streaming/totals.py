"""Streaming aggregations over payslip facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payslate.functions.money import (
    GRAND_TOTAL,
    MONEY,
    grand_total,
    grand_total_or_zero,
)
from payslate.operators.amounts import (
    map_facts_to_slots,
    preaggregate_by_employee,
    semi_join_facts,
    union_amount_sources,
)
from payslate.operators.lookups import filter_by_ids
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint, new_workspace_path
from payslate.sources.ledger import LedgerTable, UpsertTable
from payslate.streaming.job import StreamingJob

_SLOT_KEYS = ["pronro", "ternro", "confnrocol"]
_METRICS_SCHEMA = f"n_values bigint, signed_total {GRAND_TOTAL}"


class SlotTotals(StreamingJob):
    """Maintains slot totals per run and employee under the standard rule set.

    The table stores signed sums, so a reversal offsets its original regardless of arrival order. Facts that arrive
    before their payslip are buffered in a separate table and added in the micro-batch that contains the payslip.
    """

    @property
    def table(self) -> UpsertTable:
        """The upsert table that stores the slot totals."""
        schema = f"pronro bigint, ternro bigint, confnrocol int, {_METRICS_SCHEMA}"
        return UpsertTable(
            self.spark,
            f"{self.target}/totals",
            schema,
            lambda df: _aggregate_totals(df, _SLOT_KEYS),
        )

    @property
    def early(self) -> LedgerTable:
        """Aggregates of the facts that arrived before their payslip, partitioned by arrival micro-batch."""
        schema = f"cliqnro bigint, confnrocol int, {_METRICS_SCHEMA}, epoch bigint"
        return LedgerTable(self.spark, f"{self.target}/early", schema, part="epoch")

    def writer(self) -> DataStreamWriter:
        self.tables().verify("confrep", "catalogo")
        facts = union_amount_sources(self.arriving("detliq"), self.arriving("acu_liq"))
        return facts.unionByName(
            self.arriving("cabliq"), allowMissingColumns=True
        ).writeStream.foreachBatch(self.add)

    def add(self, batch_df: DataFrame, epoch: int) -> None:
        """Merge a micro-batch of facts and payslips into the totals, skipping it if it was already committed."""
        if not self.table.receipts("epoch").filter(F.col("epoch") == epoch).isEmpty():
            return
        facts = batch_df.dropna(subset=["cliqnro", "is_detail"]).drop("pronro")
        feeds = Payroll(self.tables()).feeds()
        metrics = {"n_values": F.col("copies"), "signed_total": F.col("value")}
        slot_facts = (
            map_facts_to_slots(facts, feeds)
            .withColumns(metrics)
            .select("cliqnro", "confnrocol", *metrics)
        )

        payslip_lookup = checkpoint(
            self.payslips_of(checkpoint(slot_facts.select("cliqnro").distinct()))
        )
        unmatched_ids = payslip_lookup.filter("on_record IS NULL").select("cliqnro")
        unmatched = _aggregate_totals(
            semi_join_facts(slot_facts, unmatched_ids), ["cliqnro", "confnrocol"]
        )
        self.early.replace(
            unmatched.withColumn("epoch", F.lit(epoch)), self.epoch_id(epoch)
        )

        matched = semi_join_facts(
            slot_facts,
            payslip_lookup.filter("on_record").drop("on_record"),
            in_parts=True,
        )
        matched = preaggregate_by_employee(
            matched.dropna(subset=_SLOT_KEYS),
            ["confnrocol"],
            list(metrics),
            payslip_lookup.count(),
        )
        if epoch > 0:
            new_payslips = batch_df.filter("is_detail IS NULL").selectExpr(
                "cliqnro", "pronro", "empleado AS ternro"
            )
            buffered_facts = (
                self.early.read().filter(F.col("epoch") < epoch).drop("epoch")
            )
            matched = matched.unionByName(
                semi_join_facts(buffered_facts, new_payslips).drop("cliqnro")
            )
        self.table.merge(
            matched.dropna(subset=_SLOT_KEYS), receipts=self.epoch_id(epoch)
        )

    def payslips_of(self, payslip_ids: DataFrame) -> DataFrame:
        """Look up the run and employee for distinct payslip ids, flagging matches with ``on_record``.

        The ids, or their range, are pushed down to the scan.
        """
        payslips = filter_by_ids(self.tables().payslips, payslip_ids, "cliqnro")
        return payslip_ids.join(
            payslips.withColumn("on_record", F.lit(True)), "cliqnro", "left"
        )

    def result(self) -> DataFrame:
        """Return the value count and the absolute total ``valor`` per ``pronro, ternro, confnrocol``."""
        return self.table.read().select(
            *_SLOT_KEYS, "n_values", F.abs("signed_total").cast(MONEY).alias("valor")
        )


def _aggregate_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    agg_exprs = F.sum("n_values").alias("n_values"), grand_total("signed_total").alias(
        "signed_total"
    )
    return df.groupBy(*keys).agg(*agg_exprs)


class RunControlTotals(StreamingJob):
    """Matches payslips to details in any arrival order and maintains control totals per run.

    A stream-stream join would keep every detail in state indefinitely. Aggregating the union of the streams by payslip
    keeps one state row per payslip instead, and its run is populated as soon as the payslip arrives.
    """

    @property
    def table(self) -> UpsertTable:
        """The upsert table that stores the totals for each matched payslip."""
        schema = f"pronro bigint, cliqnro bigint, n_details bigint, credits {GRAND_TOTAL}, debits {GRAND_TOTAL}"
        return UpsertTable(self.spark, f"{self.target}/payslips", schema, self._latest)

    def writer(self) -> DataStreamWriter:
        details = self.arriving("detliq").select(
            "cliqnro", "dlimonto", F.lit(True).alias("is_detail")
        )
        amount = F.col("dlimonto")
        return (
            details.unionByName(
                self.arriving("cabliq").select("cliqnro", "pronro"),
                allowMissingColumns=True,
            )
            .filter(F.isnotnull("cliqnro"))
            .groupBy("cliqnro")
            .agg(
                F.max("pronro").alias("pronro"),
                F.count("is_detail").alias("n_details"),
                grand_total_or_zero(F.when(amount > 0, amount)).alias("credits"),
                grand_total_or_zero(F.when(amount < 0, amount)).alias("debits"),
            )
            .filter("pronro IS NOT NULL AND n_details > 0")
            .writeStream.outputMode("update")
            .foreachBatch(lambda updates, _epoch: self.table.merge(updates))
        )

    def result(self) -> DataFrame:
        """Return the matched payslip count, detail count, and sums of positive and negative amounts per run."""
        return (
            self.table.read()
            .groupBy("pronro")
            .agg(
                F.count("*").alias("n_payslips"),
                F.sum("n_details").alias("n_details"),
                *(grand_total(name).alias(name) for name in ("credits", "debits")),
            )
        )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        """Return the latest totals for each payslip.

        The metrics only grow in magnitude, so their extreme values are the latest and replays are idempotent.
        """
        return versions.groupBy("cliqnro", "pronro").agg(
            F.max("n_details").alias("n_details"),
            F.max("credits").alias("credits"),
            F.min("debits").alias("debits"),
        )


def stream_slot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all details and accumulators into a new table of slot totals per run and employee."""
    return SlotTotals(
        spark, folder, new_workspace_path(spark, "slot-totals")
    ).catch_up()


def stream_run_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payslips and details into control totals per payroll run."""
    return RunControlTotals(
        spark, folder, new_workspace_path(spark, "control-totals")
    ).catch_up()
