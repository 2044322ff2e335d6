"""Yearly slot totals per employee, updated incrementally as payroll runs close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import GRAND_TOTAL, MONEY, grand_total
from payslate.operators.amounts import preaggregate_by_employee, semi_join_facts
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.plans.payroll import Payroll
from payslate.sources.ledger import UpsertTable

_KEY = ["ternro", "year", "confnrocol"]
_SCHEMA = f"ternro bigint, year int, confnrocol int, signed_total {GRAND_TOTAL}"


class YearlySlotTotals:
    """A stored table of signed totals that counts every run exactly once. Each merge upserts only the affected keys."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, _sum_by_key)

    def merge_runs(self, payroll: Payroll, closed_runs: DataFrame) -> None:
        """Add the runs in ``closed_runs`` (``pronro, profecfin``) that have not been merged before.

        The new totals and their run ids are committed atomically, so an interrupted merge changes nothing and
        retries are idempotent. A run without an end date has no year and is skipped.
        """
        run_years = (
            closed_runs.select("pronro", F.year("profecfin").alias("year"))
            .dropna()
            .distinct()
        )
        new_runs = broadcast_if_small(
            run_years.join(self.merged_runs(), "pronro", "left_anti")
        )
        if new_runs.isEmpty():
            return
        payslips = filter_by_ids(payroll.tables.payslips, new_runs, "pronro").filter(
            F.isnotnull("ternro")
        )
        slot_amounts = semi_join_facts(payroll.fed_amounts(), payslips, in_parts=True)
        slot_amounts = preaggregate_by_employee(
            slot_amounts, ["confnrocol"], ["value"], payslips.count()
        ).join(new_runs, "pronro")
        self._table.merge(
            slot_amounts.select(*_KEY, F.col("value").alias("signed_total")),
            receipts=new_runs.select("pronro"),
        )

    def merged_runs(self) -> DataFrame:
        """Return the ``pronro`` of every run included in the totals."""
        return self._table.receipts("pronro")

    def read(self) -> DataFrame:
        """Return ``signed_total`` and its absolute value ``valor`` for each ``ternro, year, confnrocol``."""
        signed_total = F.col("signed_total").cast(MONEY)
        return self._table.read().select(
            *_KEY,
            signed_total.alias("signed_total"),
            F.abs(signed_total).alias("valor"),
        )


def _sum_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(grand_total("signed_total").alias("signed_total"))
