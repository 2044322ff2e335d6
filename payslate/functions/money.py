"""Exact decimal arithmetic for money. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
GRAND_TOTAL = "decimal(38,4)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def grand_total(amount: Column | str) -> Column:
    """Sum ``amount`` with enough precision for an entire payroll. Return null if all amounts are null."""
    return F.sum(amount).cast(GRAND_TOTAL)


def grand_total_or_zero(amount: Column | str) -> Column:
    """Sum ``amount`` like :func:`grand_total`, returning 0 instead of null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(GRAND_TOTAL)


def slot_total(amount: Column | str) -> Column:
    """Aggregate a slot's declared value. ``abs`` is applied after summing, so reversals offset their originals."""
    return F.abs(F.sum(amount)).cast(MONEY)
