"""Audit of sign anomalies, which declarations hide by reporting absolute values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.money import MONEY
from payslate.operators.lookups import broadcast_if_small
from payslate.plans.batches import EMPLOYEE_KEYS, Batches
from payslate.session import new_workspace_path


def find_sign_anomalies(batches: Batches) -> DataFrame:
    """Return the employee totals whose sign differs from the majority sign for their slot and rule set."""
    slot_keys = ["repnro", "confnrocol"]
    signed_total = F.col("signed_total")
    totals = (
        batches.fed_by_employee()
        .groupBy(*EMPLOYEE_KEYS, *slot_keys)
        .agg(F.sum("value").cast(MONEY).alias("signed_total"))
    )
    # The totals are read twice and have about as many rows as the facts, too many for an uncompressed checkpoint.
    staging_path = new_workspace_path(totals.sparkSession, "signed-totals")
    totals.filter(signed_total != 0).write.option("compression", "zstd").parquet(
        staging_path
    )
    nonzero_totals = totals.sparkSession.read.schema(totals.schema).parquet(
        staging_path
    )
    majority_sign = (
        F.when(2 * F.count_if(signed_total < 0) > F.count("*"), -1)
        .otherwise(1)
        .alias("usual_sign")
    )
    return (
        nonzero_totals.join(
            broadcast_if_small(nonzero_totals.groupBy(*slot_keys).agg(majority_sign)),
            slot_keys,
        )
        .filter(F.signum(signed_total) != F.col("usual_sign"))
        .select(
            "bpronro",
            "ternro",
            "confnrocol",
            "usual_sign",
            "signed_total",
            F.abs(signed_total).alias("valor"),
        )
    )


def audit_hidden_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Find refunds and negative pay that the declarations report as amounts owed or earned."""
    return find_sign_anomalies(Batches.in_folder(spark, folder))
