"""Cluster employees into segments by pay profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.session import checkpoint
from payslate.sources.tables import scan_payroll_tables

FEATURES = ["credits", "debits", "items"]


def build_pay_profiles(payslips: DataFrame, details: DataFrame) -> DataFrame:
    """Compute each employee's per-payslip averages: credits and deductions (log-scaled) and detail row count."""
    amount = F.col("dlimonto")
    payslip_totals = details.groupBy("cliqnro").agg(
        F.sum(F.when(amount > 0, amount)).alias("credits"),
        F.sum(F.when(amount < 0, amount)).alias("debits"),
        F.count("*").alias("items"),
    )
    log_means = (
        F.log1p(
            F.coalesce(F.abs(F.sum(name)).cast("double"), F.lit(0.0)) / F.count("*")
        ).alias(name)
        for name in ("credits", "debits")
    )
    return (
        payslips.filter(F.isnotnull("ternro"))
        .join(payslip_totals, "cliqnro")
        .groupBy("ternro")
        .agg(*log_means, F.avg("items").alias("items"))
    )


def segment_profiles(
    profiles: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised features."""
    features = checkpoint(profiles)
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=n_segments, predictionCol="segment", maxIter=100, tol=1e-3, seed=seed
    ).fit(scaled)
    return model.transform(scaled).select(*profiles.columns, "segment")


def employee_pay_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each employee to one of five segments by average credits, deductions and number of pay items."""
    tables = scan_payroll_tables(spark, folder)
    return segment_profiles(build_pay_profiles(tables.payslips, tables.details))
