"""Predict the probability that each employee starts a leave in the next quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.dates import months_apart
from payslate.plans.payroll import Payroll
from payslate.session import checkpoint, new_workspace_path

MONTHS_PER_QUARTER = 3
# Pseudocounts of paid months and leaves, used to smooth each employee's leave rate.
_PRIOR_MONTHS, _PRIOR_LEAVES = 6, 1
_QUARTERS_PER_YEAR = 4


def build_leave_examples(payroll: Payroll, cutoff: date | Column) -> DataFrame:
    """Build labelled point-in-time features per employee, as of ``cutoff`` and the start of each earlier quarter.

    There is one row per ``quarters_back`` and employee paid in the month before that quarter. Features use only
    earlier months, so no data from the cutoff onwards leaks into rows with ``quarters_back`` above 0.
    """

    def to_events(df: DataFrame, date_col: str, kind: str) -> DataFrame:
        month_no = months_apart(date_col, F.lit(cutoff)).alias("month_no")
        return df.select("ternro", month_no, F.lit(kind).alias("kind")).dropna()

    monthly_counts = (
        to_events(payroll.dated_payslips, "month", "payslips")
        .union(to_events(payroll.tables.leaves, "elfechadesde", "leaves"))
        .union(to_events(payroll.tables.hires, "altfec", "hires"))
        .groupBy("ternro", "month_no")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in ("payslips", "leaves", "hires")
            )
        )
    )
    month_offset = F.col("month_no") + MONTHS_PER_QUARTER * F.col("quarters_back")
    was_paid, started_leave, was_hired = (
        F.col(kind) > 0 for kind in ("payslips", "leaves", "hires")
    )
    n_quarters = (
        months_apart(F.lit(cutoff), F.lit(payroll.month_span[0]).cast("date"))
        / MONTHS_PER_QUARTER
    ).cast("int")
    return (
        monthly_counts.withColumn(
            "quarters_back",
            F.explode(F.sequence(F.lit(0), F.greatest(n_quarters, F.lit(0)))),
        )
        .filter(month_offset < MONTHS_PER_QUARTER)
        .groupBy("ternro", "quarters_back")
        .agg(
            F.bool_or(was_paid & (month_offset == -1)).alias("on_staff"),
            F.count_if(was_paid & (month_offset < 0)).alias("paid_months"),
            F.sum(F.when(month_offset < 0, F.col("leaves")).otherwise(0)).alias(
                "earlier_leaves"
            ),
            F.count_if(started_leave & (month_offset < 0)).alias("leave_months"),
            F.bool_or(
                started_leave & month_offset.between(-MONTHS_PER_QUARTER, -1)
            ).alias("recent_leave"),
            F.bool_or(
                was_hired & month_offset.between(-2 * MONTHS_PER_QUARTER, -1)
            ).alias("recent_hire"),
            F.bool_or(started_leave & (month_offset >= 0)).alias("took_leave"),
        )
        .filter("on_staff")
    )


def fit_leave_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the quarters before the cutoff."""
    features = _feature_columns()
    history = examples.filter("quarters_back > 0").select(
        F.array(*features), F.col("took_leave").cast("double")
    )
    # Add one all-zero example per class, as in Laplace smoothing, so the fit stays finite if either or both are missing.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id"
    )
    training = (
        history.union(pseudo_examples)
        .toDF("features", "label")
        .withColumn("features", array_to_vector("features"))
    )
    return LogisticRegression(regParam=0.001, tol=1e-4).fit(training)


def score_leave_risk(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict each current employee's ``probability`` of starting a leave in the quarter beginning at the cutoff."""
    current = examples.filter("quarters_back = 0").withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(current).select(
        "ternro", "earlier_leaves", "took_leave", probability
    )


def _feature_columns() -> list[Column]:
    exposure = F.col("paid_months") + _PRIOR_MONTHS
    log_rates = [
        F.log((F.col(count_col) + _PRIOR_LEAVES) / exposure)
        for count_col in ("earlier_leaves", "leave_months")
    ]
    season_flags = [
        F.col("quarters_back") % _QUARTERS_PER_YEAR == season
        for season in range(_QUARTERS_PER_YEAR)
    ]
    return [
        *log_rates,
        *(
            flag.cast("double")
            for flag in [F.col("recent_leave"), F.col("recent_hire"), *season_flags]
        ),
    ]


def leave_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all data before the last three months, save the model and use it to score those months."""
    payroll = Payroll.in_folder(spark, folder)
    cutoff = F.add_months(
        F.lit(payroll.month_span[1]).cast("date"), 1 - MONTHS_PER_QUARTER
    )
    examples = checkpoint(build_leave_examples(payroll, cutoff))
    path = new_workspace_path(spark, "leave-risk")
    fit_leave_risk(examples).save(path)
    return score_leave_risk(examples, LogisticRegressionModel.load(path))
