"""History of employee assignments to funds, insurers and cost centres."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.functions.dates import OPEN_END_DATE
from payslate.operators.timeline import flatten_ranges
from payslate.session import new_workspace_path
from payslate.sources.tables import scan_payroll_tables

PERSON_TYPE_KEY = ["ternro", "tenro"]


def is_complete_assignment() -> Column:
    """Return a predicate that checks that the person, structure type, structure and start date are non-null."""
    return (
        F.isnotnull("ternro")
        & F.isnotnull("tenro")
        & F.isnotnull("estrnro")
        & F.isnotnull("htetdesde")
    )


def write_timeline(assignments: DataFrame, output_path: str) -> DataFrame:
    """Write and return a timeline with one structure per person, type and day.

    The timeline is written to ``<output_path>/timeline``, which must not already exist. Incomplete rows and rows
    that end before they start are written to ``<output_path>/quarantine``.
    """
    end_date = F.coalesce("htethasta", F.lit(OPEN_END_DATE))
    defect = F.when(~is_complete_assignment(), "incomplete").when(
        end_date < F.col("htetdesde"), "reversed"
    )
    flagged = assignments.withColumn("defect", defect)
    flagged.filter(F.isnotnull("defect")).write.parquet(f"{output_path}/quarantine")

    valid_assignments = flagged.filter(F.isnull("defect")).withColumn(
        "htethasta", end_date
    )
    timeline = flatten_ranges(
        valid_assignments, PERSON_TYPE_KEY, "htetdesde", "htethasta", "estrnro"
    )
    timeline.write.parquet(f"{output_path}/timeline")
    return assignments.sparkSession.read.schema(timeline.schema).parquet(
        f"{output_path}/timeline"
    )


def count_yearly_transfers(assignments: DataFrame) -> DataFrame:
    """Count transfers between structures per type and year, ordering assignments by start date, then structure.

    Transitions are computed within each day and then across days, so no window partition holds a person's full history.
    """
    history = (
        assignments.filter(is_complete_assignment())
        .select(*PERSON_TYPE_KEY, "htetdesde", "estrnro")
        .distinct()
    )
    intraday_window = Window.partitionBy(*PERSON_TYPE_KEY, "htetdesde").orderBy(
        "estrnro"
    )
    full_day_window = intraday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = history.withColumns(
        {
            "from_estrnro": F.lag("estrnro").over(intraday_window),
            "last_of_day": F.max("estrnro").over(full_day_window),
        }
    )
    interday_window = Window.partitionBy(*PERSON_TYPE_KEY).orderBy("htetdesde")
    intraday_transitions = history.filter(F.isnotnull("from_estrnro")).withColumn(
        "days", F.lit(0)
    )
    interday_transitions = history.filter(F.isnull("from_estrnro")).withColumns(
        {
            "from_estrnro": F.lag("last_of_day").over(interday_window),
            "days": F.datediff("htetdesde", F.lag("htetdesde").over(interday_window)),
        }
    )
    return (
        intraday_transitions.unionByName(interday_transitions)
        .filter("from_estrnro != estrnro")
        .groupBy(
            "tenro",
            F.year("htetdesde").alias("year"),
            "from_estrnro",
            F.col("estrnro").alias("to_estrnro"),
        )
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct("ternro").alias("n_persons"),
            F.avg("days").alias("mean_days"),
        )
    )


def assignment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve overlaps in the assignment history and materialise the resulting timeline."""
    return write_timeline(
        scan_payroll_tables(spark, folder).assignments,
        new_workspace_path(spark, "assignments"),
    )


def structure_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly transfers between pension funds, health insurers, cost centres and other structures."""
    return count_yearly_transfers(scan_payroll_tables(spark, folder).assignments)
