"""Tests that declaration shuffles stay small and grow no faster than the payroll data."""

from pyspark.sql import functions as F

from payslate import Batches
from payslate.operators import amounts, lookups
from payslate.operators.packs import MIN_PACKED_ROWS, repartition_packed
from payslate.operators.pivot import get_slot_amount, pivot_amount_slots
from payslate.plans import declaration
from payslate.sources.ledger import LedgerTable
from payslate.streaming.requests import RequestQueue
from tests.payrolls import append_rows, make_march_payroll, make_request_row
from tests.support import (
    append_to_tables,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_scaling import parse_shuffles

PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffled_rows(df) -> int:
    """Return the number of shuffle records written while collecting ``df``. Requires AQE to be disabled."""

    def sum_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )

    return sum_records_written(df._jdf.queryExecution().executedPlan())


def test_adjacent_payslips_are_colocated_in_balanced_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(amounts, "PAYSLIPS_PER_TASK", 8_000)
    facts, payslips = (spark.range(-32_000, 32_000).toDF("cliqnro") for _ in range(2))
    by_partition = amounts.semi_join_facts(facts, payslips, in_parts=True).groupBy(
        amounts.PARTITION_COLUMN
    )
    _, sizes, adjacent_counts = zip(
        *collect_sorted_rows(
            by_partition.agg(
                F.count("*"), F.count_if(F.col("cliqnro").between(1_000, 1_249))
            )
        )
    )
    assert sum(sizes) == 64_000 and max(sizes) < 12_000
    assert sum(map(bool, adjacent_counts)) <= 2


def test_lines_are_checkpointed_once_when_requests_share_runs(
    spark, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = declaration.checkpoint
    monkeypatch.setattr(
        declaration,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    repeated_requests = [
        make_request_row(batch_id, "10,11") for batch_id in (30, 31, 32)
    ]
    batches = Batches.in_folder(
        spark,
        append_to_tables(
            tmp_path,
            **append_rows(make_march_payroll(), batch_proceso=repeated_requests),
        ),
    )
    declaration_df = declaration.build_declaration(batches.where("bpronro >= 30"))
    assert [df.count() for df in checkpointed_dfs] == [7]
    lines = list(enumerate([1, 2, 3, 3, 4, 5, 5], 1))
    expected = [(batch_id, *line) for batch_id in (30, 31, 32) for line in lines]
    assert (
        collect_sorted_rows(declaration_df, "bpronro", "num_linea", "ternro")
        == expected
    )


def test_assignments_are_filtered_by_request_end_dates_before_shuffle(
    spark, tmp_path, settings
):
    settings(PLAIN_SHUFFLE_SETTINGS)
    boundary_rows = [
        (1, 50, 1, "2020-01-01", "2024-03-15"),
        (2, 50, 2, "2024-03-31", None),
    ]
    out_of_range_rows = [
        (3, 50, 1, "2020-01-01", "2024-03-14"),
        (3, 50, 1, "2024-04-01", None),
    ] * 500
    requests = [make_request_row(1, "10", end="15/03/2024"), make_request_row(2, "10")]
    tables = {
        **make_march_payroll(),
        "batch_proceso": requests,
        "his_estructura": boundary_rows + out_of_range_rows,
    }
    codes = Batches.in_folder(spark, append_to_tables(tmp_path, **tables)).codes([11])
    assert sorted(codes.collect()) == [(1, 1, 11, "IPS"), (2, 2, 11, "AFP")]
    assert count_shuffled_rows(codes) < 100


def test_employees_at_end_shuffles_large_payslip_table_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(amounts, "PAYSLIPS_PER_TASK", 1)
    tables = append_rows(
        make_march_payroll(),
        batch_proceso=[make_request_row(30, "11,12")],
        cabliq=[(9, 12, 7), (10, 12, None)],
    )
    employees = Batches.in_folder(
        spark, append_to_tables(tmp_path, **tables)
    ).employees_at_end
    assert parse_shuffles(get_physical_plan(employees)) == [("ternro", 10)]
    expected = [
        *((7, person_id) for person_id in range(1, 7)),
        (8, 7),
        (30, 5),
        (30, 7),
    ]
    assert collect_sorted_rows(employees, "bpronro", "ternro") == expected


def test_queue_summary_does_not_shuffle_one_row_per_employee(
    spark, tmp_path, monkeypatch, settings
):
    settings(PLAIN_SHUFFLE_SETTINGS)
    columns = (
        "7L AS bpronro",
        "0 AS CodmovPer",
        "id DIV 2 AS ternro",
        "2 AS RentaImponibleAFP",
    )
    monkeypatch.setattr(
        LedgerTable, "read", lambda _: spark.range(0, 12_800, 1, 4).selectExpr(*columns)
    )
    summary = RequestQueue(spark, str(tmp_path), str(tmp_path)).result()
    assert summary.collect() == [(7, 0, 12_800, 6_400, 25_600)]
    assert count_shuffled_rows(summary) < 200


def test_sums_are_shuffled_as_integers_without_precision_loss(spark):
    rows = [
        (1, 1, 10, "-999999999999998.9999"),
        (1, 2, 10, "-1"),
        (1, 1, 28, None),
        (2, 1, 28, "0.0005"),
    ]
    input_df = make_dataframe(
        spark, "ternro bigint, pronro bigint, confnrocol int, value decimal(19,4)", rows
    )
    shuffled_dtypes = {}

    def record_and_repartition(sums_df):
        shuffled_dtypes.update(sums_df.dtypes)
        return repartition_packed(
            sums_df.withColumn("way", F.lit(1)), 2, "way", MIN_PACKED_ROWS
        )

    pivoted_df = pivot_amount_slots(
        input_df,
        ["ternro"],
        [10, 28],
        record_and_repartition,
        first_by=["ternro", "pronro"],
    )
    totals = pivoted_df.select(
        "ternro",
        *(
            get_slot_amount(slot).cast("string").alias(f"slot{slot}")
            for slot in (10, 28)
        ),
    )
    assert collect_sorted_rows(totals) == [
        (1, "999999999999999.9999", None),
        (2, None, "0.0005"),
    ]
    assert set(shuffled_dtypes.values()) == {"bigint", "boolean"}
