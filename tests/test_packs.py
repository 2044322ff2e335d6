"""Tests that packed shuffles preserve row values and partition assignment while writing fewer bytes."""

import pytest
from pyspark.sql import functions as F

from payslate import Batches, build_declaration, scan_payroll_tables
from payslate.operators import amounts, lookups, packs
from tests.payrolls import append_rows, make_march_payroll
from tests.support import (
    assert_matches_sql,
    append_to_tables,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_scaling import make_april_amendment_row, parse_shuffles


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the March payroll with a repeat request, duplicate lines for one employee, edge-case amounts and a late amendment."""
    tables = append_rows(
        make_march_payroll(),
        batch_proceso=[(30, "Again@10,11,12@1@01/03/2024@31/03/2024@1")],
        cabliq=[(payslip_id, 10 + payslip_id % 2, 3) for payslip_id in range(100, 140)],
        detliq=[
            (1, 280, "-0.0005", None),
            (2, 280, "500.25", None),
            (100, 240, None, None),
            (None, 280, 1, 1),
        ],
        acu_liq=[
            (4, 1, "999999999998999.9999"),
            *((payslip_id, 1, f"{payslip_id}.75") for payslip_id in range(100, 140)),
        ],
    )
    amendments = [
        make_april_amendment_row(1, "add", "acu_liq", cliqnro=100, acunro=1, almonto=5)
    ]
    return append_to_tables(
        tmp_path_factory.mktemp("payroll"), **{**tables, "novedad": amendments}
    )


@pytest.fixture
def in_packs(monkeypatch, settings):
    """Force the query plans used for payrolls large enough for packed shuffles."""
    monkeypatch.setattr(packs, "MIN_PACKED_ROWS", 0)
    monkeypatch.setattr(amounts, "_BYTES_PER_ID", lookups.MAX_BROADCAST_BYTES)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )


def count_shuffled_bytes(node) -> int:
    """Return the total shuffle bytes written by an executed plan. Requires AQE to be disabled."""
    metric = node.metrics().get("shuffleBytesWritten")
    children = node.children()
    child_bytes = sum(
        count_shuffled_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_repartition_packed_preserves_values_duplicates_and_partitioning(
    spark, in_packs, monkeypatch, settings
):
    monkeypatch.setattr(packs, "_ROWS_PER_PACK", 2)
    monkeypatch.setattr(packs, "_BYTES_HELD", 600)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (
            -(2**63),
            0,
            "ñ\0 ",
            "-999999999999999.9999",
            "0001-01-01",
            "2024-09-08 00:30:00.000001",
            True,
        ),
        (2**63 - 1, 2, "", "0.0001", "9999-12-31", "1582-10-10 09:00:00", False),
        (None, 2, None, None, None, None, None),
    ]
    schema = "id bigint, way int, text string, amount decimal(19,4), day date, moment timestamp_ntz, flag boolean"
    input_df = make_dataframe(spark, schema, rows * 11).coalesce(1)
    repartitioned_df = packs.repartition_packed(input_df, 3, "way", 33)
    assert repartitioned_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(
        repartitioned_df.withColumn("task", F.spark_partition_id())
    ) == collect_sorted_rows(input_df.withColumn("task", F.col("way")))
    assert parse_shuffles(
        get_physical_plan(repartitioned_df.groupBy("way", "id").count())
    ) == [("way", 3)]
    assert (
        collect_sorted_rows(
            packs.repartition_packed(input_df.filter("id = 0"), 3, "way", 0)
        )
        == []
    )


def test_packed_semi_join_writes_under_half_the_bytes_of_a_plain_shuffle(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.adaptive.enabled": "false"})
    amount_expr = "CAST(pmod(hash(id), 1000) AS decimal(19,4)) AS amount"
    facts = spark.range(1_000_000).selectExpr(
        "id DIV 4 AS cliqnro", "id % 4 AS source_id", amount_expr
    )
    payslips = spark.range(250_000).toDF("cliqnro")
    checksums = []
    shuffle_bytes = []
    for in_parts in (False, True):
        checksum_df = amounts.semi_join_facts(facts, payslips, in_parts).agg(
            F.sum(F.hash(*facts.columns))
        )
        checksums.append(checksum_df.collect())
        shuffle_bytes.append(
            count_shuffled_bytes(checksum_df._jdf.queryExecution().executedPlan())
        )
    assert checksums[0] == checksums[1]
    assert shuffle_bytes[1] < shuffle_bytes[0] / 2


def test_declaration_with_packed_shuffles_is_complete_and_ordered(
    spark, folder, in_packs
):
    declaration = build_declaration(
        Batches.of(scan_payroll_tables(spark, folder), [30])
    )
    plan = get_physical_plan(declaration)
    assert plan.count("MapInArrow") == 5
    assert (
        sum("_slice" in keys or "_part" in keys for keys, _ in parse_shuffles(plan))
        == 5
    )
    declaration = declaration.localCheckpoint()
    line_numbers = [row.num_linea for row in declaration.select("num_linea").collect()]
    assert line_numbers == list(range(1, len(line_numbers) + 1))
    assert_matches_sql(declaration, folder, "contribution_report")
