"""Tests that disk, shuffle and memory usage scale proportionally for large payrolls."""

import gzip
import re
from pathlib import Path

import pytest

from payslate import Batches, Payroll, build_declaration, scan_payroll_tables
from payslate.jobs import replay
from payslate.jobs.yearly_totals import YearlySlotTotals
from payslate.operators import amounts, lookups
from payslate.queries import find_queries
from payslate.sources.ledger import LedgerTable
from payslate.sources.schemas import ALL_SCHEMAS
from tests.payrolls import make_catalogue_rows, append_rows, make_march_payroll
from tests.support import (
    assert_matches_sql,
    append_to_tables,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the March payroll with edge-case amounts and repeat requests for its runs, one under another rule set."""
    tables = append_rows(
        make_march_payroll(),
        batch_proceso=[
            (5, "Other@10,11@1@01/03/2024@31/03/2024@2"),
            (30, "Again@10,11,12@1@01/03/2024@31/03/2024@1"),
        ],
        confrep=[
            (256, 10, "AC", 2, None),
            (256, 28, "CO", 280, None),
            (256, 28, "CO", 280, None),
        ],
        cabliq=[(payslip_id, 10 + payslip_id % 2, 3) for payslip_id in range(100, 140)],
        detliq=[
            (1, 280, "-0.0005", None),
            (2, 280, "500.25", None),
            (100, 240, None, None),
        ],
        acu_liq=[
            (4, 1, "999999999998999.9999"),
            *((payslip_id, 1, f"{payslip_id}.75") for payslip_id in range(100, 140)),
        ],
    )
    return append_to_tables(tmp_path_factory.mktemp("payroll"), **tables)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the query plans used when payslips are too large to broadcast, with two payslips per task."""
    monkeypatch.setattr(amounts, "_BYTES_PER_ID", lookups.MAX_BROADCAST_BYTES)
    monkeypatch.setattr(amounts, "PAYSLIPS_PER_TASK", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of each DataFrame passed to ``LedgerTable.stage`` during the test."""
    plans, original_stage = [], LedgerTable.stage

    def record_and_stage(table, df):
        plans.append(get_physical_plan(df))
        return original_stage(table, df)

    monkeypatch.setattr(LedgerTable, "stage", record_and_stage)
    return plans


def parse_shuffles(plan: str) -> list[tuple[str, int]]:
    """Return the partition keys and partition count of each shuffle in a plan, last shuffle first."""
    matches = re.findall(r"Exchange \w+\((?:\w+\()?(.*?)\)?, (\d+)\), [A-Z]", plan)
    return [
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


def make_april_amendment_row(
    amendment_id: int, action: str, table: str, **fields
) -> tuple:
    """Build a ``novedad`` row filed in April 2024, using ``amendment_id`` as the day of the month."""
    values = {
        "novnro": amendment_id,
        "novfec": f"2024-04-{amendment_id:02d}",
        "novtabla": table,
        "novaccion": action,
        **fields,
    }
    return tuple(values.get(name) for name in ALL_SCHEMAS["novedad"].names)


def test_similar_person_pairs_does_not_broadcast_persons_or_name_keys(spark, tmp_path):
    # The names are synthetic test data.
    persons = [
        (person_id, "Lomvosa", None, name, 0, 1)
        for person_id, name in enumerate(["Ana", "Ana", "Anna", "Zel"])
    ]
    pairs = find_queries()["similar_person_pairs"](
        spark, append_to_tables(tmp_path, tercero=persons)
    )
    assert sorted(pairs.collect()) == [(0, 1, 0), (0, 2, 1), (1, 2, 1)]
    assert "Broadcast" not in get_physical_plan(pairs)


def test_declaration_is_ordered_without_shuffling_wide_rows(spark, folder, as_if_large):
    declaration = build_declaration(
        Batches.of(scan_payroll_tables(spark, folder), [30])
    )
    plan = get_physical_plan(declaration)
    assert "Exchange" not in re.sub(r"(?s)Subquery.*", "", plan[: plan.index("Window")])
    assert [keys for keys, _ in parse_shuffles(plan) if "_slice" in keys] == [
        "_slice"
    ] * 3
    assert [shuffle for shuffle in parse_shuffles(plan) if "_part" in shuffle[0]] == [
        ("_part", 24)
    ] * 2
    declaration = declaration.localCheckpoint()
    line_numbers = [row.num_linea for row in declaration.select("num_linea").collect()]
    assert line_numbers == list(range(1, len(line_numbers) + 1))
    assert_matches_sql(declaration, folder, "contribution_report")


def test_traced_facts_are_not_shuffled_per_request_and_employee(
    spark, folder, as_if_large
):
    slot_sources = find_queries()["trace_slot_sources"](spark, folder)
    assert parse_shuffles(get_physical_plan(slot_sources))[1:3] == [
        ("ternro", 24),
        ("_part", 24),
    ]
    assert_matches_sql(slot_sources, folder, "trace_slot_sources")


def test_input_audit_partitions_scale_with_payslip_count(spark, tmp_path, as_if_large):
    # The tax ID and concept code are synthetic test data.
    extra_rows = {
        "ter_doc": [(6, 1, "made up")],
        "catalogo": make_catalogue_rows(concepts=[(9, "x")]),
        "detliq": [(2, 9, 1, None)] * 2,
    }
    payroll = append_rows(
        make_march_payroll(),
        cabliq=[(payslip_id, 10, 6) for payslip_id in range(100, 140)],
        **extra_rows,
    )
    issues = find_queries()["audit_input_issues"](
        spark, append_to_tables(tmp_path, **payroll)
    )
    assert {("ternro", 24), ("cliqnro", 24)} <= set(
        parse_shuffles(get_physical_plan(issues))
    )
    assert collect_sorted_rows(issues) == [
        (7, "non_numeric_concept_code", 2, "x"),
        (7, "tax_id_without_hyphen", 6, "made up"),
    ]


def test_replay_does_not_shuffle_unchanged_baseline_totals(
    spark, folder, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "64"})
    changes = make_dataframe(
        spark,
        "bpronro bigint, ternro bigint, confnrocol int",
        [(7, 5, 28), (7, 5, 28), (30, 1, 10)],
    )
    baseline_sums = replay._compute_baseline_sums(
        Batches.in_folder(spark, folder), changes
    )
    assert not any(
        "confnrocol" in keys
        for keys, _ in parse_shuffles(get_physical_plan(baseline_sums))
    )
    assert collect_sorted_rows(baseline_sums) == [(7, 5, 28, -200), (30, 1, 10, 1000)]


def test_slot_totals_are_not_shuffled_per_request_and_slot(spark, folder, as_if_large):
    totals = find_queries()["total_amount_slots"](spark, folder)
    assert parse_shuffles(get_physical_plan(totals))[:2] == [
        ("ternro", 24),
        ("_part", 24),
    ]
    assert_matches_sql(totals, folder, "total_amount_slots")


def test_signed_totals_are_stored_with_zstd_compression(spark, folder, as_if_large):
    audit_df = find_queries()["audit_hidden_signs"](spark, folder)
    assert {path.split(".")[-2] for path in audit_df.inputFiles()} == {"zstd"}
    assert_matches_sql(audit_df, folder, "audit_hidden_signs")


def test_streaming_totals_are_not_shuffled_per_slot(
    spark, folder, as_if_large, staged_plans
):
    assert_matches_sql(
        find_queries()["stream_slot_totals"](spark, folder),
        folder,
        "stream_slot_totals",
    )
    assert parse_shuffles(staged_plans[-1])[:2] == [("ternro", 24), ("_part", 24)]


def test_yearly_totals_partitions_scale_with_payslip_count(
    spark, folder, tmp_path, as_if_large, staged_plans
):
    payroll = Payroll.in_folder(spark, folder)
    totals = YearlySlotTotals(spark, str(tmp_path))
    totals.merge_runs(payroll, payroll.tables.runs)
    assert parse_shuffles(staged_plans[-1])[:2] == [("ternro", 24), ("_part", 24)]
    assert collect_sorted_rows(
        totals.read().filter("ternro = 5 AND confnrocol = 28")
    ) == [(5, 2024, 28, -200, 200)]


def test_rule_set_comparison_partitions_scale_with_payslip_count(
    spark, folder, as_if_large
):
    comparison_df = find_queries()["compare_rule_sets"](spark, folder)
    assert parse_shuffles(get_physical_plan(comparison_df))[1:3] == [
        ("ternro", 24),
        ("_part", 24),
    ]
    assert_matches_sql(comparison_df, folder, "compare_rule_sets")


def test_structure_lookup_partitions_scale_with_payslip_count(
    spark, folder, as_if_large
):
    structures = find_queries()["structures_as_of"](spark, folder)
    assert structures.rdd.getNumPartitions() == 24
    assert_matches_sql(structures, folder, "structures_as_of")


def test_shuffled_semi_join_avoids_sort_and_limits_payslips_per_task(
    spark, folder, as_if_large
):
    tables = scan_payroll_tables(spark, folder)
    details = amounts.semi_join_facts(tables.details, tables.payslips)
    assert "Sort" not in get_physical_plan(details) and parse_shuffles(
        get_physical_plan(details)
    )[0] == ("cliqnro", 24)
    employee_counts = find_queries()["approx_employees_per_concept"](spark, folder)
    assert collect_sorted_rows(employee_counts.filter("concnro = 280")) == [
        (280, 0, 18, 7),
        (280, 2024, 18, 7),
    ]
