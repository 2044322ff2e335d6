"""Tests for the data that batch jobs write and preserve across reruns, invalid input and failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payslate import Payroll, scan_payroll_tables
from payslate.cli import main
from payslate.jobs.load import KeyViolationError, get_latest_load_path, load_tables
from payslate.jobs.yearly_totals import YearlySlotTotals
from tests.payrolls import append_rows, make_march_payroll
from tests.support import (
    SimulatedCrash,
    append_to_tables,
    make_dataframe,
    collect_sorted_rows,
    crash_before_commit,
)


@pytest.fixture
def march(tmp_path):
    return append_to_tables(tmp_path / "march", **make_march_payroll())


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_export_preserves_line_order_across_files_sorted_by_name(spark, tmp_path):
    tables = append_rows(
        make_march_payroll(),
        cabliq=[(payslip_id, 10, 1 + payslip_id % 2) for payslip_id in range(100, 400)],
    )
    target = tmp_path / "export"
    main(
        [
            "export",
            "--source",
            append_to_tables(tmp_path / "in", **tables),
            "--target",
            str(target),
            "--correct",
            "pad_period",
        ]
    )

    assert sorted(folder.name for folder in target.glob("batch=*")) == [
        "batch=7",
        "batch=8",
    ]
    files = sorted((target / "batch=7").glob("*.csv"))
    records = [
        line.split(";") for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert [int(record[2]) for record in records] == list(range(1, 308))
    assert {(len(record), record[0], record[15]) for record in records} == {
        (114, "7", "032024")
    }


def test_reload_replaces_tables_unless_key_validation_fails(spark, tmp_path, march):
    target = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        get_latest_load_path(spark, target)
    load_tables(spark, scan_payroll_tables(spark, march), target)
    append_to_tables(march, fases=[(None, None)] * 2)
    main(["load", "--source", march, "--target", target])

    append_to_tables(
        march, cabliq=[(1, 10, 1)], tercero=[(None,) * 6], fases=[(1, None)]
    )
    with pytest.raises(KeyViolationError) as exc_info:
        load_tables(spark, scan_payroll_tables(spark, march), target)
    assert "cabliq.cliqnro is 1 in 2 row(s)" in str(exc_info.value)
    assert "tercero.ternro is null in 1 row(s)" in str(exc_info.value)
    assert collect_sorted_rows(
        scan_payroll_tables(spark, get_latest_load_path(spark, target)).hires, "ternro"
    ) == [(None,), (None,), (2,)]


def test_load_preserves_timestamps(spark, tmp_path, march):
    hires = make_dataframe(
        spark, "empleado bigint, altfec timestamp_ntz", [(1, "2024-03-31 09:00")]
    )
    load_path = load_tables(
        spark,
        scan_payroll_tables(spark, march).replacing(fases=hires),
        str(tmp_path / "tables"),
    )
    assert collect_sorted_rows(
        scan_payroll_tables(spark, load_path)["fases"]
    ) == collect_sorted_rows(hires)


def test_yearly_totals_merge_each_run_exactly_once_despite_crashes_and_duplicates(
    spark, tmp_path
):
    source = append_to_tables(
        tmp_path / "source",
        proceso=[
            (run_id, 1, None, end_date)
            for run_id, end_date in enumerate(
                ["2023-12-31", "2024-01-31", "2024-02-29", None], 1
            )
        ],
        confrep=[(186, 10, "AC", 1, None), (256, 10, "AC", 1, None)],
        cabliq=[(1, 1, 7), (2, 2, 7), (3, 3, 7), (4, 4, 7), (5, 3, 8), (6, 3, None)],
        acu_liq=[
            (1, 1, 5),
            (2, 1, 100),
            (3, 1, -130),
            (4, 1, 1000),
            (5, 1, None),
            (6, 1, 1),
        ],
    )
    payroll = Payroll.in_folder(spark, source)
    runs = payroll.tables.runs
    totals = YearlySlotTotals(spark, str(tmp_path / "totals"))

    totals.merge_runs(payroll, runs.filter("pronro <= 2"))
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        totals.merge_runs(payroll, runs)
    assert collect_sorted_rows(totals.read()) == [
        (7, 2023, 10, 5, 5),
        (7, 2024, 10, 100, 100),
    ]

    for incoming_runs in (runs.filter("pronro >= 2"), runs.union(runs)):
        totals.merge_runs(payroll, incoming_runs)
    assert collect_sorted_rows(totals.read()) == [
        (7, 2023, 10, 5, 5),
        (7, 2024, 10, -30, 30),
        (8, 2024, 10, None, None),
    ]
    assert collect_sorted_rows(totals.merged_runs()) == [(1,), (2,), (3,)]


def test_cli_lists_queries_and_prints_or_writes_results(spark, tmp_path, march, capsys):
    main(["queries"])
    main(["query", "audit_dropped_payslips", "--source", march])
    stdout = capsys.readouterr().out
    assert "top_earners: Each company's" in stdout
    assert "no_tax_id" in stdout

    main(
        [
            "query",
            "audit_missed_leaves",
            "--source",
            march,
            "--target",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "bpronro", "ternro", "period_days"
    ) == [(7, 4, 31)]
