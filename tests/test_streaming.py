"""Tests that each streaming job matches the batch result regardless of input order or restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from payslate.streaming.assignments import CurrentAssignments
from payslate.streaming.leaves import LeaveLines, LeaveWindows
from payslate.streaming.totals import RunControlTotals, SlotTotals
from tests.payrolls import append_rows, make_march_payroll
from tests.support import (
    assert_matches_sql,
    append_to_tables,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    crash_before_commit,
)


def make_dirty_payroll():
    leaves = [
        (5, "2024-03-20", None),
        (5, None, "2024-03-02"),
        (1, "2024-03-09", "2024-03-04"),
        (None, None, None),
    ]
    assignments = [
        *[
            (1, 50, 2, "2023-05-01", "2023-06-30"),
            (1, 50, 2, "2023-05-01", None),
            (1, 50, 1, "2023-05-01", None),
        ],
        *[
            (2, 50, 9, "2019-01-01", None),
            (3, 50, 1, "2024-02-01", "2024-01-01"),
            (3, 50, None, "2025-01-01", None),
        ],
    ]
    return append_rows(
        make_march_payroll(),
        cabliq=[(50, None, 1), (51, 10, None), (52, 13, 1)],
        detliq=[
            (1, 280, 120, None),
            (50, 280, 1, None),
            (51, 280, 1, None),
            (99, 280, 1, None),
            (None, 280, 1, None),
        ],
        acu_liq=[(1, 1, -3000), (2, 1, None)] * 3,
        emp_lic=leaves * 4,
        his_estructura=assignments * 2,
    )


def delete_last_checkpoint_commit(target):
    """Delete the latest checkpoint commit to simulate a crash just after the last micro-batch was written."""
    last_commit = max(
        (target / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (SlotTotals, ["detliq", "acu_liq"], "stream_slot_totals"),
        (RunControlTotals, ["cabliq", "detliq"], "stream_run_control_totals"),
        (LeaveLines, ["emp_lic"], "stream_leave_lines"),
        (LeaveWindows, ["emp_lic"], "stream_leave_windows"),
        (CurrentAssignments, ["his_estructura"], "stream_current_assignments"),
    ],
)
def test_matches_batch_result_after_out_of_order_input_and_replay(
    spark, tmp_path, job, streamed, statement
):
    tables = make_dirty_payroll()
    target = tmp_path / "target"
    for table in streamed:
        random.Random(1).shuffle(tables[table])
    source = append_to_tables(
        tmp_path / "source",
        **tables | {table: tables[table][::2] for table in streamed},
    )
    job(spark, source, str(target)).catch_up()
    append_to_tables(source, **{table: tables[table][1::2] for table in streamed})
    job(spark, source, str(target)).catch_up()
    delete_last_checkpoint_commit(target)
    assert_matches_sql(job(spark, source, str(target)).catch_up(), source, statement)


def test_crash_during_merge_causes_no_data_loss_or_duplicates(spark, tmp_path):
    source = append_to_tables(tmp_path / "source", **make_dirty_payroll())
    job = SlotTotals(spark, source, str(tmp_path / "target"))
    with crash_before_commit(), pytest.raises(StreamingQueryException):
        job.catch_up()
    assert job.result().isEmpty()
    assert_matches_sql(job.catch_up(), source, "stream_slot_totals")


def test_early_arriving_fact_is_counted_when_payslip_arrives(spark, tmp_path):
    source = append_to_tables(
        tmp_path / "source", confrep=[(186, 10, "AC", 1, None)], acu_liq=[(1, 1, 555)]
    )
    job = SlotTotals(spark, source, str(tmp_path / "target"))
    assert collect_sorted_rows(job.catch_up()) == []
    append_to_tables(source, cabliq=[(1, 10, 7)], acu_liq=[(1, 1, 1)])
    assert collect_sorted_rows(job.catch_up()) == [(10, 7, 10, 2, 556)]
    delete_last_checkpoint_commit(tmp_path / "target")
    append_to_tables(source, acu_liq=[(1, 1, 4)])
    job.catch_up()
    assert collect_sorted_rows(job.catch_up()) == [(10, 7, 10, 3, 560)]


def test_small_batch_pushes_down_payslip_filters(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    source = append_to_tables(
        tmp_path,
        **append_rows(
            make_march_payroll(), proceso=[(13, 5, "2024-05-01", "2024-05-31")]
        ),
    )
    payslip_ids_df = make_dataframe(spark, "cliqnro bigint", [(2,), (5,)])
    assert "In(cliqnro, [2,5])" in get_physical_plan(
        SlotTotals(spark, source, "unused").payslips_of(payslip_ids_df)
    )
    leaves_df = make_dataframe(
        spark,
        "ternro bigint, elfechadesde date, elfechahasta date",
        [(1, "2024-05-09", None)],
    )
    assert "EqualTo(pronro,13)" in get_physical_plan(
        LeaveLines(spark, source, "unused").lines_of(leaves_df)
    )


def test_incomplete_assignments_are_quarantined_exactly_once(spark, tmp_path):
    source = append_to_tables(tmp_path / "source", **make_dirty_payroll())
    append_to_tables(source, his_estructura=[(None, 50, 1, "2024-01-01", None)])
    job = CurrentAssignments(
        spark, source, str(tmp_path / "target"), max_files_per_trigger=1
    )
    job.catch_up()
    delete_last_checkpoint_commit(tmp_path / "target")
    job.catch_up()
    assert collect_sorted_rows(job.quarantine.read(), "ternro", "estrnro") == [
        (None, 1),
        (3, None),
        (3, None),
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = append_to_tables(tmp_path / "source", **make_march_payroll())
    job = LeaveWindows(spark, source, str(tmp_path / "target"))
    job.catch_up()
    existing_files = set(Path(source).glob("emp_lic.parquet/*"))
    append_to_tables(source, emp_lic=[(1, "2023-01-02", "2023-01-03")])
    (late_file,) = set(Path(source).glob("emp_lic.parquet/*")) - existing_files
    os.utime(
        late_file, (0, late_file.stat().st_mtime - timedelta(days=200).total_seconds())
    )
    assert_matches_sql(job.catch_up(), source, "stream_leave_windows")


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    source = append_to_tables(tmp_path / "source", **make_march_payroll())
    query = LeaveWindows(spark, source, str(tmp_path / "target")).start(
        every="1 second"
    )
    try:
        query.processAllAvailable()
        assert any(
            "rocksdb" in metric
            for metric in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
