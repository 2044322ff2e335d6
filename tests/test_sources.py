"""Tests for reading source tables and for atomic, idempotent writes."""

import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from payslate import scan_catalog_tables, scan_payroll_tables
from payslate.session import get_shared_folder
from payslate.sources import ledger
from payslate.sources.ledger import LedgerTable, UpsertTable
from payslate.sources.schemas import SchemaError, conform_to_schema
from tests.support import make_dataframe, collect_sorted_rows


def test_conform_widens_reorders_and_drops_extra_columns(spark):
    source_df = make_dataframe(
        spark,
        "note string, ALMONTO decimal(10,2), acunro smallint, cliqnro int",
        [("x", 1.25, 2, 3)],
    )
    conformed_df = conform_to_schema(source_df, "acu_liq")
    assert conformed_df.dtypes == [
        ("cliqnro", "bigint"),
        ("acunro", "int"),
        ("almonto", "decimal(19,4)"),
    ]
    assert collect_sorted_rows(conformed_df) == [(3, 2, 1.25)]


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("cliqnro bigint, acunro int", "acu_liq has no column almonto"),
        (
            "cliqnro string, acunro int, almonto decimal(19,4)",
            "cliqnro is string, expected bigint",
        ),
        (
            "cliqnro bigint, acunro bigint, almonto decimal(19,4)",
            "acunro is bigint, expected int",
        ),
        ("cliqnro bigint, acunro int, almonto double", "almonto is double"),
        ("cliqnro bigint, acunro int, almonto decimal(19,6)", "almonto is decimal"),
    ],
)
def test_scan_reports_missing_or_incompatible_column(spark, tmp_path, schema, message):
    make_dataframe(spark, schema, []).write.parquet(str(tmp_path / "acu_liq.parquet"))
    with pytest.raises(SchemaError, match=message):
        scan_payroll_tables(spark, str(tmp_path))["acu_liq"]


def test_reads_tables_from_catalog(spark):
    spark.sql("CREATE DATABASE payroll")
    make_dataframe(
        spark, "cliqnro int, pronro int, empleado int", [(1, 2, 3)]
    ).write.saveAsTable("payroll.cabliq")
    assert collect_sorted_rows(
        scan_catalog_tables(spark, "payroll").payslips, "cliqnro", "ternro"
    ) == [(1, 3)]


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


class TestLedgerTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return LedgerTable(
            spark, str(tmp_path / "with space"), "part int, value int", part="part"
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: make_dataframe(spark, "part int, value int", pairs)

    def test_starts_empty(self, table):
        assert table.read().dtypes == [("part", "int"), ("value", "int")]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(table.written_parts())
            == collect_sorted_rows(table.receipts("id"))
            == []
        )

    def test_replaces_only_specified_partitions(self, table, rows):
        initial_df = rows((1, 10), (2, 20), (3, 30))
        table.append(initial_df, initial_df)
        table.append(rows((1, 11)), rows((1, 0)))
        table.replace(rows((2, 21)), rows((2, 0), (3, 0)))
        table.append(rows((2, 22)), rows((2, 0)))
        assert collect_sorted_rows(table.read()) == [(1, 10), (1, 11), (2, 21), (2, 22)]
        assert collect_sorted_rows(table.written_parts()) == [(1,), (2,), (3,)]
        superseded_paths = [Path(folder) for folder in table.superseded_folders()]
        assert sorted(
            folder.name for folder in superseded_paths if folder.is_dir()
        ) == ["part=2", "part=3"]

    @pytest.mark.parametrize("failing", ["rows", "ledger"])
    def test_failed_load_leaves_table_unchanged(self, table, rows, failing):
        table.append(rows((1, 10)), rows((1, 0)))
        valid_df = rows((1, 99))
        failing_df = valid_df.withColumn("part", F.raise_error("disk full").cast("int"))
        with pytest.raises(Exception, match="disk full"):
            table.replace(
                *(
                    (failing_df, valid_df)
                    if failing == "rows"
                    else (valid_df, failing_df)
                ),
                receipts=valid_df.select("value"),
            )
        assert collect_sorted_rows(table.read()) == [(1, 10)]
        assert collect_sorted_rows(table.receipts("id")) == []
        table.replace(valid_df, valid_df)
        assert collect_sorted_rows(table.read()) == [(1, 99)]

    def test_read_after_many_loads_scans_few_ledger_files(
        self, spark, table, rows, monkeypatch
    ):
        monkeypatch.setattr(ledger, "_RECENT_ENTRIES", 2)
        monkeypatch.setattr(ledger, "MAX_PUSHED_IDS", 0)
        table.append(rows((1, 0), (2, 20)), rows((1, 0), (2, 0), (3, 0)))
        for load_number in range(1, 11):
            table.replace(
                rows((1, load_number)),
                rows((1, 0)),
                receipts=spark.range(load_number, load_number + 1),
            )
        assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
        assert collect_sorted_rows(table.written_parts()) == [(1,), (2,), (3,)]
        assert collect_sorted_rows(table.receipts("id")) == [
            (load_number,) for load_number in range(1, 11)
        ]
        assert len(table.receipts("id").inputFiles()) <= 5
        assert len(table.superseded_folders()) == 10


class TestUpsertTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_values_by_id(versions_df):
            return versions_df.groupBy("id").agg(F.sum("value").alias("value"))

        return UpsertTable(
            spark, str(tmp_path), "id bigint, value bigint", sum_values_by_id
        )

    def test_small_merge_writes_only_incoming_rows(self, spark, tmp_path, table):
        table.merge(
            spark.range(1_000).selectExpr("id", "10 AS value"), receipts=spark.range(1)
        )
        table.merge(
            spark.range(995, 1_005).selectExpr("id", "1 AS value"),
            receipts=spark.range(1, 2),
        )
        assert collect_sorted_rows(table.read().groupBy("value").count()) == [
            (1, 5),
            (10, 995),
            (11, 5),
        ]
        assert collect_sorted_rows(table.receipts("id")) == [(0,), (1,)]
        assert spark.read.parquet(f"{tmp_path}/rows").count() == 1_010

    def test_compaction_limits_files_read(self, spark, table, monkeypatch):
        monkeypatch.setattr(ledger, "_LOADS_PER_FOLD", 2)
        monkeypatch.setattr(ledger, "_RECENT_ENTRIES", 2)
        for load_number in range(1, 12):
            table.merge(
                make_dataframe(spark, "id bigint, value bigint", [(0, load_number)])
            )
        assert collect_sorted_rows(table.read()) == [(0, 66)]
        assert len(table.read().inputFiles()) == 3
