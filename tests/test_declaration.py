"""Tests comparing the declaration with manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payslate import (
    Batches,
    DeclarationOptions,
    build_declaration,
    build_section,
    scan_payroll_tables,
)
from payslate.operators import codes, lookups, skew
from payslate.plans import batches
from payslate.plans.layout import AMOUNT_SLOTS, CODE_SLOTS, REPORT_SCHEMA
from tests.payrolls import append_rows, make_march_payroll
from tests.support import (
    assert_matches_sql,
    append_to_tables,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def march(spark, tmp_path_factory):
    return Batches.of(
        scan_payroll_tables(
            spark,
            append_to_tables(tmp_path_factory.mktemp("march"), **make_march_payroll()),
        ),
        [7],
    )


@pytest.fixture(scope="module")
def declaration(march):
    return build_declaration(march).checkpoint()


def test_schema_matches_114_column_layout(declaration):
    assert len(declaration.columns) == 114
    assert (
        declaration.schema.simpleString()
        == StructType.fromDDL(REPORT_SCHEMA).simpleString()
    )


def test_lines_are_numbered_and_sorted(declaration):
    lines = declaration.select(
        "num_linea", "ternro", "CodmovPer", "TipoDeLinea", "fechadesde", "fechahasta"
    ).collect()
    assert lines == [
        (1, 1, 0, 0, None, None),
        (2, 2, 1, 1, date(2024, 3, 10), None),
        (3, 3, 0, 0, None, None),
        (4, 3, 3, 1, date(2024, 3, 1), date(2024, 3, 5)),
        (5, 4, 0, 0, None, None),
        (6, 5, 0, 0, None, None),
        (7, 5, 0, 0, None, None),
    ]


def test_amounts_follow_line_rules(declaration):
    columns = "renta_imp DiasTrab RentaImponibleAFP CotizObligAFP AportIndem RentTotImp AporTrabSeg".split()
    assert collect_sorted_rows(declaration, "num_linea", *columns) == [
        (1, 1000, 30, 1000, 100, 7, 1000, 6),
        (2, 1000, 30, 1000, 0, 7, 0, 0),
        (3, 1000, 30, 1000, 100, 7, 0, 0),
        (4, 1000, 30, 400, 0, 7, 400, 0),
        (5, 1000, 30, 1000, 100, 7, 0, 0),
        (6, 2000, 60, 2000, 200, 14, 0, 0),
        (7, 2000, 60, 2000, 200, 14, 0, 0),
    ]


def test_shared_fields_are_identical_across_lines(declaration):
    columns = "bpronro Titulo empnro NumFun CodMut TramoAsigFam Periodo_desde Periodo_hasta CodCCAF SucPagMut".split()
    assert set(collect_sorted_rows(declaration, *columns)) == {
        (7, "Demo", 5, "0", "2", "D", "32024", "32024", "0", None)
    }


@pytest.mark.parametrize(
    ("option", "field", "expected"),
    [
        (
            {"match_health_document": True},
            "numfun",
            ["F1", "0", "0", "0", "0", "0", "0"],
        ),
        ({"indemnity_own_slot": True}, "aportindem", [9, 9, 9, 9, 9, 18, 18]),
        ({"full_leave_overlap": True}, "tipodelinea", [0, 1, 0, 1, 0, 1, 0, 0]),
        (
            {"hire_is_first_line": True},
            "cotizobligafp",
            [100, 100, 100, 0, 100, 200, 200],
        ),
        ({"totals_per_run": True}, "renta_imp", [1000] * 7),
        ({"pad_period": True}, "periodo_desde", ["032024"] * 7),
        ({"insured_regime": "afp"}, "aportrabseg", [0, 6, 6, 6, 6, 12, 12]),
    ],
)
def test_each_option_in_isolation(march, option, field, expected):
    section = build_section(march, [field], DeclarationOptions(**option))
    assert [row[-1] for row in collect_sorted_rows(section)] == expected


def test_fields_map_to_slots_by_position(spark, tmp_path):
    """Set each slot's value to its slot number, which is the field position minus 8."""
    tables = make_march_payroll() | {
        "confrep": [(186, slot, "AC", slot, None) for slot in AMOUNT_SLOTS]
        + [
            (186, slot, "CTE", slot, "IPS" if slot == 11 else None)
            for slot in CODE_SLOTS
        ],
        "acu_liq": [
            (payslip_id, slot, -slot) for payslip_id in (2, 3) for slot in AMOUNT_SLOTS
        ],
    }
    lines = build_declaration(
        Batches.in_folder(spark, append_to_tables(tmp_path, **tables))
    ).filter("ternro IN (2, 3)")
    hire_line, regular_line, leave_line = (
        dict(enumerate(row, start=-7)) for row in collect_sorted_rows(lines)
    )

    expected = {slot: str(slot) for slot in CODE_SLOTS} | {
        slot: slot for slot in AMOUNT_SLOTS if slot < 2000
    }
    expected |= {11: "IPS", 18: "D", 33: 24}
    zeroed_slots = dict.fromkeys([22, 28, 64, 70, 84, 90], 0)
    leave_overrides = {slot: slot + 2000 for slot in (27, 29, 97, 98, 100, 102)}
    assert (len(AMOUNT_SLOTS), len(CODE_SLOTS)) == (58, 12)
    assert {slot: regular_line[slot] for slot in expected} == expected
    assert {slot: hire_line[slot] for slot in expected} == expected | zeroed_slots
    assert {
        slot: leave_line[slot] for slot in expected
    } == expected | zeroed_slots | leave_overrides


def test_output_is_independent_of_signs_partitioning_and_other_batches(
    march, declaration
):
    details = march.tables.details
    accumulators = march.tables.accumulators
    negated_tables = march.tables.replacing(
        detliq=details.withColumns(
            {"dlimonto": -details.dlimonto, "dlicant": -details.dlicant}
        ).repartition(5),
        acu_liq=accumulators.withColumn("almonto", -accumulators.almonto),
        cabliq=march.tables["cabliq"].repartition(3),
    )
    assert collect_sorted_rows(
        build_declaration(Batches.of(negated_tables)).filter("bpronro = 7")
    ) == collect_sorted_rows(declaration)


def test_leaves_do_not_affect_amounts_on_other_lines(march, declaration):
    no_leaves = Batches(
        march.tables.replacing(emp_lic=march.tables["emp_lic"].limit(0)), march.decoded
    )
    non_leave_lines = declaration.filter("CodmovPer != 3")
    assert collect_sorted_rows(
        build_declaration(no_leaves).drop("num_linea")
    ) == collect_sorted_rows(non_leave_lines.drop("num_linea"))


def test_matches_sql_with_skewed_employee_keys_and_broadcast_disabled(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    monkeypatch.setattr(batches, "SAMPLED", 1.0)
    monkeypatch.setattr(codes, "SAMPLED", 1.0)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extra_ids = range(100, 200)
    tables = append_rows(
        make_march_payroll(),
        batch_proceso=[(30, "Hot@10,11@1@01/03/2024@31/03/2024@1")],
        cabliq=[(payslip_id, 10 + payslip_id % 2, 3) for payslip_id in extra_ids],
        acu_liq=[(payslip_id, 1, payslip_id) for payslip_id in extra_ids],
        emp_lic=[(1, f"2024-03-{1 + i % 28:02d}", None) for i in extra_ids],
        ter_doc=[(2, 1, f"{i}-0") for i in extra_ids],
        his_estructura=[
            (3, 50, 1 + i % 2, f"{1900 + i}-01-01", None) for i in extra_ids
        ],
    )
    folder = append_to_tables(tmp_path, **tables)
    batch = Batches.of(scan_payroll_tables(spark, folder), [30])
    assert [
        *batch.hot_in_payslips.pieces,
        *batch.hot_in_leaves.pieces,
        *batch.hot_in_tax_ids.pieces,
    ] == [3, 1, 2]
    assert_matches_sql(build_declaration(batch), folder, "contribution_report")


def test_respects_time_of_day_in_source_timestamps(spark, march):
    hires = make_dataframe(
        spark,
        "empleado int, altfec timestamp_ntz",
        [(1, "2024-03-31 00:00"), (2, "2024-03-31 09:00")],
    )
    lines = Batches(march.tables.replacing(fases=hires), march.decoded).lines()
    assert collect_sorted_rows(lines.filter(F.col("codmovper") == 1), "ternro") == [
        (1,)
    ]


def test_section_pushes_down_filters_and_prunes_unused_inputs(march, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        build_section(march, ["cotizobligafp", "diastrab", "reg_pre"])
    )
    for pushed_filter in (
        "In(pronro, [10,11])",
        "In(concnro, [100,280])",
        "EqualTo(tenro,50)",
        "LessThanOrEqual(cliqnro,7)",
    ):
        assert pushed_filter in plan
    assert "acu_liq" not in plan
    assert "terape" not in plan


def test_additional_slots_do_not_add_joins(march):
    narrow_section = build_section(
        march, ["renta_imp", "diastrab", "reg_pre", "codmut"]
    )
    wide_section = build_section(
        march,
        narrow_section.columns[4:]
        + "rentaimponibleafp cotizobligafp renttotimp centrocosto".split(),
    )
    assert get_physical_plan(wide_section).count("Join") == get_physical_plan(
        narrow_section
    ).count("Join")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_pivot_is_exact_up_to_max_amount(result_of, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    large_amount = 950_000_000_000_000
    max_amount = Decimal("999999999999999.9999")
    extra_rows = [
        (1, 1, large_amount),
        (2, 1, large_amount),
        (2, 1, -large_amount),
        (3, 1, max_amount - 1000),
    ]
    rows = result_of(
        "pivot_amount_slots", **append_rows(make_march_payroll(), acu_liq=extra_rows)
    )
    assert [row[:3] for row in rows[:3]] == [
        (7, 1, large_amount + 1000),
        (7, 2, 1000),
        (7, 3, max_amount),
    ]
