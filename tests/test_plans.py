"""Tests for the physical plans of the more expensive transformations."""

import pytest
from pyspark.sql import functions as F

from payslate import Batches, Payroll
from payslate.analytics.absence import compute_absence_rates
from payslate.audits.declarations import correction_impact
from payslate.operators import lookups
from payslate.operators.amounts import semi_join_facts
from payslate.operators.codes import join_structures_as_of
from payslate.operators.identity import join_person_identity
from payslate.operators.skew import NO_HOT_KEYS, HotKeys
from payslate.plans.layout import CODE_SLOTS
from tests.payrolls import append_rows, make_march_payroll
from tests.support import append_to_tables, get_physical_plan, collect_sorted_rows

PERSON_ONE_HOT_KEYS = HotKeys("ternro", spread_by=[], pieces={1: 4})


@pytest.fixture(scope="module")
def march(tmp_path_factory):
    duplicate_assignments = [(1, 50, 1, "2020-01-01", None)] * 3
    return append_to_tables(
        tmp_path_factory.mktemp("march"),
        **append_rows(make_march_payroll(), his_estructura=duplicate_assignments),
    )


def test_wide_codes_avoids_sort_aggregate_and_extra_repartition(spark, march):
    plan = get_physical_plan(Batches.in_folder(spark, march).wide_codes(CODE_SLOTS))
    assert "SortAggregate" not in plan and "REPARTITION" not in plan


def test_salting_hot_keys_changes_join_plan_but_not_results(spark, march):
    batches = Batches.in_folder(spark, march)
    join_fns = [
        lambda hot_keys: join_structures_as_of(
            batches.employees_at_end,
            batches.tables.assignments,
            "fecha_hasta",
            hot_keys,
        ),
        lambda hot_keys: join_person_identity(
            batches.tables.persons, batches.tables.documents, hot_keys
        ),
    ]
    for join_fn in join_fns:
        assert collect_sorted_rows(join_fn(PERSON_ONE_HOT_KEYS)) == collect_sorted_rows(
            join_fn(NO_HOT_KEYS)
        )
        assert "_piece" in get_physical_plan(join_fn(PERSON_ONE_HOT_KEYS))


def test_facts_are_filtered_by_payslip_before_shuffle(spark, monkeypatch, settings):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(-50, 50).select((F.col("id") * 2**56).alias("cliqnro"))
    joined_df = semi_join_facts(facts, facts.filter(F.col("cliqnro") % 7 == 0))
    plan = get_physical_plan(joined_df)
    assert plan.index("Exchange hashpartitioning(cliqnro") < plan.index("LeftSemi")
    assert joined_df.count() == 15


def test_absence_rates_use_month_as_join_key(spark, march):
    plan = get_physical_plan(compute_absence_rates(Payroll.in_folder(spark, march)))
    left_joins = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert len(left_joins) == 1 and "month" in left_joins[0]


def test_correction_impact_reuses_fact_aggregation_for_both_versions(spark, march):
    plan = get_physical_plan(correction_impact(spark, march))
    assert "dlimonto" not in plan and "almonto" not in plan


def test_broadcast_size_limit_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 2_500)
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    assert lookups.broadcast_if_small(df) is df
    assert collect_sorted_rows(lookups.broadcast_if_small(df.filter("id < 2"))) == [
        (0, "x" * 1_000),
        (1, "x" * 1_000),
    ]
