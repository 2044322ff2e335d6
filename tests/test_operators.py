"""Tests that compare the generic operators with brute-force results on random data with skew, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from payslate.operators import lookups, periods, skew
from payslate.operators.amounts import semi_join_facts
from payslate.operators.components import connected_components
from payslate.operators.ordered import (
    number_rows,
    restore_order,
    running_total,
    weighted_median,
)
from payslate.operators.timeline import flatten_ranges
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1969-11-01, so tests cover both negative and positive epoch days."""
    return date(1969, 11, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def groups():
    """Return sorted ``(value, weight)`` pairs for each key."""
    rng = random.Random(1)
    sizes = {None: 40, 1: 600, 2: 1, 3: 2, 4: 101}
    return {
        key: sorted((rng.randint(-90, 90), rng.randint(1, 9)) for _ in range(size))
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return make_dataframe(
        spark,
        "key int, value int, weight int",
        random.Random(2).sample(rows, len(rows)),
    )


@pytest.mark.parametrize("width", [1, 8, 150])
def test_number_rows(spark, grouped, groups, settings, width):
    settings({"spark.sql.shuffle.partitions": width})
    numbered_df = number_rows(grouped, ["key"], ["value", "weight"], "n")
    expected = [
        (key, *pair, n)
        for key, pairs in groups.items()
        for n, pair in enumerate(pairs, start=1)
    ]
    restored_df = restore_order(numbered_df.repartition(3), ["key"], "n")
    assert restored_df.collect() == expected
    assert (
        restored_df.select(F.spark_partition_id()).distinct().count()
        <= spark.sparkContext.defaultParallelism
    )


def test_number_rows_distributes_hot_key_across_partitions(grouped):
    numbered_df = number_rows(grouped, ["key"], ["value", "weight"], "n")
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < grouped.count() / 4
    )


def test_running_total(grouped, groups):
    expected = [
        (key, value, weight, sum(w for v, w in pairs if v <= value))
        for key, pairs in groups.items()
        for value, weight in pairs
    ]
    assert (
        collect_sorted_rows(
            running_total(grouped, ["key"], ["value"], "weight", "total")
        )
        == expected
    )


def test_unweighted_median(grouped, groups):
    expected = [
        (key, len(p), p[(len(p) - 1) // 2][0], p[len(p) // 2][0])
        for key, p in groups.items()
    ]
    assert collect_sorted_rows(weighted_median(grouped, ["key"], "value")) == expected


def test_weighted_median(grouped, groups):
    expected = []
    for key, pairs in groups.items():
        cumulative_weights = list(accumulate(weight for _, weight in pairs))
        expected.append(
            (
                key,
                next(
                    value
                    for (value, _), cumulative_weight in zip(pairs, cumulative_weights)
                    if 2 * cumulative_weight >= cumulative_weights[-1]
                ),
            )
        )
    assert (
        collect_sorted_rows(
            weighted_median(grouped, ["key"], "value", F.col("weight")),
            "key",
            "lower_median",
        )
        == expected
    )


def test_medians_on_either_side_of_a_partition_boundary(spark):
    df = make_dataframe(
        spark, "key int, value int", [(1, value) for value in [*range(8), None]]
    )
    assert collect_sorted_rows(weighted_median(df, ["key"], "value")) == [(1, 8, 3, 4)]


@pytest.fixture
def hot(grouped, monkeypatch, settings):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    settings({"spark.sql.shuffle.partitions": "16"})
    return skew.HotKeys.find(grouped, "key", spread_by=["value"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, grouped, hot, how):
    right_df = make_dataframe(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
    )
    assert set(hot.pieces) == {None, 1, 4}
    joined_df = skew.salted_join(grouped, right_df, ["key"], hot, how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        grouped.join(right_df, "key", how)
    )


def test_salted_inner_join_handles_skew_on_both_sides(grouped, hot):
    right_df = grouped.toDF("key", "value", "other_weight")
    joined_df = skew.salted_join(grouped, right_df, ["key", "value"], hot, hot)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        grouped.join(right_df, ["key", "value"])
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_join_rejects_outer_join_preserving_replicated_side(grouped, hot, how):
    with pytest.raises(ValueError, match="would keep the repeated rows"):
        skew.salted_join(grouped, grouped, ["key"], hot, hot, how)


def test_semi_join_balances_skewed_payslip_with_duplicate_facts(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts = spark.range(300_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 5, id) AS cliqnro"
    )
    joined_df = semi_join_facts(facts, spark.range(300_000).toDF("cliqnro"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / len(partition_sizes)


@pytest.mark.parametrize(
    ("limits", "is_broadcast"),
    [
        ({}, True),
        ({"MAX_BROADCAST_ROWS": 9}, False),
        ({"MAX_BROADCAST_BYTES": 50}, False),
    ],
)
def test_broadcast_if_small_respects_row_and_byte_limits(
    spark, settings, monkeypatch, limits, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, limit in limits.items():
        monkeypatch.setattr(lookups, name, limit)
    joined_df = spark.range(100).join(lookups.broadcast_if_small(spark.range(10)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    "wanted", [[], [None], [3, 3, -1, None], list(range(0, 5000, 2))]
)
def test_filter_by_ids(spark, wanted):
    filtered_df = lookups.filter_by_ids(
        spark.range(-2, 10),
        make_dataframe(spark, "id bigint", [(value,) for value in wanted]),
        "id",
    )
    assert collect_sorted_rows(filtered_df) == [
        (value,) for value in range(-2, 10) if value in wanted
    ]


def test_hires_and_leaves_join_to_matching_periods(spark):
    rng = random.Random(3)

    def sample_nullable_date():
        return None if rng.random() < 0.1 else day(rng.randrange(0, 130, 3))

    runs = [(sample_nullable_date(), sample_nullable_date()) for _ in range(40)] * 2
    leaves = [
        (rng.randint(1, 3), sample_nullable_date(), sample_nullable_date())
        for _ in range(150)
    ]
    expected_leaves = Counter()
    expected_spanning_leaves = Counter()
    expected_hires = {}
    for period_start, period_end in {
        (run_start, run_end)
        for run_start, run_end in runs
        if run_start and run_end and run_start <= run_end
    }:
        for person_id, start, end in leaves:
            if any(
                bound and period_start <= bound <= period_end for bound in (start, end)
            ):
                expected_leaves[person_id, start, end, period_start, period_end] += 1
            if start and start < period_start and (end is None or end > period_end):
                expected_spanning_leaves[
                    person_id, start, end, period_start, period_end
                ] += 1
            if start and period_start <= start <= period_end:
                expected_hires[person_id, period_start, period_end] = min(
                    start,
                    expected_hires.get((person_id, period_start, period_end), start),
                )

    calendar = periods.build_period_calendar(
        make_dataframe(spark, "profecini date, profecfin date", runs)
    )
    leaves = make_dataframe(
        spark, "ternro int, elfechadesde date, elfechahasta date", leaves
    )
    hires = periods.join_hires_to_periods(
        leaves.selectExpr("ternro", "elfechadesde AS altfec"), calendar
    )
    assert (
        Counter(collect_sorted_rows(periods.join_leaves_to_periods(leaves, calendar)))
        == expected_leaves
    )
    assert (
        Counter(
            collect_sorted_rows(
                periods.join_spanning_leaves_to_periods(leaves, calendar)
            )
        )
        == expected_spanning_leaves
    )
    assert collect_sorted_rows(hires) == sorted(
        (*key, start) for key, start in expected_hires.items()
    )


def test_flatten_ranges_matches_daily_brute_force(spark):
    rng = random.Random(4)
    starts = [(key, rng.randrange(120)) for key in range(40) for _ in range(1 + key)]
    intervals = [
        (
            key,
            start,
            start + rng.choice([0, 1, 2, 3, 7, 20, 64, 150]),
            rng.randint(1, 4),
        )
        for key, start in starts
    ]
    active_intervals = defaultdict(list)
    for key, start, end, value in intervals:
        for offset in range(start, end + 1):
            active_intervals[key, offset].append((start, value))
    expected = []
    for key in range(40):
        daily_values = [
            max(active_intervals[key, offset], default=(0, None))[1]
            for offset in range(300)
        ]
        for value, group in groupby(range(300), daily_values.__getitem__):
            offsets = list(group)
            if value is not None:
                expected.append((key, day(offsets[0]), day(offsets[-1]), value))

    rows = [
        (key, day(start), day(end), value)
        for key, start, end, value in intervals + intervals[::5]
    ]
    ranges = make_dataframe(spark, "key int, since date, until date, label int", rows)
    assert (
        collect_sorted_rows(flatten_ranges(ranges, ["key"], "since", "until", "label"))
        == expected
    )


def test_full_date_range_resumes_after_nested_range(spark):
    ranges = make_dataframe(
        spark,
        "key int, a date, b date, label int",
        [(1, date.min, date.max, 1), (1, day(0), day(5), 2)],
    )
    assert collect_sorted_rows(flatten_ranges(ranges, ["key"], "a", "b", "label")) == [
        (1, date.min, day(-1), 1),
        (1, day(0), day(5), 2),
        (1, day(6), date.max, 1),
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    ordered_nodes = range(100)
    shuffled_nodes = random.Random(5).sample(range(100, 200), 100)
    edges = [
        *zip(ordered_nodes, ordered_nodes[1:]),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, node) for node in range(200, 299)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500), (501, None)]
    expected = [
        (-2, -3),
        (-1, -3),
        *((node, node - node % 100) for node in range(300) if node % 100),
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                make_dataframe(spark, "one bigint, other bigint", edges)
            )
        )
        == expected
    )
