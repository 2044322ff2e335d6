"""Tests comparing approximate aggregates with exact results, and frequent itemsets with brute-force enumeration."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from payslate.analytics import concepts
from payslate.analytics.pay import top_earners
from payslate.operators import itemsets
from payslate.sources.schemas import SCHEMAS
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_approx_employee_counts_are_within_tolerance_and_distinct_across_years(
    spark, data_dir
):
    exact_counts = run_sql(
        data_dir / "sf0.1",
        """SELECT concnro, coalesce(year(profecfin), 0) AS year, count(*) AS details, count(DISTINCT empleado) AS people
           FROM detliq JOIN cabliq USING (cliqnro) JOIN proceso USING (pronro)
           WHERE concnro IS NOT NULL AND empleado IS NOT NULL AND profecfin IS NOT NULL
           GROUP BY concnro, ROLLUP (year(profecfin))
           ORDER BY ALL""",
    ).to_pylist()
    estimates = collect_sorted_rows(
        concepts.approx_employees_per_concept(spark, str(data_dir / "sf0.1"))
    )
    assert estimates == [
        (
            row["concnro"],
            row["year"],
            row["details"],
            pytest.approx(row["people"], rel=0.05, abs=2),
        )
        for row in exact_counts
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    rng = random.Random(1)
    amounts = {
        1: [Decimal(int(rng.lognormvariate(20, 2))) / 10_000 for _ in range(20_000)],
        2: [Decimal(rng.choice([-5, 0, 0, 0, 7])) for _ in range(500)],
        3: [Decimal("-0.0001")],
        4: [
            Decimal("999999999999999.9999") - Decimal(rng.randrange(10**9)) / 10_000
            for _ in range(300)
        ],
    }
    rows = [
        (None, concept_id, amount, None)
        for concept_id, values in amounts.items()
        for amount in values
    ]
    details = make_dataframe(
        spark,
        SCHEMAS["detliq"],
        [*rows, (1, None, 5, None), (1, 1, None, None), (1, 9, None, None)],
    )
    summaries = collect_sorted_rows(concepts.compute_amount_quantiles(details))
    assert [summary[0] for summary in summaries] == list(amounts)
    for concept_id, n, min_amount, *estimates, max_amount in summaries:
        sorted_amounts = sorted(amounts[concept_id])
        assert (n, min_amount, max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(concepts.QUANTILES.values(), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def collect_concept_bundles(spark, baskets, min_support=concepts.MIN_SUPPORT):
    rows = [
        (payslip_id, concept_id, None, None)
        for payslip_id, basket in enumerate(baskets)
        for concept_id in basket
    ]
    details = make_dataframe(
        spark, SCHEMAS["detliq"], [*rows, (None, 1, None, None), (-1, None, None, None)]
    )
    return collect_sorted_rows(concepts.find_concept_itemsets(details, min_support))


@pytest.mark.parametrize("min_support", [Fraction(1, 5), Fraction(1, 20)])
def test_maximal_itemsets_match_brute_force(spark, monkeypatch, min_support):
    monkeypatch.setattr(itemsets, "_BRANCHES_PER_BLOCK", 25)
    monkeypatch.setattr(itemsets, "_BASKETS_PER_BLOCK", 60)
    rng = random.Random(2)
    baskets = [
        rng.choices(range(5, 15), weights=range(1, 11), k=rng.randint(1, 14))
        for _ in range(290)
    ]
    baskets += [[100 + i] for i in range(10)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 11)
        for subset in combinations(sorted(set(basket)), size)
    )
    frequent = [
        subset
        for subset, count in counts.items()
        if count >= min_support * len(baskets)
    ]
    maximal = [
        subset
        for subset in frequent
        if not any(set(subset) < set(other) for other in frequent)
    ]
    expected = [
        (",".join(map(str, subset)), len(subset), counts[subset], counts[subset] / 300)
        for subset in maximal
    ]
    assert collect_concept_bundles(spark, baskets, min_support) == sorted(expected)


def test_finds_large_itemsets_without_enumerating_subsets(spark):
    basket_a = list(range(70))
    basket_b = list(range(40, 100))
    rows = collect_concept_bundles(
        spark, [basket_a] * 5 + [basket_b] * 4 + [basket_a[1:], basket_b[:-1]]
    )
    assert [row[1:3] for row in rows] == [(70, 5), (60, 4)]


def test_min_support_is_inclusive(spark):
    assert collect_concept_bundles(
        spark, [[9, 10]] * 3 + [[100 + i] * 4 for i in range(12)]
    ) == [("9,10", 2, 3, 0.2)]


@pytest.mark.parametrize(
    "baskets", [[], [[i] for i in range(10)]], ids=["no baskets", "nothing frequent"]
)
def test_no_frequent_itemsets(spark, baskets):
    assert collect_concept_bundles(spark, baskets) == []


def test_top_earners_applies_partial_window_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_earners(spark, str(data_dir / "sf0.001"))
    )
