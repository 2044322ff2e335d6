"""Tests for audit optimizations, covering edge cases that the sample payroll does not exercise."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from payslate import Payroll
from payslate.audits import payslips as payslip_audits
from payslate.audits.persons import build_identity_clusters, find_similar_persons
from payslate.operators import skew
from payslate.sources.schemas import SCHEMAS
from tests.support import append_to_tables, make_dataframe, collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_similar_names_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    rng = random.Random(1)

    def generate_name():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices("aAñ😀 ", k=rng.randint(0, 3)))
        )

    names = [
        (generate_name(), generate_name(), generate_name()) for _ in range(200)
    ] + [("a", "", "ñ")] * 40
    names += [
        ("x" * 150 + "a", None, "b"),
        ("x" * 150 + "b", None, "b"),
        ("x" * 149 + "a", None, "b"),
    ]
    normalized = {
        person_id: [(part or "").strip(" ").upper() for part in name]
        for person_id, name in enumerate(names)
    }
    full_names = {
        person_id: " ".join(filter(None, parts))
        for person_id, parts in normalized.items()
        if parts[0] and parts[2]
    }
    distances = (
        (a, b, edit_distance(full_names[a], full_names[b]))
        for a, b in combinations(full_names, 2)
    )

    persons = make_dataframe(
        spark,
        SCHEMAS["tercero"],
        [(person_id, *name, None, None) for person_id, name in enumerate(names)],
    )
    assert collect_sorted_rows(find_similar_persons(persons)) == [
        pair for pair in distances if pair[2] <= 1
    ]


def test_identity_clusters_are_transitive_and_ignore_placeholder_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    # All document numbers are synthetic.
    linked_rows = [(3, 1, "1.234-k"), (2, 1, "1234K "), (2, 2, "p9"), (1, 2, "P-9")]
    unmatched_rows = [
        (4, 3, "P9"),
        (5, 1, "0-0"),
        (6, 1, "00"),
        (7, None, "Z"),
        (8, None, "Z"),
        (9, 1, None),
        (None, 2, "P9"),
    ]
    hot_key_rows = [(person_id, 1, "77-7") for person_id in range(100, 160)]
    assert collect_sorted_rows(
        build_identity_clusters(
            make_dataframe(
                spark,
                SCHEMAS["ter_doc"],
                linked_rows * 2 + unmatched_rows + hot_key_rows,
            )
        )
    ) == [
        *((person_id, 1, 3) for person_id in (1, 2, 3)),
        *((person_id, person_id, 1) for person_id in range(4, 10)),
        *((person_id, 100, 60) for person_id in range(100, 160)),
    ]


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_duplicate_payslips_require_exact_match(spark, monkeypatch, all_hashes_collide):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    if all_hashes_collide:
        monkeypatch.setattr(payslip_audits, "_content_hash", lambda: F.lit(0))
    a = (1, 5, None)
    b = (1, None, 5)
    null_detail = (None, None, None)
    details_by_payslip = {
        **{1: [a, a, b], 2: [a, b, b], 3: [b, a, a], 4: [b, b, a], 5: [a, b, a]},
        **{6: [null_detail], 7: [(None, 0, None)], 8: [null_detail], 9: [], 10: []},
    }
    payslips = [(payslip_id, 1, 1) for payslip_id in details_by_payslip] + [
        (11, 2, 1),
        (12, 1, None),
        (13, 1, None),
    ]
    details = [
        (payslip_id, *detail)
        for payslip_id, _, _ in payslips
        for detail in details_by_payslip.get(payslip_id, [null_detail])
    ]
    duplicates = payslip_audits.find_duplicate_payslips(
        make_dataframe(spark, "cliqnro bigint, pronro bigint, ternro bigint", payslips),
        make_dataframe(spark, SCHEMAS["detliq"], details),
    )
    assert collect_sorted_rows(
        duplicates, "cliqnro", "original_cliqnro", "n_details", "amount"
    ) == [
        (3, 1, 3, 10),
        (4, 2, 3, 5),
        (5, 1, 3, 10),
        (8, 6, 1, None),
    ]


def test_monetary_unit_sample_selects_payslips_reaching_interval_multiples(
    spark, tmp_path
):
    incomes = {1: "99.9999", 2: "0.0001", 3: 0, 4: -350, 5: None, 6: 49, 7: 1}
    folder = append_to_tables(
        tmp_path,
        proceso=[(1, 5, None, None), (2, None, None, None)],
        confrep=[(186, 10, "AC", 1, None)],
        cabliq=[*((payslip_id, 1, None) for payslip_id in incomes), (8, 2, 1)],
        acu_liq=[
            *((payslip_id, 1, income) for payslip_id, income in incomes.items()),
            (8, 1, 1000),
        ],
    )
    sample = payslip_audits.draw_monetary_unit_sample(
        Payroll.in_folder(spark, folder), interval=100
    )
    assert collect_sorted_rows(sample, "cliqnro", "running_total", "hits") == [
        (2, 100, 1),
        (4, 450, 3),
        (7, 500, 1),
    ]


def test_outliers_must_exceed_threshold_and_require_nonzero_dispersion(spark):
    amounts = {1: [*[9, 10, 11] * 5, 30, 31, 31, -11], 2: [7, 7, 7, 7000]}
    details = [
        (None, concept_id, amount, None)
        for concept_id, values in amounts.items()
        for amount in values
    ]
    outliers = payslip_audits.find_amount_outliers(
        make_dataframe(spark, SCHEMAS["detliq"], details)
    )
    assert collect_sorted_rows(outliers) == [
        (None, 1, amount, 10, 1) for amount in (-11, 31, 31)
    ]
