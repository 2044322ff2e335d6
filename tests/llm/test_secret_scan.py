"""Tests for secret detection and masking. All credentials used here are fake."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from payslate.llm.queries import secret_spans
from payslate.llm.randomness import (
    ENCODINGS,
    GRADE_LOWER_BOUNDS,
    Candidates,
    find_key_grade_threshold,
)
from payslate.llm.secret_scan import SecretScanner
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_sample_column,
)

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0FOR0TESTS"
FAKE_HEX_TOKEN = "0123456789abcdef01234567"
FAKE_API_KEY = "x7Qp2LmZ9vTb4KwR8nYc3HdF6sJg"


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def run_secret_scan(spark, texts):
    documents = make_corpus(spark, texts)
    scanner = SecretScanner.fit(documents)
    rows = documents.select(
        "doc_id", scanner.find("text"), scanner.mask("text")
    ).collect()
    return [
        ([(span.kind, span.start, span.end) for span in spans], masked)
        for _, spans, masked in sorted(rows)
    ]


def test_finds_and_masks_secret_spans(spark):
    cases = {
        "é🙂 PassWord' : 'hunter22' x": (
            [("assign", 3, 24)],
            "é🙂 PassWord' : '[SECRET]' x",
        ),
        f"api_key={FAKE_HEX_TOKEN}": (
            [("assign", 0, 32), ("hex", 8, 32)],
            "api_key=[SECRET]",
        ),
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_TOKEN[:-1]}": (
            [("access", 0, 20)],
            f"[SECRET] {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_TOKEN[:-1]}",
        ),
        f"漢 ({FAKE_API_KEY})": ([("random", 3, 31)], "漢 ([SECRET])"),
    }
    # The first match consumes the second keyword as its value and is discarded as too short. Case folding is ASCII-only.
    clean_texts = [
        "token:token: abcdefg",
        "ſecret=abcdefg",
        "getUserAccountByIdentifier usr/local/share/documents",
    ]
    clean_texts += [
        *EDGE_CASE_TEXTS,
        "one",
        "Donaudampfschifffahrtsgesellschaft 12345678901234567890",
        generate_text(500, 1),
    ]
    assert run_secret_scan(spark, [*cases, *clean_texts]) == [
        *cases.values(),
        *(([], text) for text in clean_texts),
    ]


def test_finds_secret_at_end_of_long_text_and_handles_empty_input(spark):
    text = generate_text(200_000, 2)
    assert run_secret_scan(spark, [f"{text} {FAKE_API_KEY}"]) == [
        ([("random", len(text) + 1, len(text) + 29)], f"{text} [SECRET]")
    ]
    assert run_secret_scan(spark, []) == []


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [24, 64])
def test_random_keys_have_uniform_p_values_and_meet_threshold(encoding, length):
    candidates = Candidates(pa.array(keys(encoding, length, 1_000)), 20)
    assert np.median(candidates.p_value) == pytest.approx(0.5, abs=0.12)
    assert (
        candidates.grade
        >= find_key_grade_threshold(Counter(candidates.grade.tolist()), 0.05)
    ).mean() > 0.97


@pytest.mark.parametrize(
    "patterned",
    [
        "a1a11a1aa1a11a1a1aa11a1a",
        "qmzkdwpxhbRJVCNTLGYF7294",
        "0123456789abcdef0123456789abcdef",
    ],
    ids=["few symbols", "few runs", "serial correlation"],
)
def test_patterned_strings_fail_randomness_tests(patterned):
    assert Candidates(pa.array([patterned]), 20).grade.tolist() == [0]


def test_threshold_controls_false_discovery_rate():
    rng = np.random.default_rng(0)
    key_grades, non_key_grades = (
        GRADE_LOWER_BOUNDS.searchsorted(p, "right")
        for p in (rng.random(50_000), rng.beta(0.3, 20, 500_000))
    )
    threshold = find_key_grade_threshold(
        Counter([*key_grades.tolist(), *non_key_grades.tolist()]), 0.05
    )
    true_positives = (key_grades >= threshold).sum()
    false_positives = (non_key_grades >= threshold).sum()
    assert (
        false_positives / (true_positives + false_positives) < 0.07
        and true_positives > 40_000
    )
    assert threshold > find_key_grade_threshold(Counter(key_grades.tolist()), 0.05) == 1


def test_query_reports_all_matches_of_known_patterns(spark, data_dir):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    actual = collect_by_doc_id(secret_spans(spark, str(data_dir / "sf0.01")))
    assert any(row.spans for row in actual.values())
    for doc_id, text in read_sample_column(
        data_dir / "sf0.01", "documents", "text"
    ).items():
        matches = [
            (kind, m)
            for kind, (pattern, min_length) in patterns.items()
            for m in re.finditer(pattern, text)
            if len(m[1]) >= min_length
        ]
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in sorted(matches, key=lambda pair: pair[1].start())
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in patterns)
        assert actual[doc_id][1:5] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id].spans.split(","))
