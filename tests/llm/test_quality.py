"""Tests for the quality rules and label model. The low-quality texts are synthetic and deliberately corrupted."""

from collections import Counter

import numpy as np
import pytest

from payslate.llm.quality import BAD, GOOD, LabelModel, assess_quality
from payslate.llm.queries import quality_verdicts
from payslate.operators.lookups import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_sample_column,
    words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        doc_words
    ) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_for_edge_case_rows(spark):
    half_repeated = (
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\nx",
        "#*$%&|<>@",
        "one",
        half_repeated,
    ]
    texts += [generate_text(49, 3), generate_text(50, 3), generate_text(100_000, 4)]
    rows = assess_quality(make_corpus(spark, texts, ids=[None] * len(texts))).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == compute_base_metrics(
            row.text
        )
        assert (
            not (row.kept and row.base_failed)
            and 0 <= row.p_good <= 1
            and row.row == "extra"
        )


def test_counts_malformed_and_non_alphabetic_words_at_any_position(spark):
    cases = {
        "a1 plain (word), 22\n«é»\tx..y": (3, 1),
        " it's\r\nfine. ": (0, 0),
        "word " * 300_000 + "#": (1, 1),
    }
    rows = assess_quality(make_corpus(spark, list(cases))).collect()
    assert {
        row.text: (row.n_odd_words, row.n_letterless_words) for row in rows
    } == cases


def test_rejects_low_quality_text_but_tolerates_one_weak_rule_failure(spark):
    clean_texts = [generate_text(100, seed) for seed in range(60)]
    unterminated_lines = generate_text(100, 99).replace(".\n", ". and\n") + " so"
    low_quality_texts = [
        " | ".join(words(clean_texts[0])),
        "### ".join(words(clean_texts[1])),
        "!! ".join(words(clean_texts[2].upper())),
    ]
    rows = collect_by_doc_id(
        assess_quality(
            make_corpus(
                spark, [*clean_texts, unterminated_lines, *low_quality_texts * 3]
            )
        )
    )
    assert [rows[doc_id].kept for doc_id in range(70)] == [True] * 61 + [False] * 9
    assert rows[60].n_closed_lines == 0


def test_keeps_all_clean_documents_and_handles_empty_input(spark):
    assert all(
        row.kept
        for row in assess_quality(
            make_corpus(spark, [generate_text(60, seed) for seed in range(30)])
        ).collect()
    )
    assert assess_quality(make_corpus(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.75, GOOD, BAD)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = LabelModel.fit(
        create_small_dataframe(
            spark, votes.tolist(), "a int, b int, c int, d int, e int"
        )
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(accuracies, abs=0.03)


def test_query_agrees_with_held_out_labels(spark, data_dir):
    actual = collect_by_doc_id(quality_verdicts(spark, str(data_dir / "sf0.01")))
    for doc_id, text in read_sample_column(
        data_dir / "sf0.01", "documents", "text"
    ).items():
        assert tuple(
            actual[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(text)
    labels = read_sample_column(data_dir / "sf0.01", "labels", "quality")
    assert (
        np.mean(
            [
                actual[i].kept == label
                for i, label in labels.items()
                if not actual[i].base_failed
            ]
        )
        > 0.97
    )
