"""Tests for the toxicity classifier, evaluated on held-out data. The insults are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from payslate.llm import toxicity
from payslate.llm.queries import toxicity_scores
from payslate.llm.text_cnn import TextCnn, hash_terms
from payslate.llm.toxicity import calibrate_thresholds, fit_toxicity_model
from payslate.operators.lookups import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_sample_column,
)

INSULTS = ["grumblewix", "Snorflack!", "quaggish"]
TEXTS = [
    f"{generate_text(40, n)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(20, -n)}"
    for n in range(1, 201)
]
LABELS = [(doc_id, int(doc_id % 4 == 3)) for doc_id in range(200)]


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            make_corpus(spark, texts).select("doc_id", model.score("text")).collect()
        )
    ]


def fit(spark, texts, labels, **limits):
    return fit_toxicity_model(
        make_corpus(spark, texts),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        **limits,
    )


def test_detects_insults_at_any_position_and_handles_edge_case_rows(spark):
    edge_case_labels = [(None, 1), (5, None), (999, 1), (200, 0), (201, 0), *LABELS[:8]]
    model = fit(spark, [*TEXTS, *EDGE_CASE_TEXTS], [*LABELS, *edge_case_labels])
    toxic_texts = [
        "GRUMBLEWIX",
        f"{generate_text(60, 500)} snorflack",
        f"{generate_text(200_000, 501)} quaggish",
    ]
    scores = score_texts(
        spark,
        model,
        [
            *toxic_texts,
            *EDGE_CASE_TEXTS,
            *(generate_text(60, seed) for seed in range(600, 620)),
        ],
    )
    assert all(0.5 <= score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:])
    assert scores[3] == scores[4]
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    assert (
        max(
            score_texts(
                spark, fit(spark, TEXTS[: len(labels)], labels), [*TEXTS[:8], None]
            )
        )
        < 0.5
    )


def test_sampling_respects_limits_without_truncating_texts(spark):
    labels_df = create_small_dataframe(spark, LABELS, "doc_id long, toxic int")
    texts, labels, weights = toxicity._sample_examples(
        make_corpus(spark, TEXTS), labels_df, 20, 4_000, seed=0
    )
    assert set(texts.to_pylist()) <= set(TEXTS)
    assert all(
        3_500 < len("".join(texts.filter(labels == label).to_pylist())) <= 4_000
        for label in (0, 1)
    )
    assert weights[labels == 0].sum() == pytest.approx(3 * weights[labels == 1].sum())


def test_wider_filters_learn_word_order():
    texts = hash_terms(
        pa.array(
            [
                f"{generate_text(3, n)} {'away go' if n % 2 == 0 else 'go away'}"
                for n in range(6_000)
            ]
        )
    )
    labels = np.arange(len(texts)) % 2
    assert (
        (TextCnn(texts[200:], labels[200:]).log_odds(texts[:200]) > 0) == labels[:200]
    ).mean() > 0.95


def test_calibrates_thresholds_per_language():
    labels = np.tile([0, 1], 400)
    language_ids = np.repeat([0, 1], 400)
    log_odds = np.where(labels, 1.0, -1.0) + 2 * language_ids
    thresholds = calibrate_thresholds(
        log_odds, labels, np.ones(800), np.eye(3)[language_ids]
    )
    assert thresholds == pytest.approx([0, 2, 1], abs=0.1)


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    rows_by_id = collect_by_doc_id(toxicity_scores(spark, str(data_dir / "sf0.1")))
    labels = read_sample_column(data_dir / "sf0.1", "labels", "toxic")
    y_true, y_pred = np.array(
        [(labels[i], rows_by_id[i].predicted) for i in labels if rows_by_id[i].held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.02
    assert all(row.predicted == (row.score >= 0.5) for row in rows_by_id.values())
