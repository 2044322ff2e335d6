"""Tests that I-Match fingerprints depend only on terms in the lexicon."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from payslate.llm import imatch
from payslate.llm.imatch import (
    N_SIGNATURES,
    add_fingerprints,
    build_lexicon,
    estimate_similarity,
)
from payslate.operators.lookups import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

TEXTS = [f"the {generate_text(300, seed)}" for seed in range(200)]


def test_lexicon_keeps_terms_within_idf_range(spark):
    doc_frequencies = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text.lower()))
    )
    expected = sum(
        3 <= math.log(len(TEXTS) / count) <= 4 for count in doc_frequencies.values()
    )
    assert (
        build_lexicon(make_corpus(spark, TEXTS), min_idf=3, max_idf=4).count()
        == expected
        > 0
    )


def test_similarity_ignores_non_lexicon_terms_and_decreases_with_edits(spark):
    pairs_by_kind = {
        "same terms": [
            (TEXTS[0], ", ".join(TEXTS[0].upper().split()[:0:-1] * 2) + " zzzz")
        ],
        "tenth": [(text, text[: -len(text) // 10]) for text in TEXTS[:50]],
        "half": [(text, text[: len(text) // 2]) for text in TEXTS[:50]],
        "unrelated": list(zip(TEXTS[:50], TEXTS[50:], strict=False)),
    }
    rows = [(kind, *pair) for kind, pairs in pairs_by_kind.items() for pair in pairs]
    rows = create_small_dataframe(spark, rows, "kind string, a string, b string")
    fingerprinted_df = add_fingerprints(
        rows, build_lexicon(make_corpus(spark, TEXTS)), {"of_a": "a", "of_b": "b"}
    )
    avg_similarity = dict(
        fingerprinted_df.groupBy("kind")
        .agg(F.avg(estimate_similarity("of_a", "of_b")))
        .collect()
    )
    assert avg_similarity["same terms"] == 1
    assert np.allclose(
        [avg_similarity["tenth"], avg_similarity["half"], avg_similarity["unrelated"]],
        [0.9, 0.5, 0],
        atol=0.08,
    )


def test_broadcast_and_join_produce_same_fingerprints_for_edge_cases(
    spark, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, "ONE!", "one", generate_text(200_000, -1), *TEXTS[:40]]
    documents = make_corpus(spark, texts, ids=[None] * len(texts))
    lexicon = build_lexicon(documents)

    def collect_fingerprints():
        fingerprinted_df = add_fingerprints(documents, lexicon, {"fingerprint": "text"})
        assert sorted(fingerprinted_df.columns) == sorted(
            documents.columns
        ) and fingerprinted_df.count() == len(texts)
        return dict(fingerprinted_df.select("text", "fingerprint").collect())

    fingerprints = collect_fingerprints()
    assert fingerprints[None] == fingerprints[""] == "-" * (N_SIGNATURES - 1)
    assert (
        fingerprints["ONE!"]
        == fingerprints["one"]
        != fingerprints["x" * 5_000]
        != fingerprints[""]
    )
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert collect_fingerprints() == fingerprints


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = make_corpus(spark, [])
    assert (
        add_fingerprints(
            empty_df, build_lexicon(empty_df), {"fingerprint": "text"}
        ).collect()
        == []
    )
