"""Tests for substring deduplication against a reference implementation that tracks all previously seen windows."""

import random
from hashlib import sha256

import numpy as np
import pytest

from payslate.llm import suffix_trees
from payslate.llm.frames import normalise_whitespace
from payslate.llm.queries import repeated_passages
from payslate.llm.substring_dedup import remove_repeats
from payslate.llm.suffix_trees import build_suffix_tree
from payslate.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_sample_column,
    words,
)


def reference_substring_dedup(texts, window=20):
    seen = set()
    for doc_words in map(words, texts):
        removed_indices = set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        yield [
            word for index, word in enumerate(doc_words) if index not in removed_indices
        ]


def assert_matches_reference(spark, texts, window=20, **options):
    actual = collect_by_doc_id(
        remove_repeats(make_corpus(spark, texts), window, **options)
    )
    for doc_id, expected_words in enumerate(reference_substring_dedup(texts, window)):
        row = actual[doc_id]
        assert words(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words(texts[doc_id])),
            row.n_words - len(expected_words),
        )
        assert sum(end - start for start, end in row.removed) == row.n_removed


def test_removes_duplicate_passages_of_at_least_20_words_and_preserves_surrounding_whitespace(
    spark,
):
    passage = words(generate_text(20, 1))
    texts = [
        " ".join(passage),
        "a\n" + "\t".join(passage) + "  b\nc",
        " ".join(passage[:19]),
        "x " * 21,
    ]
    rows = collect_by_doc_id(remove_repeats(make_corpus(spark, texts)))
    assert [(rows[doc_id].text, rows[doc_id].removed) for doc_id in range(4)] == [
        (texts[0], []),
        ("a\nb\nc", [(1, 21)]),
        (texts[2], []),
        ("x ", [(1, 21)]),
    ]
    assert rows[0].rank == rows[0]["odd.name"] == "extra"


def test_edge_case_and_long_texts_match_reference(spark):
    long_text = generate_text(200_000, 1)
    assert_matches_reference(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"{long_text} {long_text[5_000:9_000]}",
            long_text[-3_000:],
            "é " * 50,
            None,
        ],
    )


@pytest.mark.parametrize("window", [1, 3, 12])
def test_texts_with_two_word_vocabulary_match_reference(spark, window):
    rng = random.Random(window)
    assert_matches_reference(
        spark,
        [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)],
        window,
    )


@pytest.mark.parametrize("n_literals", [1_000, 0], ids=["literal", "joined"])
def test_frequent_prefixes_are_extended_up_to_window_length(
    spark, monkeypatch, n_literals
):
    monkeypatch.setattr(suffix_trees, "_MAX_LITERAL_PREFIXES", n_literals)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    texts = [
        f"{generate_text(15, seed % 70)} {generate_text(22, -1)} {generate_text(15, seed + 100)} {generate_text(9, -2)}"
        for seed in range(100)
    ]
    assert_matches_reference(spark, texts, group_suffixes=100)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(30, 1)
    result_df = remove_repeats(make_corpus(spark, [text] * 4, ids=[None, 5, 5, 6]))
    assert sorted(
        ((row.doc_id or 99, row.n_removed) for row in result_df.collect())
    ) == [(5, 0), (5, 0), (6, 30), (99, 30)]
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_normalise_whitespace_only_affects_ascii_whitespace(spark):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        " \t",
        "\n a \r\n\x0b\x0cb  c\td ",
        "\x00\x1c a\x85\xa0\u2003b \x1f",
    ]
    rows = (
        make_corpus(spark, texts).select("text", normalise_whitespace("text")).collect()
    )
    assert dict(rows) == {text: " ".join(words(text)) for text in texts}


def test_builds_suffix_tree_for_banana():
    leaves, depths = build_suffix_tree(
        np.frombuffer(b"banana$$", np.uint8), np.arange(6), max_depth=3
    )
    assert (leaves.tolist(), depths.tolist()) == ([5, 1, 3, 0, 4, 2], [1, 3, 0, 0, 2])


def test_query_matches_reference_on_sample_data(spark, data_dir):
    texts = dict(
        sorted(read_sample_column(data_dir / "sf0.01", "documents", "text").items())
    )
    actual = collect_by_doc_id(repeated_passages(spark, str(data_dir / "sf0.01")))
    for (doc_id, text), expected_words in zip(
        texts.items(), reference_substring_dedup(texts.values()), strict=True
    ):
        n_words = len(words(text))
        digest = sha256(" ".join(expected_words).encode()).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            n_words,
            n_words - len(expected_words),
            digest,
        )
