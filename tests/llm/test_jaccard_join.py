"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from payslate.llm import jaccard_join
from payslate.llm.chosen_path import ChosenPath
from payslate.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from payslate.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_column,
    replace_random_words,
    words,
)


def brute_force_jaccard_join(ids, texts):
    """Compute the expected ``doc_id, class_id, class_size, n_links`` for each row by comparing all pairs."""
    shingle_sets = [
        {
            tuple(doc_words[start : start + 5])
            for start in range(max(len(doc_words) - 4, 1))
        }
        for doc_words in map(words, texts)
    ]
    class_labels = np.arange(len(shingle_sets))
    n_links = Counter()
    for left, right in combinations(range(len(shingle_sets)), 2):
        if 9 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right])
        ):
            n_links.update([left, right])
            class_labels[class_labels == class_labels[right]] = class_labels[left]
    class_members = [
        [ids[index] for index in np.flatnonzero(class_labels == label)]
        for label in class_labels
    ]
    return Counter(
        (
            ids[index],
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
            n_links[index],
        )
        for index, member_ids in enumerate(class_members)
    )


def make_edge_case_rows():
    base_text = generate_text(104, 1)
    at_threshold = " ".join(words(base_text)[:84])
    below_threshold = " ".join(words(base_text)[21:])
    long_text = generate_text(200_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        at_threshold,
        below_threshold,
        long_text,
        replace_random_words(long_text, 100, 3),
        "one",
    ]
    return [*range(len(texts)), 7, 7, None, None], [
        *texts,
        base_text,
        generate_text(50, 4),
        base_text,
        generate_text(50, 5),
    ]


def test_edge_case_rows_match_brute_force(spark):
    ids, texts = make_edge_case_rows()
    actual = Counter(
        map(tuple, link_near_duplicates(make_corpus(spark, texts, ids)).collect())
    )
    assert actual == brute_force_jaccard_join(ids, texts)
    assert actual[8, 7, 4, 3] == actual[9, 9, 1, 0] == 1


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    ids, texts = make_edge_case_rows()
    documents = make_corpus(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 7, 9, 10, None]
    )


def test_finds_all_links_with_oversized_buckets_and_multi_block_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1 << 14)
    near_duplicates = [
        replace_random_words(generate_text(200, 1), 1 + seed % 3, seed)
        for seed in range(150)
    ]
    boilerplate = [
        f"{generate_text(50, 2)} {generate_text(100, seed)}" for seed in range(10, 110)
    ]
    chain = [
        " ".join(words(generate_text(600, 3))[start : start + 200])
        for start in range(0, 400, 15)
    ]
    texts = [
        *near_duplicates,
        *boilerplate,
        replace_random_words(boilerplate[0], 2, 1),
        *chain,
        *[near_duplicates[0]] * 50,
    ]
    result_df = link_near_duplicates(
        make_corpus(spark, texts), ChosenPath(bucket_size=30)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        range(len(texts)), texts
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = random.Random(0)
    originals = [[f"w{rng.getrandbits(40)}" for _ in range(54)] for _ in range(500)]
    texts = [
        " ".join(doc_words[:length]) for doc_words in originals for length in (54, 44)
    ]
    result_df = link_near_duplicates(make_corpus(spark, texts), ChosenPath(recall=0.9))
    assert result_df.filter("n_links = 1").count() >= 0.9 * len(texts)


def test_runs_needed_increases_with_split_depth_and_target_recall():
    assert (
        ChosenPath(recall=0.9).runs_needed(1)
        < ChosenPath().runs_needed(1)
        < ChosenPath().runs_needed(12)
    )


def test_empty_input_returns_no_classes(spark):
    assert link_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = read_sample_column(data_dir / "sf0.001", "documents", "text")
    result_df = near_duplicate_classes(spark, str(data_dir / "sf0.001"))
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        list(texts), texts.values()
    )
