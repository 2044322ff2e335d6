"""Tests that shards contain every document's tokens in the slots assigned by the permutation."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from payslate.llm.queries import training_shards
from payslate.llm.shards import permute, read_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_column,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "one",
    generate_text(50_000, 0),
    *(generate_text(seed, seed) for seed in range(1, 80)),
]


def read_shard_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.bin"))}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permute_is_bijective(size):
    assert np.array_equal(
        np.sort(permute(np.arange(size), size, key=5)), np.arange(size)
    )


def test_permutations_are_uncorrelated_across_keys_and_positions():
    indices = np.arange(10_000)
    permutation_a, permutation_b = (
        permute(indices, len(indices), key) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef(
                [indices, permutation_a, permutation_b, np.roll(permutation_a, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.05
    )
    assert permute(np.array([2**50]), 2**50 + 1, key=1)[0] <= 2**50


def test_shards_round_trip_all_documents_and_resume_from_any_slot(
    spark, settings, tmp_path, tokeniser, expected_ids
):
    documents = make_corpus(spark, TEXTS, ids=[None] * len(TEXTS))
    output_dir = tmp_path / "with space"
    layout = write_shards(
        documents,
        str(output_dir),
        tokeniser,
        sequence_tokens=64,
        shard_sequences=500,
        key=3,
    )
    files = read_shard_files(output_dir)
    assert {len(data) for data in list(files.values())[:-1]} == {500 * 64 * 2} and len(
        files
    ) == layout.n_shards > 3
    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert {row.file: row.sha256 for row in manifest} == {
        name: sha256(files[name]).hexdigest() for name in files
    }

    sequences_by_slot = np.frombuffer(b"".join(files.values()), "<u2").reshape(-1, 64)
    token_stream = sequences_by_slot[
        permute(np.arange(len(sequences_by_slot)), len(sequences_by_slot), key=3)
    ].ravel()
    assert set(token_stream[layout.n_tokens - 1 :]) == {layout.end_token}
    encoded_docs = np.split(
        token_stream,
        np.flatnonzero(token_stream[: layout.n_tokens] == layout.end_token) + 1,
    )[:-1]
    assert Counter(tuple(ids[:-1]) for ids in encoded_docs) == Counter(
        tuple(expected_ids(text)) for text in TEXTS
    )

    resumed_rows = sorted(
        map(tuple, read_shards(spark, str(output_dir), from_slot=777).collect())
    )
    assert resumed_rows == [
        (slot, slot // 500, slot % 500 * 128, sequences_by_slot[slot].tobytes())
        for slot in range(777, len(sequences_by_slot))
    ]

    settings({"spark.sql.shuffle.partitions": "3"})
    write_shards(
        documents.repartition(5),
        str(tmp_path / "again"),
        tokeniser,
        64,
        500,
        key=3,
        passes=1,
    )
    assert read_shard_files(tmp_path / "again") == files
    with pytest.raises(FileExistsError):
        write_shards(documents, str(output_dir), tokeniser)


def test_empty_input_writes_no_shards(spark, tmp_path, tokeniser):
    assert write_shards(make_corpus(spark, []), str(tmp_path), tokeniser).n_shards == 0
    assert read_shards(spark, str(tmp_path)).collect() == []


def test_query_fills_every_slot(spark, data_dir, expected_ids):
    texts = read_sample_column(data_dir / "sf0.001", "documents", "text").values()
    n_sequences = -(-sum(len(expected_ids(text)) + 1 for text in texts) // 2_048)
    slots = [
        row.slot for row in training_shards(spark, str(data_dir / "sf0.001")).collect()
    ]
    assert sorted(slots) == list(range(n_sequences))
