"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payslate.llm import bpe
from payslate.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_sample_column,
)

EDGE_CASE_FRAGMENTS = [
    *"''  \n\tsrevltmdS1!é漢\xa0\x1c\x85²🙂",
    "'ll",
    "'re",
    "ab" * 40,
    "<|endoftext|>",
]


def encode(tokeniser, texts):
    ids, offsets = tokeniser.token_ids(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokeniser, expected_ids, texts):
    assert encode(tokeniser, texts) == [expected_ids(text) for text in texts]


def test_character_classes_match_tiktoken_across_unicode_planes(
    tokeniser, expected_ids
):
    characters = (
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"{character}'s " for character in characters)
    assert encode(tokeniser, [text]) == [expected_ids(text)]


def test_cache_collisions_and_resets_do_not_affect_encoding(monkeypatch, expected_ids):
    monkeypatch.setattr(bpe, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(bpe, "_MAX_CACHED_BYTES", 20_000)
    tokeniser = bpe.Tokeniser.load()
    for text in (generate_text(300, seed) for seed in (1, 1, 2, 3, 1)):
        assert encode(tokeniser, [text]) == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, tokeniser, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(200_000, 1)]
    encoded_df = make_corpus(spark, texts, ids=[None] * len(texts)).select(
        "text", tokeniser.encode("text").alias("tokens")
    )
    range_expr = tokeniser.decode_range(F.col("tokens"), F.lit(2), F.lit(13))
    rows = encoded_df.select(
        "text", "tokens.*", tokeniser.decode("tokens.ids"), range_expr
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, end_offsets, decoded, decoded_range in rows:
        assert ids == expected_ids(text)
        assert decoded == (text or "").encode()
        assert decoded_range == decoded[2:13]
        assert (
            end_offsets == sorted(set(end_offsets))
            and len(end_offsets) == len(ids)
            and max(end_offsets, default=0) == len(decoded)
        )


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, tokeniser, expected_ids):
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT CAST(X'61FF62' AS string) AS text, CAST(NULL AS array<int>) AS ids"
    )
    row = malformed_df.select(
        tokeniser.encode("text")["ids"], tokeniser.decode("ids")
    ).first()
    assert tuple(row) == (expected_ids("a�b"), b"")
    assert make_corpus(spark, []).select(tokeniser.encode("text")).collect() == []


def test_query_returns_digests_of_token_ids_and_decoded_bytes(
    spark, data_dir, expected_ids
):
    actual = collect_by_doc_id(bpe_round_trip(spark, str(data_dir / "sf0.001")))
    for doc_id, text in read_sample_column(
        data_dir / "sf0.001", "documents", "text"
    ).items():
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)
