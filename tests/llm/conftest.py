"""Shared tokeniser fixtures."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from payslate.llm.bpe import MULTILINGUAL_RANKS, Tokeniser

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokeniser():
    return Tokeniser.load()


@pytest.fixture(scope="session")
def expected_ids():
    """Return a reference encoder backed by tiktoken that treats null as an empty string."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
