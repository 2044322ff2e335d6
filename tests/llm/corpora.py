"""Small synthetic corpora for testing the text operators."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.operators.lookups import create_small_dataframe

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row origin digest node rank tie lot block bucket tokens words n_words n_tokens kept epoch score spans "
    "fingerprint toxic place kind position odd.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "naïve\xa0café 漢字 🙂 é",
    "x" * 5_000,
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.choice((1, 2, 2, 3, 4)))
        )

    sentences = [
        " ".join(generate_word() for _ in range(min(10, n_words - offset)))
        for offset in range(0, n_words, 10)
    ]
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    edited_words = words(text)
    for index in random.Random(seed).sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{seed}at{index}"
    return " ".join(edited_words)


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    sources: Sequence | None = None,
) -> DataFrame:
    """Build a three-partition documents DataFrame with null ``lang`` and extra columns with conflicting names."""
    rows = zip(
        ids or range(len(texts)), texts, sources or [None] * len(texts), strict=True
    )
    documents = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    language = F.lit(None).cast("string").alias("lang")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return documents.select(
        "doc_id", "text", language, "source", n_chars, *extra_columns
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def read_sample_column(folder: Path, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(folder / f"{table}.parquet")
    return dict(
        zip(
            arrow_table["doc_id"].to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )
