"""Per-stage and end-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    make_corpus,
    generate_text,
    replace_random_words,
    words,
)

GOOD = generate_text(100, 1)
LONG = generate_text(50_000, 2)
# The ids each stage retains given a null text, an empty text, a duplicate row, a null id and a long text.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [3, 3, None, 4],
    "near_duplicates": [1, 3, None, 4],
    "secret_scan": [1, 2, 3, 3, None, 4],
    "source_mixing": [3, 3, None, 4],
    "bpe_encoding": [1, 2, 3, 3, None, 4],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    documents = make_corpus(
        spark,
        [None, "", GOOD, GOOD, generate_text(100, 3), LONG],
        ids=[1, 2, 3, 3, None, 4],
    )
    result_df = stage(spark, documents, "unused")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        EXPECTED_RETAINED_IDS[name]
    )
    assert name == "bpe_encoding" or result_df.columns == DOCUMENT_COLUMNS
    assert stage(spark, make_corpus(spark, []), "unused").collect() == []


def test_encoded_output_reflects_every_stage(spark, tmp_path, expected_ids):
    text_with_secret = (
        f"{generate_text(100, 4)} password=made0up0value {generate_text(20, 5)}"
    )
    common_source_texts = [generate_text(100, seed) for seed in range(10, 30)]
    texts = [
        text_with_secret,
        GOOD,
        replace_random_words(GOOD, 1, 1),
        GOOD,
        " | ".join(words(GOOD)),
        "too short",
        *common_source_texts,
    ]
    make_corpus(spark, texts, sources=["rare"] * 6 + ["common"] * 20).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sample_counts = Counter(row.doc_id for row in rows)
    assert (
        sample_counts[0] > 1
        and sample_counts[1] > 1
        and not sample_counts.keys() & {2, 3, 4, 5}
        and len(sample_counts) < 22
    )
    for row in rows:
        assert row.token_ids == expected_ids(
            texts[row.doc_id].replace("made0up0value", "[SECRET]")
        )
        assert row.decodes_to_text
