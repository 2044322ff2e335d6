"""Tests that temperature sampling meets its targets and matches the source weights to within one document."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payslate.llm.mixing import mix_sources, add_temperature_weights
from payslate.llm.queries import source_mixture
from payslate.operators.lookups import create_small_dataframe
from tests.llm.corpora import make_corpus, generate_text
from tests.support import get_physical_plan

SOURCES = ["web"] * 500 + ["books"] * 80 + [None] * 20
TEXTS = ["word " * (10 + i % 20) for i in range(600)]
TOKEN_COUNTS = np.array([900_000, 90_000, 9_000, 1_000])


def weights(spark, **targets):
    sources = create_small_dataframe(
        spark, TOKEN_COUNTS[:, None].tolist(), "source_tokens long"
    )
    rows = sorted(add_temperature_weights(sources, **targets).collect(), reverse=True)
    source_weights = np.array([row.source_weight for row in rows])
    assert source_weights == pytest.approx(
        TOKEN_COUNTS ** rows[0].exponent / (TOKEN_COUNTS ** rows[0].exponent).sum()
    )
    return source_weights


def test_exponent_is_bounded_by_target_entropy_or_max_epochs(spark):
    entropy_weights = weights(spark, entropy=0.8, max_epochs=1_000)
    assert -(entropy_weights @ np.log(entropy_weights)) / np.log(4) == pytest.approx(
        0.8, abs=1e-4
    )
    assert (
        3.999
        < (
            weights(spark, entropy=0.8, max_epochs=4)
            * TOKEN_COUNTS.sum()
            / TOKEN_COUNTS
        ).max()
        <= 4
    )
    assert weights(spark, entropy=0.1, max_epochs=4) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )
    with pytest.raises(ValueError, match="cannot be drawn"):
        weights(spark, entropy=0.8, max_epochs=2, budget=3_000_000)


def test_sources_fill_token_budgets_in_epoch_order_regardless_of_partitioning(spark):
    documents = make_corpus(spark, TEXTS, sources=SOURCES)
    samples = mix_sources(documents, budget=9_000).toPandas()
    for _, source_samples in samples.groupby("source", dropna=False):
        assert source_samples.n_tokens.sum() == pytest.approx(
            9_000 * source_samples.source_weight.iloc[0], abs=15
        )
        assert (
            source_samples.doc_id.value_counts().max()
            - source_samples.doc_id.value_counts().min()
            <= 1
        )
        assert source_samples.sort_values("mix_position").epoch.is_monotonic_increasing
    assert (
        samples.epoch.max() == 3 and not samples.duplicated(["doc_id", "epoch"]).any()
    )

    doc_order_by_epoch = (
        samples[samples.source.isna()]
        .sort_values("mix_position")
        .groupby("epoch")
        .doc_id.apply(tuple)
    )
    assert doc_order_by_epoch.nunique() == 4
    repartitioned_mix = mix_sources(
        documents.repartition(7), budget=9_000, keep=["doc_id"]
    ).select("doc_id", "mix_position")
    assert sorted(map(tuple, repartitioned_mix.collect())) == sorted(
        zip(samples.doc_id, samples.mix_position, strict=True)
    )


def test_single_source_samples_each_non_empty_row_once(spark):
    texts = [None, "", "a b", "a b", "c", generate_text(100_000, 1)]
    ids = [1, 2, 3, 3, None, 4]
    samples = mix_sources(make_corpus(spark, texts, ids)).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.epoch, row.block) for row in samples
    ) == {
        (3, 2, 0, "extra"): 2,
        (None, 1, 0, "extra"): 1,
        (4, 100_000, 0, "extra"): 1,
    }
    assert mix_sources(make_corpus(spark, []), tokens=F.col("n_chars")).collect() == []


def test_query_plan_has_no_python_operators(spark, data_dir):
    mixture = source_mixture(spark, str(data_dir / "sf0.001"))
    assert not any(
        operator in get_physical_plan(mixture)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert mixture.count() > 100
