"""Toxicity scoring with a convolutional network and per-language calibrated thresholds.

The network is trained on a bounded sample of labelled documents, then scores each full text without a shuffle.
Languages are inferred from letter frequencies, so a score depends only on the text, never on a language tag that
may be missing or wrong.

A null or empty text gets the low score of a text that activates no convolutional filter. Labels that are null or
have no matching document are ignored, a document with conflicting labels counts as toxic, and duplicate texts count
as one example. Unless the training data contains both classes, nothing is scored as toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import to_byte_buffers, make_sliced_udf, iter_slices
from payslate.llm.frames import materialise, to_valid_utf8
from payslate.llm.text_cnn import TextCnn, hash_terms, sigmoid
from payslate.operators.lookups import create_small_dataframe

# Every fifth example is held out to calibrate the thresholds, using a network trained on the rest.
_CALIBRATION_STEP = 5
_THRESHOLDS = np.linspace(-4, 4, 161)
_CLUSTERING_STEPS = 20
_IS_LETTER_BYTE = np.array(
    [bytes([byte]).isalpha() or byte >= 128 for byte in range(256)]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with a letter-frequency centroid and a log-odds toxicity threshold for each language."""

    network: TextCnn
    languages: np.ndarray
    thresholds: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 is the threshold for the text's language."""

        def score_batch(texts: pa.Array) -> pa.Array:
            thresholds = self.thresholds[
                (_build_letter_profiles(texts) @ self.languages.T).argmax(axis=1)
            ]
            return pa.array(
                sigmoid(_predict_log_odds(self.network, texts) - thresholds)
            )

        return make_sliced_udf(score_batch, "double")(to_valid_utf8(text))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 40 << 20,
    n_languages: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id, text``) and their ``labels`` (``doc_id, toxic`` as 0 or 1).

    The sample is capped at ``max_examples`` full texts and ``max_bytes`` bytes, and each class at half of either
    limit. ``n_languages`` should be at least the number of languages in the corpus; a higher value only splits some
    languages into several clusters.
    """
    texts, toxic, weights = _sample_examples(
        documents, labels, max_examples // 2, max_bytes // 2, seed
    )
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(
            TextCnn([], toxic[:0]), np.zeros((1, _IS_LETTER_BYTE.sum())), np.zeros(1)
        )
    terms = [
        text_terms
        for batch in iter_slices(texts)
        for text_terms in hash_terms(texts[batch])
    ]
    profiles = np.concatenate(
        [_build_letter_profiles(texts[batch]) for batch in iter_slices(texts)]
    )
    centroids = _fit_spherical_kmeans(
        profiles, n_languages, np.random.default_rng(seed)
    )

    holdout = slice(None, None, _CALIBRATION_STEP)
    train_idx = np.delete(np.arange(len(terms)), holdout)
    log_odds = _predict_log_odds(
        TextCnn([terms[i] for i in train_idx], toxic[train_idx], seed), texts[holdout]
    )
    language_one_hot = np.eye(len(centroids))[
        (profiles[holdout] @ centroids.T).argmax(axis=1)
    ]
    thresholds = calibrate_thresholds(
        log_odds, toxic[holdout], weights[holdout], language_one_hot
    )
    return ToxicityModel(TextCnn(terms, toxic, seed), centroids, thresholds)


def calibrate_thresholds(
    log_odds: np.ndarray,
    toxic: np.ndarray,
    weights: np.ndarray,
    language_one_hot: np.ndarray,
) -> np.ndarray:
    """Return the threshold that minimises the weighted log loss for each language.

    ``language_one_hot`` encodes each example's language. A normal prior shrinks the thresholds towards the global
    threshold, so rare languages fall back to it.
    """
    margins = np.where(toxic, 1, -1)[:, None] * (log_odds[:, None] - _THRESHOLDS)
    losses = (language_one_hot.T * weights) @ np.logaddexp(0, -margins)
    global_threshold = _THRESHOLDS[(losses.sum(axis=0) + _THRESHOLDS**2 / 2).argmin()]
    return _THRESHOLDS[
        (losses + (_THRESHOLDS - global_threshold) ** 2 / 2).argmin(axis=1)
    ]


def _predict_log_odds(network: TextCnn, texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [network.log_odds(hash_terms(texts[batch])) for batch in iter_slices(texts)]
    )


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    max_bytes_per_class: int,
    seed: int,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return deduplicated texts in random order, their labels, and weights that restore the class distribution.

    Sampling uses only ids and sizes, so only the selected texts are shuffled and collected.
    """
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text"))
    texts = texts.withColumn("lot", F.xxhash64(F.lit(seed), "text"))
    examples = materialise(
        texts.select("doc_id", "lot", F.octet_length("text").alias("size"))
        .join(
            labels.select("doc_id", F.col("toxic").cast("int"))
            .filter("toxic IN (0, 1)")
            .distinct(),
            "doc_id",
        )
        .groupBy("lot")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("toxic").alias("toxic"),
            F.max("size").alias("size"),
        ),
        "labelled-texts",
    )
    sampled_rows, weights = [], np.ones(2)
    for label, class_count in examples.groupBy("toxic").count().collect():
        class_sample = (
            examples.filter(F.col("toxic") == label).orderBy("lot").take(max_per_class)
        )
        class_sample = _within(class_sample, max_bytes_per_class)
        sampled_rows += [(row.doc_id, row.lot, label) for row in class_sample]
        weights[label] = class_count / max(len(class_sample), 1)

    sample_keys = F.broadcast(
        create_small_dataframe(
            documents.sparkSession, sampled_rows, "doc_id long, lot long, toxic int"
        )
    )
    sample = (
        texts.join(sample_keys, ["doc_id", "lot"]).distinct().toArrow().sort_by("lot")
    )
    toxic = sample["toxic"].to_numpy()
    return sample["text"].combine_chunks(), toxic, (weights / weights.min())[toxic]


def _within(examples: Sequence, max_bytes: int) -> list:
    """Greedily select examples in order, skipping any that would take the total size over ``max_bytes``."""
    selected = []
    for example in examples:
        if example["size"] <= max_bytes:
            selected.append(example)
            max_bytes -= example["size"]
    return selected


def _build_letter_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its letter bytes."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )[:, _IS_LETTER_BYTE]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_spherical_kmeans(
    profiles: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return spherical k-means centroids, using k-means++ style initialisation."""
    centroids = profiles[:1]
    while len(centroids) < n_clusters:
        distances = np.maximum(1 - (profiles @ centroids.T).max(axis=1), 1e-9)
        centroids = np.vstack(
            [centroids, rng.choice(profiles, p=distances / distances.sum())]
        )
    for _ in range(_CLUSTERING_STEPS):
        sums = np.eye(n_clusters)[(profiles @ centroids.T).argmax(axis=1)].T @ profiles
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids
