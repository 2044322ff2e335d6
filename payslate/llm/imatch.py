"""I-Match document fingerprints with randomised lexicons.

See Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004). The *lexicon* holds the terms that are neither common nor rare in the corpus. A *signature* is
the hash of a text's sorted distinct terms within the lexicon, or within a random subset of it. The subsets are
progressively sparser, so some signatures survive an edit regardless of text length. A fingerprint is the
hyphen-separated list of hex signatures, with an empty field wherever the text has no term in a subset.

A text with no lexicon terms falls back to using all its terms. Null, empty and termless texts share the fingerprint
with no signatures. Texts are never truncated, duplicate rows are each counted, and empty input gives empty output.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    generate_random_keys,
    make_sliced_udf,
    iter_slices,
)
from payslate.llm.frames import (
    materialise,
    pack_row,
    spread_join,
    unpack_row,
    to_valid_utf8,
)

N_SIGNATURES = 96
# The sampled fraction of the lexicon halves after this many signatures.
SIGNATURES_PER_HALVING = 8
MAX_BROADCAST_TERMS = 4_000_000

# Term hash width, leaving the high bits free for the text's index within a slice.
_TERM_BITS = 48
_SUBSET_MULTIPLIERS = generate_random_keys(N_SIGNATURES, seed=0) | 1
_SUBSET_BOUNDS = [
    int(2 ** (64 - index / SIGNATURES_PER_HALVING)) - 1 for index in range(N_SIGNATURES)
]


def build_lexicon(
    documents: DataFrame,
    text: str = "text",
    min_idf: float = 2.0,
    max_idf: float = 11.0,
) -> DataFrame:
    """Return a ``term`` column of hashed terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF (inverse document frequency) is ``ln(total documents / documents containing the term)``. Terms that occur in
    only one document cannot produce a match and are also excluded.
    """
    n_documents = documents.count()
    min_docs = max(n_documents * math.exp(-max_idf), 2)
    max_docs = n_documents * math.exp(-min_idf)
    partial_counts = documents.select(to_valid_utf8(text).alias("text")).mapInArrow(
        _count_terms, "term long, holders long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))
    return materialise(
        doc_freqs.filter(F.col("holders").between(min_docs, max_docs)).select("term"),
        "lexicon",
    )


def add_fingerprints(
    documents: DataFrame, lexicon: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add a fingerprint column for each entry in ``columns``, which maps output names to text columns.

    A lexicon of up to :data:`MAX_BROADCAST_TERMS` terms is sent to every task. A larger one is joined instead, with
    identical results.
    """
    df = documents.select(pack_row(None))
    texts = {name: to_valid_utf8(F.col("row")[text]) for name, text in columns.items()}
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        terms = np.sort(lexicon.toArrow()["term"].to_numpy())
        fingerprint_udf = make_sliced_udf(
            partial(_fingerprint_fields, lexicon=terms),
            ", ".join(f"{name} string" for name in texts),
        )
        df = df.withColumn(
            "signed",
            fingerprint_udf(
                F.struct(*(text.alias(name) for name, text in texts.items()))
            ),
        )
        return unpack_row(df, {name: df["signed"][name] for name in texts})

    fingerprint_udf = make_sliced_udf(_fingerprint_with_row_terms, "string")
    fingerprints = {}
    for index, (name, text) in enumerate(texts.items()):
        df = df.withColumn("digest", F.md5(text))
        distinct_texts = df.select("digest", text.alias("text")).dropDuplicates(
            ["digest"]
        )
        terms = distinct_texts.select(
            "digest",
            F.explode(make_sliced_udf(_build_term_lists, "array<long>")("text")).alias(
                "term"
            ),
        )
        matched_terms = spread_join(
            materialise(terms, "terms"), lexicon, "term", "digest", "left_semi"
        )
        term_lists = matched_terms.groupBy("digest").agg(
            F.collect_list("term").alias(f"terms_{index}")
        )
        df = spread_join(df, term_lists, "digest", "digest", "left")
        fingerprints[name] = fingerprint_udf(
            F.struct(text.alias("text"), f"terms_{index}")
        )
    return unpack_row(df, fingerprints)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms. Identical fingerprints score 1.

    Regardless of length, texts with similarity J are expected to have ``SIGNATURES_PER_HALVING * log2(1 / (1 - J))``
    matching signatures.
    """
    matches = F.zip_with(
        F.split(left, "-"), F.split(right, "-"), lambda x, y: (x == y) & (x != "")
    )
    halvings = F.size(F.array_remove(matches, False)) / SIGNATURES_PER_HALVING
    return F.when(F.equal_null(left, right), 1.0).otherwise(1 - F.pow(0.5, halvings))


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct term hashes as a ragged array."""
    words = Words.terms(texts)
    keys = np.sort(
        offsets_to_group_ids(words.offsets) << _TERM_BITS
        | (words.hashes() >> 64 - _TERM_BITS).view(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & (1 << _TERM_BITS) - 1, keys.searchsorted(
        np.arange(len(texts) + 1) << _TERM_BITS
    )


def _build_term_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(*_hash_distinct_terms(texts))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.concatenate(
            [
                _hash_distinct_terms(batch[0][row_slice])[0]
                for row_slice in iter_slices(batch[0])
            ]
        )
        yield pa.record_batch(
            list(np.unique(terms, return_counts=True)), names=["term", "holders"]
        )


def _fingerprint_fields(rows: pa.Array, lexicon: np.ndarray) -> pa.Array:
    """Fingerprint all text columns in one UDF call, because each call needs its own Python worker."""
    fingerprints = (
        [
            _compute_fingerprints(texts[row_slice], lexicon)
            for row_slice in iter_slices(texts)
        ]
        for texts in rows.flatten()
    )
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(chunks) for chunks in fingerprints], rows.type.names
    )


def _fingerprint_with_row_terms(rows: pa.Array) -> pa.Array:
    return _compute_fingerprints(
        rows.field(0), np.sort(rows.field(1).flatten().to_numpy())
    )


def _compute_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms, offsets = _hash_distinct_terms(texts)
    distinct_terms, inverse = np.unique(terms, return_inverse=True)
    term_mask = (
        lexicon.searchsorted(distinct_terms, "right")
        > lexicon.searchsorted(distinct_terms)
    )[inverse]
    term_mask |= np.repeat(
        np.diff(counts_to_offsets(term_mask)[offsets]) == 0, np.diff(offsets)
    )
    terms = mix64(terms[term_mask].view(np.uint64))
    offsets = counts_to_offsets(term_mask)[offsets]

    signatures = np.zeros((len(texts), N_SIGNATURES), ">u4")
    present = np.zeros((len(texts), N_SIGNATURES), bool)
    for index, (multiplier, bound) in enumerate(
        zip(_SUBSET_MULTIPLIERS, _SUBSET_BOUNDS, strict=True)
    ):
        subset_indices = np.flatnonzero(terms * multiplier <= bound)
        starts = subset_indices.searchsorted(offsets)
        positions = np.arange(len(subset_indices)) - np.repeat(
            starts[:-1], np.diff(starts)
        )
        has_terms = present[:, index] = np.diff(starts) > 0
        hashes = np.add.reduceat(
            mix64(terms[subset_indices] + positions.view(np.uint64)),
            starts[:-1][has_terms],
        )
        signatures[has_terms, index] = hashes >> 32

    characters = np.frombuffer(
        f"{signatures.tobytes().hex('-', 4)}-".encode(), np.uint8
    ).reshape(*present.shape, 9)
    output_mask = present[:, :, None] | (characters == ord("-"))
    output_mask[:, -1, -1] = False
    return to_binary_array(
        characters[output_mask], counts_to_offsets(output_mask.sum(axis=(1, 2)))
    ).cast(pa.string())
