"""Statistical randomness tests that distinguish generated keys from ordinary long strings.

A *candidate* is a long run of characters used in key encodings. Its p-value measures how well it fits characters
sampled uniformly and independently from its encoding's alphabet. Generated keys have p-values distributed uniformly
from 0 to 1, while words, identifiers and paths cluster near 0.
"""

import math
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from payslate.llm.arrays import (
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

# The character classes of each encoding's alphabet, smallest alphabet first. URL-safe base64 is treated as base64.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
}
# A grade is a p-value bucket: the number of these bounds at or below the p-value. Grade 0 is never classified as a key.
GRADE_LOWER_BOUNDS = np.array(
    [0.001, 0.002, 0.005, *(percent / 100 for percent in range(1, 100))]
)

_ALPHABETS = np.array(
    [
        [chr(byte) in "".join(classes) for byte in range(256)]
        for classes in ENCODINGS.values()
    ]
)
_URLSAFE_TO_BASE64 = np.frombuffer(bytes.maketrans(b"-_", b"+/"), np.uint8)


class Candidates:
    """Candidate keys of at least ``min_length`` characters, extracted from a batch of texts.

    Each candidate has a ``text`` index, ``start`` and ``end`` code point offsets within that text, a ``p_value``,
    a ``grade``, and a ``stratum`` that identifies its encoding and length bucket (two buckets per power of two).
    """

    def __init__(self, texts: pa.Array, min_length: int):
        runs = Words(texts, _ALPHABETS[-1][_URLSAFE_TO_BASE64])
        run_indices = np.flatnonzero(runs.ends - runs.starts >= min_length)
        starts = runs.starts[run_indices]
        lengths = runs.ends[run_indices] - runs.starts[run_indices]
        self.text = np.searchsorted(runs.offsets, run_indices, "right") - 1

        continuations = np.flatnonzero(runs.data & 0xC0 == 0x80)
        text_starts = runs.text_offsets[self.text]
        n_continuations = continuations.searchsorted(
            starts
        ) - continuations.searchsorted(text_starts)
        self.start = starts - text_starts - n_continuations
        self.end = self.start + lengths

        characters = _URLSAFE_TO_BASE64[runs.data[concat_ranges(starts, lengths)]]
        encodings = _infer_encodings(characters, counts_to_offsets(lengths))
        self.p_value = np.zeros(len(run_indices))
        for encoding_id, classes in enumerate(ENCODINGS.values()):
            if (mask := encodings == encoding_id).any():
                self.p_value[mask] = _run_randomness_tests(
                    characters[np.repeat(mask, lengths)], lengths[mask], classes
                )
        self.grade = GRADE_LOWER_BOUNDS.searchsorted(self.p_value, "right")
        self.stratum = (2 * np.log2(lengths)).astype(np.int64) * len(
            ENCODINGS
        ) + encodings


def find_key_grade_threshold(
    counts: Mapping[int, int], false_discovery_rate: float
) -> int | None:
    """Return the minimum grade at which a stratum's candidates are classified as keys, given its counts per grade.

    Nearly all candidates with a p-value above 0.5 are keys, so twice their count estimates the stratum's key count
    (Storey, "A direct approach to false discovery rates", 2002). Candidates that pass a threshold in excess of the
    expected number of keys are treated as false positives. A margin of two standard errors is added to the count;
    otherwise sampling noise would cause many missed keys in small strata.
    """
    tail_counts = np.cumsum(
        [counts.get(grade, 0) for grade in range(len(GRADE_LOWER_BOUNDS), 0, -1)]
    )[::-1]
    n_above_half = tail_counts[GRADE_LOWER_BOUNDS.searchsorted(0.5)]
    estimated_keys = 2 * (n_above_half + 2 * math.sqrt(n_above_half) + 1)
    within_fdr = np.flatnonzero(
        estimated_keys * (1 - GRADE_LOWER_BOUNDS)
        >= (1 - false_discovery_rate) * tail_counts
    )
    return int(within_fdr[0]) + 1 if len(within_fdr) else None


def _infer_encodings(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each candidate's smallest matching encoding. Encodings below base62 require both digits and letters."""
    matches = np.logical_and.reduceat(_ALPHABETS[:, characters], offsets[:-1], axis=1)
    n_digits = np.add.reduceat(np.isin(characters, list(digits.encode())), offsets[:-1])
    matches[: list(ENCODINGS).index("base62")] &= (n_digits > 0) & (
        n_digits < np.diff(offsets)
    )
    return matches.argmax(axis=0)


def _run_randomness_tests(
    characters: np.ndarray, lengths: np.ndarray, classes: tuple[str, ...]
) -> np.ndarray:
    """Return the Sidak-corrected minimum p-value of four tests for each candidate of one encoding."""
    alphabet = list("".join(classes).encode())
    class_sizes = np.array([len(members) for members in classes])
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[alphabet] = range(len(alphabet))
    symbols = byte_to_symbol[characters]
    group_ids = offsets_to_group_ids(counts_to_offsets(lengths))
    class_ids = offsets_to_group_ids(counts_to_offsets(class_sizes))[symbols]
    class_counts = _count_by_group(group_ids, class_ids, len(classes))
    p_values = [
        _chi_squared_test(
            _count_by_group(group_ids, symbols, len(alphabet)),
            np.full(len(alphabet), 1 / len(alphabet)),
        ),
        _chi_squared_test(class_counts, class_sizes / len(alphabet)),
        _runs_test(group_ids, class_ids, class_counts),
        _serial_correlation_test(group_ids, symbols, lengths),
    ]
    return 1 - (1 - np.min(p_values, axis=0)) ** len(p_values)


def _normal_upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores.tolist()])


def _count_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_values: int
) -> np.ndarray:
    counts = np.bincount(
        group_ids * n_values + values, minlength=(group_ids[-1] + 1) * n_values
    )
    return counts.reshape(-1, n_values).astype(float)


def _sum_adjacent_pairs(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids[1:], values * (group_ids[1:] == group_ids[:-1]))


def _chi_squared_test(counts: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Return p-values for Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    expected = np.outer(counts.sum(axis=1), probabilities)
    dof = len(probabilities) - 1
    statistic = ((counts - expected) ** 2 / expected).sum(axis=1)
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def _runs_test(
    group_ids: np.ndarray, class_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return p-values for the two-sided runs test on character classes, given the character count of each class."""
    n_runs = 1 + _sum_adjacent_pairs(group_ids, class_ids[1:] != class_ids[:-1])
    n, squares, cubes = ((counts**power).sum(axis=1) for power in (1, 2, 3))
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    return 2 * _normal_upper_tail(
        np.abs(n_runs - (n + 1 - squares / n)) / np.sqrt(np.maximum(variance, 1e-9))
    )


def _serial_correlation_test(
    group_ids: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return two-sided p-values for the lag-1 autocorrelation of the symbols."""
    centred = symbols - (np.bincount(group_ids, symbols) / lengths)[group_ids]
    sum_squares = np.maximum(np.bincount(group_ids, centred**2), 1e-9)
    correlation = (
        _sum_adjacent_pairs(group_ids, centred[1:] * centred[:-1]) / sum_squares
    )
    return 2 * _normal_upper_tail(np.abs(correlation + 1 / lengths) * np.sqrt(lengths))
