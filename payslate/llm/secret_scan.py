"""Secret detection and masking, using three regexes for known formats and randomness tests for other keys.

The corpus is read twice and never shuffled. The first pass counts candidates by encoding, length and p-value to set a
threshold for each stratum; the second applies the thresholds. Null or empty texts have no secrets, texts of any length
are scanned in full, duplicate rows are counted separately, and empty input produces empty output.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import make_sliced_udf, iter_slices
from payslate.llm.frames import to_valid_utf8
from payslate.llm.randomness import Candidates, find_key_grade_threshold


class _SecretPattern(NamedTuple):
    pattern: str
    secret_group: int
    min_length: int
    # Prefilter regex that every matching text must satisfy. Arrow runs it much faster than Python runs the pattern.
    clue: str


SECRET_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
        clue="(?i)passw|secret|token|api_?key",
    ),
    "access": _SecretPattern(
        "AKIA[A-Z0-9]+", secret_group=0, min_length=20, clue="AKIA"
    ),
    "hex": _SecretPattern(
        "[0-9a-f]+", secret_group=0, min_length=24, clue="[0-9a-f]{24}"
    ),
}
RANDOM_KIND = "random"


class _Span(NamedTuple):
    kind: str
    start: int
    secret_start: int
    end: int


_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "secret_start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that detect secrets, using per-stratum grade thresholds to classify candidates as keys."""

    lowest_grades: Mapping[int, int]
    min_length: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        false_discovery_rate: float = 0.05,
        min_length: int = 20,
    ) -> "SecretScanner":
        """Fit thresholds on all candidates in ``documents`` to control the false discovery rate in each stratum.

        Short strings are more likely to appear random, so their strata get stricter thresholds. Only a histogram by
        stratum and grade is collected to the driver, with at most about 40,000 cells.
        """

        def grade_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in (
                batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
            ):
                candidates = Candidates(texts, min_length)
                yield pa.record_batch(
                    {"stratum": candidates.stratum, "grade": candidates.grade}
                )

        graded = documents.select(to_valid_utf8(text).alias("text")).mapInArrow(
            grade_candidates, "stratum long, grade long"
        )
        counts = defaultdict(dict)
        for stratum, grade, count in (
            graded.groupBy("stratum", "grade").count().collect()
        ):
            counts[stratum][grade] = count
        thresholds = {
            stratum: find_key_grade_threshold(by_grade, false_discovery_rate)
            for stratum, by_grade in counts.items()
        }
        return cls(
            {stratum: grade for stratum, grade in thresholds.items() if grade},
            min_length,
        )

    def find(self, text: Column | str) -> Column:
        """Return secret spans as an array of ``kind, start, secret_start, end``, ordered by start and then kind.

        Offsets are in code points and ``end`` is exclusive. For assignments, ``start`` points to the keyword and
        ``secret_start`` to the value. Spans of different kinds may overlap, but ``random`` spans contained in a
        pattern match are dropped.
        """
        return_type = (
            "array<struct<kind: string, start: int, secret_start: int, end: int>>"
        )
        return make_sliced_udf(
            lambda texts: pa.array(self._spans(texts), _SPANS_TYPE), return_type
        )(to_valid_utf8(text))

    def mask(self, text: Column | str, replacement: str = "[SECRET]") -> Column:
        """Replace each secret, or group of overlapping secrets, with ``replacement``. Nulls are preserved."""

        def mask_batch(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._spans(texts), strict=True)
            return pa.array(
                [
                    _replace_spans(raw_text, spans, replacement)
                    for raw_text, spans in pairs
                ],
                pa.string(),
            )

        return F.when(
            F.isnotnull(text),
            make_sliced_udf(mask_batch, "string")(to_valid_utf8(text)),
        )

    def _spans(self, texts: pa.Array) -> list[list[_Span]]:
        spans = [[] for _ in range(len(texts))]
        for kind, rule in SECRET_PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.clue)
            ).to_pylist():
                spans[row] += (
                    _Span(kind, match.start(), *match.span(rule.secret_group))
                    for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII)
                    if len(match[rule.secret_group]) >= rule.min_length
                )
        candidates = Candidates(texts, self.min_length)
        is_key = candidates.grade >= [
            self.lowest_grades.get(stratum, np.inf)
            for stratum in candidates.stratum.tolist()
        ]
        for row, start, end in np.column_stack(
            [candidates.text, candidates.start, candidates.end]
        )[is_key].tolist():
            spans[row].append(_Span(RANDOM_KIND, start, start, end))
        return [_sort_and_filter_spans(text_spans) for text_spans in spans]


def _sort_and_filter_spans(spans: list[_Span]) -> list[_Span]:
    """Sort spans by start and drop ``random`` spans contained in another span. Expects input grouped by kind."""
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != RANDOM_KIND or span.end > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return filtered_spans


def _replace_spans(text: str, spans: list[_Span], replacement: str) -> str:
    unmasked_parts, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start >= max_end:
            unmasked_parts.append(text[max_end : span.secret_start])
        max_end = max(max_end, span.end)
    return replacement.join([*unmasked_parts, text[max_end:]])
