"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy from the
agreement between rules, without ground-truth labels (Dawid and Skene, 1979). Documents are then classified by their
posterior probability of being good, so a single unreliable negative vote does not reject a document.

Null or empty texts have no words and fail the base check. Texts of any length are measured in full, within their row.
Duplicate rows are counted and scored separately, other columns may be null, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.frames import (
    WORD_PATTERN,
    materialise,
    pack_row,
    unpack_row,
    to_valid_utf8,
    split_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Vote patterns and their counts are collected to the driver, which takes up to 3 ** MAX_RULES rows.
MAX_RULES = 12

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_WORD_PATTERN = (
    r"""\A[("'\[«„“¿¡]{0,2}\p{L}[\p{L}\p{M}'’-]*+[)"\]»“”]?[.,;:!?]?[)"»“”]?\z"""
)
_SENTENCE_END_PATTERN = r"[.!?。！？]"
_TERMINATED_LINE_PATTERN = _SENTENCE_END_PATTERN + r"""[)"'»“”]?\s*+\z"""

# Priors: most documents are good, and a rule rarely rejects a good document and detects about half of the bad ones.
# The prior strength is a pseudo-count of two documents plus 0.1% of the corpus.
_BELIEVED_GOOD_SHARE = 0.7
_BELIEVED_ON_GOOD = 0.99
_BELIEVED_ON_BAD = 0.5
_BELIEF_DOCUMENTS, _BELIEF_SHARE = 2, 0.001
_MAX_STEPS = 500


@dataclass(frozen=True)
class Rule:
    """Labelling function on a ratio of two metrics: good within ``usual``, bad outside ``tolerable``, else abstain."""

    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote for a row of metrics, abstaining when the denominator is zero."""
        ratio = F.try_divide(self.numerator, self.denominator)
        return (
            F.when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = {
    "word_length": Rule("word_chars", "n_words", usual=(4, 7), tolerable=(3, 10)),
    "symbols": Rule("n_symbols", "n_words", usual=(0, 0.02), tolerable=(0, 0.1)),
    "capitals": Rule("n_capitals", "word_chars", usual=(0, 0.15), tolerable=(0, 0.4)),
    "odd_words": Rule("n_odd_words", "n_words", usual=(0, 0.1), tolerable=(0, 0.3)),
    "letterless_words": Rule(
        "n_letterless_words", "n_words", usual=(0, 0.05), tolerable=(0, 0.2)
    ),
    "sentence_length": Rule(
        "n_sentence_ends", "n_words", usual=(0.02, 0.25), tolerable=(0.005, 0.5)
    ),
    "closed_lines": Rule(
        "n_closed_lines", "n_lines", usual=(0.8, 1), tolerable=(0.2, 1)
    ),
    "repeated_lines": Rule(
        "n_dup_lines", "n_lines", usual=(0, 0.1), tolerable=(0, 0.4)
    ),
    "repeated_phrases": Rule(
        "n_repeat_words", "n_words", usual=(0, 0.15), tolerable=(0, 0.4)
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: DataFrame) -> "LabelModel":
        """Fit the model on all rows of ``votes``, which has one column per rule."""
        n_rules = len(votes.columns)
        if n_rules > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can vote")
        histogram = np.array(
            votes.groupBy(*votes.columns).count().collect(), float
        ).reshape(-1, n_rules + 1)
        good_votes = histogram[:, :-1] == GOOD
        bad_votes = histogram[:, :-1] == BAD
        counts = histogram[:, -1]
        n_prior = _BELIEF_DOCUMENTS + _BELIEF_SHARE * counts.sum()

        # Initialise close to an all-rules-must-pass filter: each negative vote halves the probability of being good.
        posterior = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(_MAX_STEPS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            acc_good = (n_good @ good_votes + n_prior * _BELIEVED_ON_GOOD) / (
                n_good @ (good_votes | bad_votes) + n_prior
            )
            acc_bad = (n_bad @ bad_votes + n_prior * _BELIEVED_ON_BAD) / (
                n_bad @ (good_votes | bad_votes) + n_prior
            )
            good_share = (n_good.sum() + n_prior * _BELIEVED_GOOD_SHARE) / (
                counts.sum() + n_prior
            )
            # Ignore rules that perform worse than chance instead of inverting their votes.
            model = cls(good_share, acc_good, np.maximum(acc_bad, 1 - acc_good))
            prior, llr_good, llr_bad = model.evidence()
            previous = posterior
            posterior = 1 / (
                1 + np.exp(-(prior + good_votes @ llr_good + bad_votes @ llr_bad))
            )
            if np.allclose(previous, posterior, rtol=0, atol=1e-9):
                break
        return model

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-likelihood ratios for good and bad votes."""
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, llr_good, llr_bad = self.evidence()
        weighted_votes = (
            F.when(vote == GOOD, good_weight)
            .when(vote == BAD, bad_weight)
            .otherwise(0.0)
            for vote, good_weight, bad_weight in zip(
                votes, llr_good.tolist(), llr_bad.tolist(), strict=True
            )
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(prior))))


def assess_quality(
    documents: DataFrame,
    text: str = "text",
    rules: Mapping[str, Rule] = PROSE_RULES,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with text metrics, ``base_failed``, ``kept`` and ``p_good``.

    Texts that are too short to assess or mostly repetitive fail the base check. The rest are marked ``kept`` if
    ``p_good`` is at least ``min_probability``. Metrics are computed once, and texts are never shuffled.
    """
    metrics = materialise(
        documents.select(pack_row(keep), F.inline(F.array(measure_text(text)))),
        "text-measures",
    )
    votes = [rule.vote().alias(name) for name, rule in rules.items()]
    p_good = LabelModel.fit(metrics.select(*votes)).probability(votes)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (p_good >= min_probability),
        "p_good": p_good,
    }
    return unpack_row(
        metrics, {name: F.col(name) for name in metrics.columns[1:]} | result_columns
    )


def measure_text(text: Column | str) -> Column:
    """Return a struct of the metrics used by the rules. Characters are code points; lines without words are ignored.

    ``n_dup_lines`` counts duplicates of earlier lines, ``n_repeat_words`` counts words covered by repeated word
    trigrams, and ``n_odd_words`` counts words that are not just letters with ordinary punctuation.
    """

    def build_metrics(
        valid_text: Column, words: Column, irregular_words: Column, lines: Column
    ) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(valid_text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeat_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_TERMINATED_LINE_PATTERN))
            ),
            "n_sentence_ends": F.regexp_count(valid_text, F.lit(_SENTENCE_END_PATTERN)),
            "n_capitals": F.regexp_count(valid_text, F.lit(r"\p{Lu}")),
            "n_odd_words": F.size(irregular_words),
            "n_letterless_words": F.size(
                F.filter(irregular_words, lambda word: ~word.rlike(r"\p{L}"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    def measure(valid_text: Column, words: Column) -> Column:
        irregular_words = F.filter(words, lambda word: ~word.rlike(_PLAIN_WORD_PATTERN))
        lines = F.filter(
            F.split(valid_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return _let(
            F.array(irregular_words, lines),
            lambda pair: build_metrics(valid_text, words, pair[0], pair[1]),
        )

    return _let(
        to_valid_utf8(text),
        lambda value: _let(split_words(value), lambda words: measure(value, words)),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words covered by repeated trigrams, counting overlaps once. Sorting makes duplicate trigrams adjacent."""
    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("phrase"),
            i.alias("at"),
        ),
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["phrase"].isin(
                F.get(ordered, index - 1)["phrase"], F.get(ordered, index + 1)["phrase"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return _let(
        _let(F.sort_array(trigrams), find_duplicate_starts), count_covered_words
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is evaluated per element."""
    return F.transform(F.array(value), func)[0]
