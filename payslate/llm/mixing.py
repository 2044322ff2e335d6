"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its token share raised to an exponent and normalised: 1 preserves the original proportions, and 0
weights all sources equally. Each source then fills its share of the token budget by iterating over its blocks of
documents in a new random order for every epoch.

A null source is treated as a separate source. Documents with no tokens, such as null or empty texts, are never sampled.
Documents are never truncated. Duplicate rows and rows with a null id are treated as separate documents. Empty input
produces empty output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payslate.llm.frames import materialise, pack_row, unpack_row, split_words

# Each aggregation evaluates every possible midpoint of the next four bisection steps.
_INTERVALS = 16
_PASSES = 5


def mix_sources(
    documents: DataFrame,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample documents and return one row per sample, with the ``keep`` columns (default: all) and the four below.

    - ``n_tokens``: the value of ``tokens``, which defaults to the word count of ``text``.
    - ``source_weight``: the source's share of the mix, computed by :func:`add_temperature_weights`.
    - ``epoch``: the zero-based index of the pass over the source's documents.
    - ``mix_position``: the sample's relative position in its source's budget, from 0 to 1. Sorting by it interleaves
      the sources in proportion to their weights.

    A document is sampled if its midpoint falls within the budget, so a source deviates from its budget by at most half
    a document. The number of blocks is the square root of the document count, which limits each window partition to
    roughly that many rows regardless of source size.
    """
    n_tokens = (F.size(split_words("text")) if tokens is None else tokens).cast("long")
    token_counts = documents.select(
        pack_row(keep),
        F.struct(F.col(source).alias("name")).alias("source"),
        n_tokens.alias("n_tokens"),
        F.xxhash64(
            F.lit(seed),
            F.coalesce(F.col(doc_id).cast("string"), F.to_json(F.struct("*"))),
        ).alias("lot"),
    )
    token_counts = materialise(token_counts, "token-counts").filter("n_tokens > 0")
    token_counts = token_counts.withColumn(
        "block", F.pmod("lot", F.lit(math.isqrt(token_counts.count()) + 1))
    )
    blocks = materialise(
        token_counts.groupBy("source", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        ),
        "blocks",
    )
    sources = materialise(
        blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens")),
        "sources",
    )
    schedule = _schedule_block_epochs(
        blocks, add_temperature_weights(sources, entropy, max_epochs, budget), seed
    )

    window = (
        Window.partitionBy("source", "block")
        .orderBy("lot", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    samples = (
        token_counts.withColumn(
            "middle", F.sum("n_tokens").over(window) - F.col("n_tokens") / 2
        )
        .join(schedule, ["source", "block"])
        .withColumn(
            "mix_position",
            F.try_divide(F.col("block_start") + F.col("middle"), "source_budget"),
        )
        .filter("mix_position < 1")
    )
    return unpack_row(
        samples,
        {
            name: F.col(name)
            for name in ("n_tokens", "source_weight", "epoch", "mix_position")
        },
    )


def add_temperature_weights(
    sources: DataFrame, entropy: float, max_epochs: float, budget: int | None = None
) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and ``source_budget`` columns. ``source_tokens`` must be positive.

    The exponent is lowered from 1 until the normalised entropy of the weights (relative to uniform weights) reaches
    ``entropy``, or the smallest source would exceed ``max_epochs``. ``budget`` defaults to the total token count.
    """
    tokens = F.col("source_tokens")
    n_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    if not n_sources:
        return sources.withColumns(
            {
                "exponent": F.lit(1.0),
                "source_weight": F.lit(0.0),
                "source_budget": tokens,
            }
        )
    budget = total_tokens if budget is None else budget
    if budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} in {max_epochs} epochs"
        )

    def exceeds_limits(exponent: float) -> Column:
        norm = F.sum(tokens**exponent)
        mix_entropy = (
            F.log(norm) - exponent * F.sum(tokens**exponent * F.log(tokens)) / norm
        )
        return (mix_entropy > entropy * math.log(n_sources)) | (
            budget * min_tokens ** (exponent - 1) / norm > max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / _INTERVALS
        low += step * sum(
            sources.agg(
                F.array(*(exceeds_limits(low + k * step) for k in range(1, _INTERVALS)))
            ).first()[0]
        )
        high = low + step

    weight = tokens**high / sources.agg(F.sum(tokens**high)).first()[0]
    source_budget = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {
            "exponent": F.lit(high),
            "source_weight": weight,
            "source_budget": source_budget,
        }
    )


def _schedule_block_epochs(
    blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return one row per block and epoch that starts within the source's budget, with its starting token offset."""
    last_epoch = F.floor(F.col("source_budget") / F.col("source_tokens")).cast("int")
    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    offset_in_epoch = F.sum("block_tokens").over(window) - F.col("block_tokens")
    return (
        blocks.join(weights, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block_start", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .filter("block_start < source_budget")
    )
