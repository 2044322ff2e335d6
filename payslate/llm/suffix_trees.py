"""Finding repeated passages with suffix trees over words, built one memory-sized group of suffixes at a time.

Suffixes are split into groups by prefixes that grow until each is rare enough (Mansour et al., "ERA: Efficient
Serial and Parallel Suffix Tree Construction for Very Long Strings", 2011). Shuffling every suffix with its text
would multiply the corpus by the window, so only the suffixes that start at *anchors* are dealt out.

A window's anchor is its short phrase of the least hash, so equal windows have equal anchors, and about seven
consecutive windows share one. An anchor's suffix travels as a *fragment*, the text of just those windows. A fragment
whose anchor is unique in the corpus can repeat nothing and is pruned. Hashes only steer: trees compare the words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    Words,
    to_binary_array,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
    iter_slices,
    hash_windows,
)
from payslate.llm.frames import materialise, spread_join
from payslate.session import get_shuffle_partitions

# Composite key of two integer columns that identifies a text and defines the corpus order.
TEXT_KEY = ["rank", "tie"]
_MIN_GROUP_SUFFIXES = 10_000
# Prefix hash buckets per group: few enough for map-side aggregation, but enough to keep each bucket nearly empty.
_CELLS_PER_GROUP = 64
# Maximum number of frequent prefixes of one length to match with a literal IN list. Larger sets use a join.
_MAX_LITERAL_PREFIXES = 50_000
_FRAGMENT_SCHEMA = (
    "rank long, tie long, start long, lead long, n_windows long, words string"
)


def find_repeats(texts: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    """Return word spans (``rank, tie, start, end``) made up of windows that also occur earlier. Spans may overlap."""
    if not 0 < window < 1 << 16:
        raise ValueError("a window must have from 1 to 65,535 words")
    anchor_words = max(2 * window // 5, 1)
    fragments = materialise(
        _find_shared_fragments(texts, window, anchor_words), "fragments"
    )
    n_suffixes = fragments.agg(F.sum("n_windows")).first()[0] or 1
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    group_suffixes = min(
        group_suffixes, max(n_suffixes // n_partitions, _MIN_GROUP_SUFFIXES)
    )

    def find_group_repeats(group: pa.Table) -> pa.Table:
        return _find_repeats_in_group(group, window)

    n_groups = math.ceil(n_suffixes / group_suffixes)
    prefixed_df, oversized_df = _assign_prefixes(
        fragments, anchor_words, group_suffixes // 2, n_groups * _CELLS_PER_GROUP
    )
    grouped_df = prefixed_df.withColumn(
        "group", F.pmod("prefix", F.lit(n_groups)).cast("int")
    )
    grouped_df = grouped_df.select(
        "group", *TEXT_KEY, "start", "n_windows", "words"
    ).repartitionById(n_partitions, "group")
    repeats_df = grouped_df.groupBy("group").applyInArrow(
        find_group_repeats, "rank long, tie long, start long, end long"
    )
    return (
        repeats_df
        if oversized_df is None
        else repeats_df.unionByName(_find_repeats_by_aggregation(oversized_df, window))
    )


def _find_shared_fragments(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once. ``lead`` is the number of words before the anchor."""
    choose_anchors_fn = partial(
        _choose_anchors, window=window, anchor_words=anchor_words
    )
    shared_df = (
        texts.mapInArrow(
            choose_anchors_fn,
            "rank long, tie long, anchor long, place long, shared boolean",
        )
        .withColumn(
            "shared",
            F.col("shared") | (F.count("*").over(Window.partitionBy("anchor")) > 1),
        )
        .filter("shared")
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    with_text_df = texts.join(shared_df.hint("shuffle_hash"), TEXT_KEY)
    return with_text_df.mapInArrow(
        partial(_extract_fragments, window=window), _FRAGMENT_SCHEMA
    )


def _assign_prefixes(
    fragments: DataFrame, anchor_words: int, max_suffixes: int, n_buckets: int
) -> tuple[DataFrame, DataFrame | None]:
    """Set ``prefix`` to the bucket of each fragment's shortest prefix whose bucket has at most ``max_suffixes`` windows.

    Prefix lengths double up to the full anchor, and all lengths are counted in one pass. Fragments whose anchor is too
    frequent even at full length, if any, are returned separately.
    """
    lengths = sorted(
        {min(2**power, anchor_words) for power in range(anchor_words.bit_length() + 1)}
    )
    prefixes = [
        F.pmod(F.xxhash64(_slice_words("lead", length)), F.lit(n_buckets))
        for length in lengths
    ]
    exploded_df = fragments.select(
        "n_windows", F.posexplode(F.array(*prefixes)).alias("level", "prefix")
    )
    counts_df = exploded_df.groupBy("level", "prefix").agg(
        F.sum("n_windows").alias("held")
    )
    frequent_df = materialise(
        counts_df.filter(F.col("held") > max_suffixes).drop("held"), "frequent-prefixes"
    )

    rare_prefixes = []
    for level, prefix in enumerate(prefixes):
        prefix_col, flag_col = f"prefix_{level}", f"frequent_{level}"
        level_df = frequent_df.filter(F.col("level") == level).selectExpr(
            f"prefix AS {prefix_col}", f"true AS {flag_col}"
        )
        if not (
            literals := [
                str(row[prefix_col]) for row in level_df.take(_MAX_LITERAL_PREFIXES + 1)
            ]
        ):
            return (
                fragments.withColumn("prefix", F.coalesce(*rare_prefixes, prefix)),
                None,
            )
        fragments = fragments.withColumn(prefix_col, prefix)
        if len(literals) <= _MAX_LITERAL_PREFIXES:
            fragments = fragments.withColumn(
                flag_col, F.expr(f"{prefix_col} IN ({', '.join(literals)})")
            )
        else:
            fragments = spread_join(fragments, level_df, prefix_col, "tie", "left")
        rare_prefixes.append(F.expr(f"IF({flag_col}, NULL, {prefix_col})"))
    prefixed_df = fragments.withColumn("prefix", F.coalesce(*rare_prefixes))
    return prefixed_df.filter("prefix IS NOT NULL"), prefixed_df.filter(
        "prefix IS NULL"
    )


def _slice_words(start_col: str, length: int) -> Column:
    return F.expr(
        f"substring_index(substring_index(words, ' ', int({start_col}) + {length}), ' ', -{length})"
    )


def _find_repeats_by_aggregation(fragments: DataFrame, window: int) -> DataFrame:
    """Find repeats in subtrees too large for one task by grouping identical windows.

    Each group corresponds to a full-depth node, and every occurrence except the earliest is a repeat.
    """
    exploded_df = fragments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    position = F.struct(
        *TEXT_KEY, (F.col("start") + F.col("step")).alias("start")
    ).alias("place")
    windows_df = materialise(
        exploded_df.select(position, _slice_words("step", window).alias("words")),
        "frequent-windows",
    )
    earliest_df = windows_df.groupBy("words").agg(F.min("place").alias("earliest"))
    repeats_df = spread_join(windows_df, earliest_df, "words", "place").filter(
        "place > earliest"
    )
    return repeats_df.select("place.*").withColumn("end", F.col("start") + window)


def _choose_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchors. For duplicates within a batch, the first keeps its hash and the rest are salted."""
    for batch in batches:
        slice_results = [
            _compute_anchors(batch["text"][rows], rows.start, window, anchor_words)
            for rows in iter_slices(batch["text"])
        ]
        rows, anchors, packed_positions = map(
            np.concatenate, zip(*slice_results, strict=True)
        )
        _, first_indices, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        salted_anchors = mix64(
            anchors + packed_positions.view(np.uint64)
            ^ batch["tie"].to_numpy().view(np.uint64)[rows]
        )
        salted_anchors[first_indices] = anchors[first_indices]
        keys = {name: batch[name].take(rows) for name in TEXT_KEY}
        yield pa.record_batch(
            keys
            | {
                "anchor": salted_anchors.view(np.int64),
                "place": packed_positions,
                "shared": counts[inverse] > 1,
            }
        )


def _compute_anchors(
    texts: pa.Array, first_row: int, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, anchor hash and bit-packed position (start, lead and window count)."""
    words = Words(texts)
    ngram_hashes = hash_windows(words.hashes(), anchor_words)
    sort_keys = (ngram_hashes >> 33 << 32).view(np.int64) | np.arange(len(ngram_hashes))
    min_keys = sort_keys.copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(min_keys[:-shift], sort_keys[shift:], out=min_keys[:-shift])

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    run_offsets = find_run_offsets(min_keys[window_starts])
    starts = window_starts[run_offsets[:-1]]
    anchor_indices = min_keys[starts] & 0xFFFFFFFF
    rows = words.offsets.searchsorted(starts, "right") - 1
    packed_positions = (
        (starts - words.offsets[rows]) << 32
        | (anchor_indices - starts) << 16
        | np.diff(run_offsets)
    )
    return rows + first_row, ngram_hashes[anchor_indices], packed_positions


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words = Words(batch_slice["text"])
        packed_positions = batch_slice["places"].flatten().to_numpy()
        rows = offsets_to_group_ids(
            counts_to_offsets(batch_slice["places"].value_lengths().to_numpy())
        )
        unpacked = {
            "start": packed_positions >> 32,
            "lead": packed_positions >> 16 & 0xFFFF,
            "n_windows": packed_positions & 0xFFFF,
        }
        starts = words.offsets[rows] + unpacked["start"]
        phrases = words.phrases(starts, starts + unpacked["n_windows"] + window - 1)
        yield pa.record_batch(
            {name: batch_slice[name].take(rows) for name in TEXT_KEY}
            | unpacked
            | {"words": phrases}
        )


def _find_repeats_in_group(fragments: pa.Table, window: int) -> pa.Table:
    """Find the repeats in one group. Identical fragments share the same tree paths, so only the earliest is inserted."""
    sort_cols = [*TEXT_KEY, "start"]
    fragments = fragments.sort_by([(name, "ascending") for name in sort_cols])
    fragments = fragments.take(
        find_run_offsets(*(fragments[name].to_numpy() for name in sort_cols))[:-1]
    )
    content_ids = (
        fragments["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_earliest = np.zeros(len(content_ids), bool)
    is_earliest[np.unique(content_ids, return_index=True)[1]] = True

    duplicates = fragments.select([*sort_cols, "n_windows"]).filter(~is_earliest)
    ends = (
        duplicates["start"].to_numpy() + duplicates["n_windows"].to_numpy() + window - 1
    )
    tree_repeats = _find_repeats_in_tree(fragments.filter(is_earliest), window)
    return pa.concat_tables(
        [
            tree_repeats,
            pa.table({name: duplicates[name] for name in sort_cols} | {"end": ends}),
        ]
    )


def _find_repeats_in_tree(fragments: pa.Table, window: int) -> pa.Table:
    """Return the maximal runs of repeated windows in each fragment. ``fragments`` must be sorted in corpus order."""
    words = pc.split_pattern(fragments["words"].combine_chunks(), " ")
    offsets = words.offsets.to_numpy()
    n_windows = words.value_lengths().to_numpy() - window + 1
    suffixes = concat_ranges(offsets[:-1], n_windows)
    fragment_ids = offsets_to_group_ids(counts_to_offsets(n_windows))

    leaves, depths = build_suffix_tree(
        words.flatten().dictionary_encode().indices.to_numpy(), suffixes, window
    )
    is_repeat = np.zeros(len(suffixes), bool)
    is_repeat[leaves[1:][depths >= window]] = True

    run_offsets = find_run_offsets(is_repeat, fragment_ids)
    run_starts = run_offsets[:-1][is_repeat[run_offsets[:-1]]]
    run_lengths = np.diff(run_offsets)[is_repeat[run_offsets[:-1]]]
    starts = (
        fragments["start"].to_numpy()[fragment_ids[run_starts]]
        + suffixes[run_starts]
        - offsets[fragment_ids[run_starts]]
    )
    keys = {name: fragments[name].take(fragment_ids[run_starts]) for name in TEXT_KEY}
    return pa.table(keys | {"start": starts, "end": starts + run_lengths + window - 1})


def build_suffix_tree(
    symbols: np.ndarray, suffixes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree for the given ``suffixes`` of ``symbols`` in array form, truncated at ``max_depth``.

    Returns the suffix array (indices into ``suffixes``, in leaf order) and the LCP array (the depth of the lowest
    common ancestor of each pair of adjacent leaves). Leaves under a node at ``max_depth`` keep their input order.
    """
    paths = np.lib.stride_tricks.sliding_window_view(symbols.astype(">i4"), max_depth)[
        suffixes
    ].view(np.int32)
    leaves = pc.sort_indices(
        to_binary_array(paths.ravel(), max_depth * np.arange(len(paths) + 1))
    ).to_numpy()
    paths = paths.take(leaves.view(np.int64), axis=0)
    mismatches = paths[1:] != paths[:-1]
    return leaves, np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), max_depth
    )
