"""Substring deduplication: remove passages already seen in an earlier document or earlier in the same document."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    make_sliced_udf,
    to_struct_array,
)
from payslate.llm.frames import pack_row, unpack_row, to_valid_utf8
from payslate.llm.suffix_trees import TEXT_KEY, find_repeats

_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame,
    window: int = 20,
    group_suffixes: int = 200_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove from each ``text`` every run of ``window`` consecutive words that also starts at an earlier position.

    Documents are ordered by their integer ``doc_id``, and duplicates are detected on the original input, before any
    removal. The result has the ``keep`` columns (all by default), the remaining ``text``, the input's ``n_words``,
    ``n_removed``, and the maximal ``removed`` spans as word indices (end exclusive). Each span is removed along with
    its trailing whitespace. ``group_suffixes`` sets the number of suffixes per suffix tree, at about 400 bytes each.

    Texts shorter than a window are unchanged, and null texts become empty. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document, and each receives that
    document's result. Empty input produces empty output.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    key_cols = [
        rank.alias("rank"),
        F.xxhash64(rank, to_valid_utf8("text")).alias("tie"),
    ]
    repeats_df = find_repeats(
        documents.select(*key_cols, to_valid_utf8("text").alias("text")),
        window,
        group_suffixes,
    )
    spans_by_text_df = repeats_df.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )

    df = documents.select(
        *key_cols, pack_row(keep and list(dict.fromkeys([*keep, "text"])))
    )
    cleaned_col = make_sliced_udf(_remove_spans, _CLEANED_SCHEMA)(
        F.struct(to_valid_utf8("row.text").alias("text"), "repeats")
    )
    df = df.join(spans_by_text_df.hint("shuffle_hash"), TEXT_KEY, "left").withColumn(
        "cleaned", cleaned_col
    )
    return unpack_row(
        df, {name: df["cleaned"][name] for name in df.schema["cleaned"].dataType.names}
    )


def _remove_spans(rows: pa.Array) -> pa.Array:
    words = Words(rows.field("text"))
    repeats = rows.field("repeats")
    base_offsets = np.repeat(
        words.offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + repeats.flatten().field(bound).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for bound in ("start", "end")
    )
    is_duplicate = (start_counts - end_counts).cumsum()[:-1] > 0

    word_rows = np.repeat(np.arange(len(rows)), np.diff(words.offsets))
    run_offsets = find_run_offsets(is_duplicate, word_rows)
    starts = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
    ends = run_offsets[1:][is_duplicate[run_offsets[:-1]]]
    span_rows = word_rows[starts]
    span_offsets = starts.searchsorted(words.offsets)

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    n_bytes = (
        np.minimum(next_word_starts, words.text_offsets[span_rows + 1])
        - words.starts[starts]
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[starts], n_bytes)
    )
    return to_struct_array(
        text=to_binary_array(
            remaining_bytes,
            words.text_offsets - counts_to_offsets(n_bytes)[span_offsets],
        ).cast(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        removed=to_list_array(
            to_struct_array(
                start=starts - words.offsets[span_rows],
                end=ends - words.offsets[span_rows],
            ),
            span_offsets,
        ),
    )
