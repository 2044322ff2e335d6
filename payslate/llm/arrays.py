"""Vectorised NumPy and Arrow utilities that run inside Spark tasks.

Batches of texts are represented as *ragged* arrays: one flat array of values, plus ``offsets`` marking where each
text's values start and end.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that a slice fits in the CPU cache and its intermediate arrays stay within a few dozen megabytes.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64

# SplitMix64 increment and multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_TERM_BYTE = np.array(
    [bytes([byte]).isalnum() or byte >= 128 for byte in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def generate_random_keys(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit values from ``seed``, reproducible across NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA
        + np.uint64(seed % (1 << 64))
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one flat array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place (union-find). ``roots`` maps each item to its component's smallest item."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array with one value per group, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def iter_slices(values: pa.Array, item_bytes: int = 1) -> Iterator[slice]:
    """Yield whole-row slices of about :data:`SLICE_BYTES` over texts, lists, or structs with either as first field."""
    values = values.field(0) if pa.types.is_struct(values.type) else values
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(
            sizes.fill_null(0).to_numpy().astype(np.int64) * item_bytes + _ROW_BYTES
        )
        // SLICE_BYTES
    )
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(slice_ids).tolist())
    )


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` per slice, keeping working memory independent of Spark's batch size."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch)
        )

    return F.arrow_udf(apply_in_slices, return_type)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
    extra_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(extra_chunks) + offsets.view(np.uint64)))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += padded[step : step + len(hashes)]
    return mix64(combined)


class Words:
    """Word spans in a batch of texts: maximal runs of the bytes flagged in ``alphabet``, non-whitespace by default.

    ``starts`` and ``ends`` index into ``data``. ``offsets`` groups words by text, and ``text_offsets`` groups bytes.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = _IS_WORD_BYTE):
        self.data, self.text_offsets = to_byte_buffers(texts)
        in_word = alphabet.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase *terms* on ASCII punctuation and whitespace."""
        return cls(pc.utf8_lower(texts), _IS_TERM_BYTE)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        return hash_spans(self.data, self.starts, lengths)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, bounds).take(2 * indices)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each index range ``[start, end)`` with single spaces."""
        words = self.take(concat_ranges(starts, ends - starts)).view(pa.large_string())
        return pc.binary_join(
            to_list_array(words, counts_to_offsets(ends - starts)),
            pa.scalar(" ", words.type),
        ).cast(pa.string())
