"""Byte-level BPE encoding and decoding using a token rank file, without special tokens.

Both are column functions and need no shuffle. Null or empty text encodes to no tokens, and a null or empty token list
decodes to empty bytes. Texts are never truncated, and duplicate rows are each encoded.
"""

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    hash_spans,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    make_sliced_udf,
    to_struct_array,
)
from payslate.llm.frames import to_valid_utf8
from payslate.llm.pretokeniser import Pretokeniser

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
_CACHE_SLOTS = 1 << 21
_MAX_CACHED_BYTES = 24 << 20
# Short pieces are merged as a batch, one pair each per pass. Longer ones would stall the batch, so they use a heap.
_MAX_SHORT_PIECE = 64
_ENCODED_SCHEMA = "ids array<int>, ends array<int>"
_NO_RANK = np.iinfo(np.int32).max


class _PieceCache:
    """Cache of token ids by piece. Entries are looked up by hash, then compared byte for byte to detect collisions."""

    def __init__(self):
        self._entry_in_slot = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces = self._ids = pa.array([b""], pa.large_binary())

    def is_full(self) -> bool:
        return self._pieces.nbytes + self._ids.nbytes > _MAX_CACHED_BYTES

    def get(
        self, distinct_pieces: pa.Array, merge_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each piece, computing and caching any misses with ``merge_fn``."""
        data, offsets = to_byte_buffers(distinct_pieces)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(
            np.asarray(pc.not_equal(self._pieces.take(entries), distinct_pieces))
        )
        self._entry_in_slot[slots[misses]] = entries[misses] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, distinct_pieces.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, merge_fn(distinct_pieces.take(misses))]
        )
        return self._ids.take(entries)


class Tokeniser:
    """Byte-level BPE tokeniser that uses ranks as token ids. Each task fills its own cache of merged pieces."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pair_ranks = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.size = len(tokens)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_lengths = np.array([len(token) for token in tokens], np.int32)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])
        self._pretokeniser = Pretokeniser()
        self._cache: _PieceCache | None = None

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Tokeniser":
        """Load a file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token ``ids`` and ``ends``, the UTF-8 byte offset at which each token ends."""
        return make_sliced_udf(self._encode_with_ends, _ENCODED_SCHEMA)(
            to_valid_utf8(text)
        )

    def encode_and_decode(self, text: Column | str) -> Column:
        """Like :meth:`encode`, but add the round-tripped bytes as ``decoded``. Uses one Python worker, not two."""

        def round_trip(texts: pa.Array) -> pa.Array:
            ids, ends = self._encode_with_ends(texts).flatten()
            return to_struct_array(ids=ids, ends=ends, decoded=self._decode(ids))

        return make_sliced_udf(round_trip, f"{_ENCODED_SCHEMA}, decoded binary")(
            to_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        return make_sliced_udf(self._decode, "binary")(ids)

    def decode_range(self, encoded: Column, start: Column, end: Column) -> Column:
        """Return the byte range ``[start, end)`` of an encoded text, decoding only the tokens that overlap it."""
        n_skipped = F.size(
            F.filter(encoded["ends"], lambda token_end: token_end <= start)
        )
        n_tokens = (
            F.size(
                F.filter(
                    encoded["ends"],
                    lambda token_end: (token_end > start) & (token_end < end),
                )
            )
            + 1
        )
        offset = F.coalesce(F.get(encoded["ends"], n_skipped - 1), F.lit(0))
        return F.substring(
            self.decode(F.slice(encoded["ids"], n_skipped + 1, n_tokens)),
            start - offset + 1,
            end - start,
        )

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array. Each distinct piece is looked up or merged once."""
        data, text_offsets = to_byte_buffers(texts)
        piece_offsets = self._pretokeniser.piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        if self._cache is None or self._cache.is_full():
            self._cache = _PieceCache()
        packed, packed_offsets = to_byte_buffers(
            self._cache.get(pieces.dictionary, self._merge)
        )
        cached_ids = packed.view("<i4")
        cached_offsets = packed_offsets // 4
        piece_indices = pieces.indices.to_numpy()

        counts = np.diff(cached_offsets).take(piece_indices)
        ids = cached_ids.take(concat_ranges(cached_offsets.take(piece_indices), counts))
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _encode_with_ends(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.token_ids(texts)
        byte_offsets = counts_to_offsets(self._token_lengths.take(ids))
        ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        return to_struct_array(
            ids=to_list_array(ids, offsets),
            ends=to_list_array(ends.astype(np.int32), offsets),
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        data, token_offsets = to_byte_buffers(self._tokens.take(ids.flatten()))
        return to_binary_array(
            data,
            token_offsets[
                counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        ).cast(pa.binary())

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, packed as 32-bit integers. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_short = np.asarray(pc.binary_length(pieces)) <= _MAX_SHORT_PIECE
        vocab_hits = np.flatnonzero(vocab_ids >= 0)
        short_misses = np.flatnonzero((vocab_ids < 0) & is_short)
        results = [
            (vocab_hits, vocab_ids[vocab_hits]),
            *self._merge_short(pieces.take(short_misses), short_misses),
        ]
        for piece_index in np.flatnonzero((vocab_ids < 0) & ~is_short):
            ids = self._merge_long(pieces[piece_index].as_py())
            results.append(([piece_index] * len(ids), ids))
        piece_indices, ids = np.concatenate(results, axis=1)
        return to_binary_array(
            ids[np.argsort(piece_indices, kind="stable")].astype("<i4"),
            counts_to_offsets(np.bincount(piece_indices)),
        )

    def _merge_short(
        self, pieces: pa.Array, piece_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each piece's leftmost lowest-rank pair per pass, yielding indices and token ids as pieces finish."""
        data, offsets = to_byte_buffers(pieces)
        ids = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        ranks = np.empty_like(ids)
        changed = np.arange(len(ids))
        while len(ids):
            offsets = counts_to_offsets(lengths)
            pairs = ids[changed] << 32 | ids.take(changed + 1, mode="clip")
            ranks[changed] = self._pair_ranks[self._pairs.get_indexer(pairs)]
            ranks[offsets[1:] - 1] = _NO_RANK
            best_pos = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pos] != _NO_RANK
            active = np.repeat(can_merge, lengths)
            yield np.repeat(piece_indices[~can_merge], lengths[~can_merge]), ids[
                ~active
            ]

            relative_pos = (best_pos - offsets[:-1])[can_merge]
            best_pos = best_pos[can_merge]
            ids[best_pos], active[best_pos + 1] = ranks[best_pos], False
            ids = ids[active]
            ranks = ranks[active]
            piece_indices = piece_indices[can_merge]
            lengths = lengths[can_merge] - 1
            changed = concat_ranges(
                counts_to_offsets(lengths)[:-1] + relative_pos - 1,
                np.full_like(relative_pos, 2),
            )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._tokens.to_pylist())}

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same BPE merges to a single piece of any length, using a min-heap of ``(rank, start, end)``."""
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                0 < pos < len(piece)
                and (rank := self._ranks.get(piece[starts[pos] : ends[pos]]))
                is not None
            ):
                heapq.heappush(heap, (rank, starts[pos], ends[pos]))

        for pos in range(len(piece)):
            push_candidate(pos)
        while heap:
            _, start, end = heapq.heappop(heap)
            if ends.get(ends.get(start)) == end:
                del ends[ends[start]]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]
