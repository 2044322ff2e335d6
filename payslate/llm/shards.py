"""Write a corpus as binary token shards in training order.

Documents are tokenised, terminated with an end token and concatenated into one stream, which is split into
fixed-length sequences. A keyed permutation assigns each sequence a *slot* (its position in training order), and each
shard file stores a range of slots at a fixed stride. A trainer can therefore read the files sequentially and resume
from any slot with a single seek.

A null or empty text contributes only its end token, and a long text spans as many sequences as needed. Duplicate rows
are all written, ids may be null, and the last sequence in the stream is padded with end tokens. Empty input produces
no shards. The output bytes depend only on the rows and parameters, not on Spark's partitioning.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    mix64,
    counts_to_offsets,
    generate_random_keys,
    concat_ranges,
    make_sliced_udf,
    iter_slices,
)
from payslate.llm.bpe import Tokeniser
from payslate.llm.frames import materialise, releasing_shuffles, to_valid_utf8
from payslate.operators.lookups import broadcast_if_small, create_small_dataframe
from payslate.session import get_shuffle_partitions
from payslate.sources.files import glob_paths

_FEISTEL_KEYS = 6
_SEQUENCES_PER_READ = 1_024
_MANIFEST_SCHEMA = "shard long, file string, n_sequences long, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Tokens are unsigned little-endian integers of ``token_bytes`` bytes."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    token_bytes: int
    end_token: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_tokens * self.token_bytes


def write_shards(
    documents: DataFrame,
    output_dir: str,
    tokeniser: Tokeniser,
    sequence_tokens: int = 2_048,
    shard_sequences: int = 8_192,
    key: int = 0,
    passes: int = 2,
) -> ShardLayout:
    """Write ``documents`` (``doc_id, text``) to ``output_dir`` as token shards.

    The directory must be empty and accessible to executors through PyArrow. Two tables are written alongside the
    shards: ``manifest``, with each file's checksum, and finally ``layout``, which marks the output as complete. Slots
    are shuffled in ``passes`` sequential ranges to limit shuffle disk usage.
    """
    spark = documents.sparkSession
    if glob_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    token_bytes = 2 if tokeniser.size < 1 << 16 else 4
    tokens_df, n_tokens = _build_token_stream(documents, tokeniser, token_bytes, key)
    layout = ShardLayout(
        n_tokens, sequence_tokens, shard_sequences, token_bytes, tokeniser.size, key
    )

    write_fn = partial(
        _write_files, folder=_resolve_uri(spark, output_dir), layout=layout
    )
    shards_per_pass = math.ceil(layout.n_shards / passes) or 1
    for first_shard in range(0, layout.n_shards or 1, shards_per_pass):
        split_fn = partial(
            _split_at_sequence_boundaries,
            layout=layout,
            shards=range(first_shard, first_shard + shards_per_pass),
        )
        chunks_df = tokens_df.mapInArrow(
            split_fn, "shard long, slot long, start long, tokens binary"
        )
        sorted_df = chunks_df.repartitionById(
            shards_per_pass, F.col("shard").cast("int")
        ).sortWithinPartitions("slot", "start")
        with releasing_shuffles(spark):
            sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
                f"{output_dir}/manifest", mode="append"
            )
    schema = ", ".join(f"{field.name} long" for field in fields(layout))
    create_small_dataframe(spark, [astuple(layout)], schema).write.parquet(
        f"{output_dir}/layout"
    )
    return layout


def read_shards(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read sequences starting at ``from_slot``, returning ``slot, shard, byte_offset`` and the packed ``tokens``."""
    layout = ShardLayout(*spark.read.parquet(f"{folder}/layout").first())
    uri = _resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            first_slot = shard * layout.shard_sequences
            with fs.open_input_file(f"{path}/{_shard_file_name(shard)}") as file:
                file.seek(
                    min(max(from_slot - first_slot, 0) * layout.stride, file.size())
                )
                while data := file.read(_SEQUENCES_PER_READ * layout.stride):
                    offsets = np.arange(0, len(data) + 1, layout.stride)
                    file_offsets = offsets[:-1] + file.tell() - len(data)
                    tokens = to_binary_array(
                        np.frombuffer(data, np.uint8), offsets
                    ).cast(pa.binary())
                    columns = [
                        first_slot + file_offsets // layout.stride,
                        np.full(len(file_offsets), shard),
                        file_offsets,
                        tokens,
                    ]
                    yield pa.record_batch(
                        columns, names=["slot", "shard", "byte_offset", "tokens"]
                    )

    n_partitions = min(layout.n_shards, get_shuffle_partitions(spark)) or 1
    shards = spark.range(
        from_slot // layout.shard_sequences, layout.n_shards, numPartitions=n_partitions
    )
    return shards.mapInArrow(
        read_partition, "slot long, shard long, byte_offset long, tokens binary"
    )


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``.

    Uses a Feistel network with the bit length rounded up to an even number, and cycle walking for results that fall
    out of range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for subkey in generate_random_keys(_FEISTEL_KEYS, key):
            left, right = right, left ^ (mix64(right ^ subkey) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.view(np.int64)


def _build_token_stream(
    documents: DataFrame, tokeniser: Tokeniser, token_bytes: int, key: int
) -> tuple[DataFrame, int]:
    """Return each document's packed ``tokens`` and ``start`` offset in the stream, plus the total token count.

    Documents are ordered by a keyed hash, whose top bits split them into evenly sized buckets, one or two per task.
    """

    def tokenise_and_pack(texts: pa.Array) -> pa.Array:
        ids, offsets = tokeniser.token_ids(texts)
        terminated_ids = np.insert(ids, offsets[1:], tokeniser.size).astype(
            f"<u{token_bytes}"
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets))).cast(
            pa.binary()
        )

    spark = documents.sparkSession
    token_count = (F.octet_length("tokens") / token_bytes).cast("long")
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy("lot", "tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sort_hash = F.xxhash64(F.lit(key), "doc_id", "text")
    packed_df = (
        documents.select(
            sort_hash.alias("lot"),
            make_sliced_udf(tokenise_and_pack, "binary")(to_valid_utf8("text")).alias(
                "tokens"
            ),
        )
        .withColumns(
            {
                "bucket": F.shiftrightunsigned(
                    "lot", 64 - get_shuffle_partitions(spark).bit_length()
                ),
                "size": token_count,
            }
        )
        .select(
            "bucket",
            "size",
            "tokens",
            F.sum("size").over(cumulative_window).alias("end"),
        )
    )
    packed_df = materialise(packed_df, "token-stream")

    bucket_totals = dict(
        sorted(packed_df.groupBy("bucket").agg(F.sum("size")).collect())
    )
    bucket_offsets = zip(
        bucket_totals, accumulate(bucket_totals.values(), initial=0), strict=False
    )
    with_offsets_df = packed_df.join(
        broadcast_if_small(
            create_small_dataframe(spark, bucket_offsets, "bucket long, before long")
        ),
        "bucket",
    )
    return with_offsets_df.selectExpr("tokens", "before + `end` - size AS start"), sum(
        bucket_totals.values()
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the chunks whose slot falls in ``shards``."""
    seq_len = layout.sequence_tokens
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["tokens"])
    ):
        data, offsets = to_byte_buffers(batch_slice["tokens"])
        tokens = data.view(f"<u{layout.token_bytes}")
        offsets = offsets // layout.token_bytes
        starts = batch_slice["start"].to_numpy()
        padding = np.where(
            starts + np.diff(offsets) == layout.n_tokens, -layout.n_tokens % seq_len, 0
        )
        tokens = np.insert(tokens, np.repeat(offsets[1:], padding), layout.end_token)
        ends = starts + np.diff(offsets) + padding

        n_chunks = (ends - 1) // seq_len - starts // seq_len + 1
        sequence_ids = concat_ranges(starts // seq_len, n_chunks)
        starts = np.maximum(sequence_ids * seq_len, np.repeat(starts, n_chunks))
        ends = np.minimum((sequence_ids + 1) * seq_len, np.repeat(ends, n_chunks))
        slots = permute(sequence_ids, layout.n_sequences, layout.key)
        shard_ids = slots // layout.shard_sequences
        chunks = to_binary_array(tokens, counts_to_offsets(ends - starts)).cast(
            pa.binary()
        )
        chunk_batch = pa.record_batch(
            {"shard": shard_ids, "slot": slots, "start": starts, "tokens": chunks}
        )
        yield chunk_batch.filter(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks into their shard files.

    Each file is written to a temporary path and renamed once complete. Retries write identical bytes.
    """
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["shard"].to_pylist(), batch["tokens"], strict=True)
    )
    for shard, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for _, tokens in shard_chunks:
                file.write(tokens.as_buffer())
                digest.update(tokens.as_buffer())
            n_sequences = file.tell() // layout.stride
        fs.move(temp_path, f"{path}/{_shard_file_name(shard)}")
        manifest_entry = {
            "shard": shard,
            "file": _shard_file_name(shard),
            "n_sequences": n_sequences,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, so a bare path resolves to Spark's default file system, not an executor's disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
