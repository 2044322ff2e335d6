"""Repartition large DataFrames with reduced shuffle size.

A shuffled row takes at least eight bytes per field and is only lightly compressed, so facts are several times larger
in a shuffle than in their files. This module batches rows with the same target partition into compressed Parquet *packs*.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

# Below this many payslips or lines, packing is not worth the Python worker overhead.
MIN_PACKED_ROWS = 200_000

_ROWS_PER_PACK = 4_096
# A task flushes its buffered batches into packs once they reach this size.
_BYTES_HELD = 48 << 20
_ZSTD_LEVEL = 7
# Each pack is compressed as a whole, since the Parquet footer makes up much of a small one.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def repartition_packed(
    df: DataFrame, n_partitions: int, partition_col: str, n_rows: int
) -> DataFrame:
    """Apply ``repartitionById`` on the non-null ``partition_col``, packing the rows if ``n_rows`` is large enough."""
    if n_rows < MIN_PACKED_ROWS:
        return df.repartitionById(n_partitions, partition_col)
    payload_schema = df.drop(partition_col).schema.toNullable()
    arrow_schema = to_arrow_schema(payload_schema)
    # Ids get longer as a payroll grows. Byte stream split encoding lets their shared leading bytes compress away.
    write_options = {
        **_PLAIN_PARQUET_OPTIONS,
        "use_byte_stream_split": [
            field.name for field in arrow_schema if field.type == pa.int64()
        ],
    }

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        partition_ids = batch[partition_col].to_numpy()
        payload = pa.table(batch.drop_columns(partition_col))
        order = np.argsort(partition_ids, kind="stable")
        codec = pa.Codec("zstd", _ZSTD_LEVEL)
        packs = []
        for row_indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            for chunk in np.array_split(
                row_indices, math.ceil(len(row_indices) / _ROWS_PER_PACK)
            ):
                pq.write_table(
                    payload.take(chunk),
                    sink := pa.BufferOutputStream(),
                    **write_options,
                )
                packs.append(
                    (
                        partition_ids[chunk[0]],
                        sink.tell(),
                        codec.compress(sink.getvalue(), asbytes=True),
                    )
                )
        return pa.record_batch(
            list(zip(*packs)),
            pa.schema({partition_col: "int32", "_size": "int64", "_pack": "binary"}),
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            if (n_bytes := n_bytes + batch.nbytes) >= _BYTES_HELD:
                yield pack_batch(pa.concat_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            yield pack_batch(pa.concat_batches(buffer))

    @F.arrow_udf(ArrayType(payload_schema))
    def unpack(sizes: pa.Array, packs: pa.Array) -> pa.Scalar:
        decompressed = pa.decompress(packs[0].as_buffer(), sizes[0].as_py(), "zstd")
        payload = (
            pq.ParquetFile(decompressed)
            .read(use_threads=False)
            .cast(arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )
        return pa.ListArray.from_arrays([0, len(payload)], payload)[0]

    shuffled = df.mapInArrow(
        pack, f"{partition_col} int, _size bigint, _pack binary"
    ).repartitionById(n_partitions, partition_col)
    # Unpack over one window per pack: unlike a scalar UDF, this keeps Spark aware of the output partitioning.
    pack_rows = unpack("_size", "_pack").over(
        Window.partitionBy(partition_col, "_number")
    )
    unpacked = shuffled.withColumn("_number", F.monotonically_increasing_id()).select(
        partition_col, pack_rows.alias("_rows")
    )
    return unpacked.select(partition_col, F.inline("_rows")).select(*df.columns)
