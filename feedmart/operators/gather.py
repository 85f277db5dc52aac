"""Compressed repartitioning for low-cardinality keys with many rows each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from feedmart.schemas import struct

# Input buffer size per task. A larger buffer produces larger blocks, which compress better.
_BUFFER_BYTES = 32 * 2**20
_BLOCK_FORMAT = {
    "compression": "zstd",
    "compression_level": 6,
    "use_dictionary": False,
    "write_statistics": False,
}


def repartition_compressed(
    df: DataFrame, key: str, buffer_bytes: int = _BUFFER_BYTES
) -> DataFrame:
    """Repartition ``df`` by ``key``, shuffling each key's rows as compressed Parquet blocks.

    String columns contain many repeated values, which a row-based shuffle compresses poorly.
    """

    def encode_blocks(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffered).combine_chunks()
        key_index = pa.table({"key": table[key], "row": np.arange(len(table))})
        groups = key_index.group_by("key", use_threads=False).aggregate(
            [("row", "list")]
        )
        blocks = []
        for row_indices in groups["row_list"]:
            block = pa.BufferOutputStream()
            pq.write_table(table.take(row_indices.values), block, **_BLOCK_FORMAT)
            blocks.append(block.getvalue().to_pybytes())
        block_table = pa.table(
            {"key": groups["key"], "block": pa.array(blocks, pa.binary())}
        )
        yield from block_table.to_batches()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, size = [], 0
        for batch in batches:
            buffered.append(batch)
            size += batch.nbytes
            if size >= buffer_bytes:
                yield from encode_blocks(buffered)
                buffered, size = [], 0
        if buffered:
            yield from encode_blocks(buffered)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    use_threads=False
                )

    compressed_df = df.mapInArrow(
        compress, struct(key=df.schema[key].dataType, block=BinaryType())
    )
    return compressed_df.repartition("key").mapInArrow(decompress, df.schema)
