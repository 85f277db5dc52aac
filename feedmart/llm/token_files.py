"""Flat token files: concatenated token ids with a separator after each document and no index.

To count tokens per document, files are split into blocks that tasks scan for separators in
parallel. A document may span any number of blocks, so a prefix scan over one summary row per block
gives each block the start offset of its first document and the number of preceding documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    raise_error,
    sequence,
    when,
    zeroifnull,
)

from feedmart import storage
from feedmart.llm import files
from feedmart.llm.arrays import flatten_lists, list_array
from feedmart.llm.batches import prepare_workers
from feedmart.session import shuffle_partitions
from feedmart.workspace import materialize, releases_scratch

_SCAN_SCHEMA = (
    "file string, first long, size long, n_separators long, last long, found array<int>"
)


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the byte width of each little-endian unsigned token id."""

    separator: int
    token_bytes: int = 2

    def __post_init__(self) -> None:
        if (
            self.token_bytes not in (1, 2, 4)
            or not 0 <= self.separator < 256**self.token_bytes
        ):
            raise ValueError(
                "ids have 1, 2 or 4 bytes, and the separator must fit in them"
            )

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of the stored token ids."""
        return np.dtype(f"<u{self.token_bytes}")


def write_token_files(
    tokens: DataFrame, output_dir: str, token_format: TokenFormat
) -> DataFrame:
    """Write each row's ``token_ids`` and a separator to a new ``output_dir``, one file per task.

    Returns each row's ``doc_id``, output ``file`` and ``ordinal`` within that file. A null list is
    written as an empty document. The job fails if an id is null, too large or the separator.
    """
    spark = tokens.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    prepare_workers(spark)
    storage.make_folder(spark, output_dir)
    output_uri = storage.qualified(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():05d}.bin"
        rows_written = 0
        staged_path, stream = files.create_staged_file(output_uri, file_name)
        with stream:
            for batch in chain([first], batches):
                stream.write(_insert_separators(batch["token_ids"], token_format))
                n_rows = batch.num_rows
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, n_rows),
                        "ordinal": np.arange(rows_written, rows_written + n_rows),
                        "draft": pa.repeat(staged_path, n_rows),
                    }
                )
                rows_written += n_rows

    schema = "doc_id bigint, file string, ordinal bigint, draft string"
    manifest = materialize(
        tokens.select("doc_id", "token_ids").mapInArrow(write_partition, schema)
    )
    files.commit_staged_files(
        row.draft for row in manifest.filter("ordinal = 0").select("draft").collect()
    )
    return manifest.drop("draft")


@releases_scratch
def count_tokens(
    spark: SparkSession,
    input_dir: str,
    token_format: TokenFormat,
    block_tokens: int = 2**23,
) -> DataFrame:
    """Count the tokens of each document in the token files under ``input_dir``.

    Each row has the ``file`` relative to ``input_dir``, the document's zero-based ``ordinal`` and
    ``start`` offset in that file, and ``n_tokens`` excluding the separator. Consecutive separators
    delimit an empty document. Tokens after a file's last separator form a document that is not
    ``terminated``. An empty file has no documents, and a file truncated mid-token fails the job.
    """
    prepare_workers(spark)
    root = storage.qualified(spark, input_dir)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _scan_block(root, token_format, block_tokens, **block)

    blocks = _plan_blocks(spark, root, token_format, block_tokens)
    repartitioned = blocks.repartition(shuffle_partitions(spark), "file", "first")
    return _merge_block_scans(
        materialize(repartitioned.mapInArrow(scan_partition, _SCAN_SCHEMA)),
        block_tokens,
    )


def _insert_separators(token_ids: pa.Array, token_format: TokenFormat) -> np.ndarray:
    values, offsets = flatten_lists(token_ids)
    ids = values.cast(pa.from_numpy_dtype(token_format.dtype)).to_numpy()
    if (ids == token_format.separator).any():
        raise ValueError(f"a document holds the separator {token_format.separator}")
    return np.insert(ids, offsets[1:], token_format.separator)


def _plan_blocks(
    spark: SparkSession, root: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return each block's ``file``, the file ``size`` in tokens, and its ``first`` token offset."""
    size_bytes = col("size_bytes")
    truncation_error = raise_error(concat("path", lit(" ends within a token id")))
    size = when(
        size_bytes % token_format.token_bytes == 0,
        size_bytes / token_format.token_bytes,
    )
    file_sizes = storage.list_objects(spark, root).select(
        col("object_key").alias("file"),
        size.otherwise(truncation_error).cast("bigint").alias("size"),
    )
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    return file_sizes.filter(col("size") > 0).withColumn("first", explode(block_starts))


def _scan_block(
    root: str,
    token_format: TokenFormat,
    block_tokens: int,
    file: str,
    size: int,
    first: int,
) -> pa.RecordBatch:
    """Return a row with the separators' block offsets (``found``) and ``last`` one's file offset."""
    with files.open_file(f"{root}/{file}") as source:
        n_tokens = min(block_tokens, size - first)
        content = source.read_at(
            n_tokens * token_format.token_bytes, first * token_format.token_bytes
        )
    sep_offsets = np.flatnonzero(
        np.frombuffer(content, token_format.dtype) == token_format.separator
    )
    return pa.record_batch(
        {
            "file": [file],
            "first": [first],
            "size": [size],
            "n_separators": [len(sep_offsets)],
            "last": pa.array(
                [first + sep_offsets[-1] if len(sep_offsets) else None], pa.int64()
            ),
            "found": list_array(
                sep_offsets.astype(np.int32), np.array([0, len(sep_offsets)])
            ),
        }
    )


def _merge_block_scans(block_scans: DataFrame, block_tokens: int) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = block_scans.drop("found").withColumns(
        {
            "documents_before": zeroifnull(
                F.sum("n_separators").over(preceding_window)
            ),
            "open_start": zeroifnull(F.max("last").over(preceding_window) + 1),
        }
    )

    blocks = block_scans.select("file", "first", "found").join(
        block_summaries, ["file", "first"]
    )
    separators = blocks.select("*", posexplode("found").alias("place", "offset"))
    after_prev_separator = col("first") + get("found", col("place") - 1) + 1
    start = coalesce(after_prev_separator, "open_start")
    terminated = separators.select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("first") + col("offset") - start).alias("n_tokens"),
        lit(True).alias("terminated"),
    )

    tail_start = coalesce(col("last") + 1, "open_start")
    is_last_block = col("first") + block_tokens >= col("size")
    unterminated = block_summaries.filter(is_last_block & (tail_start < col("size")))
    ordinal = col("documents_before") + col("n_separators")
    return terminated.union(
        unterminated.select(
            "file", ordinal, tail_start, col("size") - tail_start, lit(False)
        )
    )
