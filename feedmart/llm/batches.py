"""Run vectorised Python kernels over a DataFrame in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedmart import storage
from feedmart.llm.arrays import counts_to_offsets, run_start_mask
from feedmart.workspace import new_folder

CHUNK_BYTES = 2**21

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]

# A kernel's fixed per-row overhead, in equivalent bytes of text.
_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers so they can import it without installing it.

    Also limit the session's Arrow batch size to a few chunks, unless it is already configured.
    The JVM and Python each buffer several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package = Path(storage.__file__).parent
        if package.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = f"{new_folder(spark, package.name)}.zip"
            storage.write_bytes(spark, path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(storage.uri(spark, path))
        _prepared_contexts.add(spark.sparkContext)


def with_arrow_columns(
    df: DataFrame,
    kernel: Kernel,
    added_ddl: str,
    *,
    reads: Sequence[str] = ("text",),
    keep_read: bool = False,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` to ``df``, without a shuffle.

    ``kernel`` receives the ``reads`` columns as Arrow arrays and returns one array per added
    column. Each chunk holds about ``piece_bytes`` of the first input column; larger values are
    never split. Added columns replace existing columns of the same name. The ``reads`` columns
    are dropped unless ``keep_read`` is set.
    """
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    input_names = [name.lower() for name in df.columns]
    dropped_names = {
        name.lower() for name in [*added_schema.names, *([] if keep_read else reads)]
    }
    read_indices = [input_names.index(name.lower()) for name in reads]
    passthrough_indices = [
        i for i, name in enumerate(input_names) if name not in dropped_names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional column names, since Spark cannot pass arbitrary names to Python.
    output_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    added_types = to_arrow_schema(added_schema).types

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(batch, read_indices[0], piece_bytes):
                results = kernel(*chunk.select(read_indices).columns)
                arrays = [
                    _to_arrow_array(*pair)
                    for pair in zip(results, added_types, strict=True)
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_indices).columns, *arrays],
                    output_schema.names,
                )

    renamed_df = df.toDF(*(f"c{i}" for i in range(len(input_names))))
    return renamed_df.mapInArrow(apply_kernel, output_schema).toDF(
        *(field.name for field in fields)
    )


def _pieces(
    batch: pa.RecordBatch, column_index: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_offsets = counts_to_offsets(_lengths(batch.column(column_index)) + _ROW_BYTES)[
        :-1
    ]
    chunk_starts = np.flatnonzero(run_start_mask(row_offsets // chunk_bytes)).tolist()
    return (
        batch[start:end] for start, end in pairwise([*chunk_starts, batch.num_rows])
    )


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_arrow_array(values: pa.Array | np.ndarray, data_type: pa.DataType) -> pa.Array:
    return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
        data_type
    )
