"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from feedmart import storage

CHECKPOINT_DIR = "spark.checkpoint.dir"
# IDs and names with few distinct characters compress well with entropy coding, which Snappy lacks.
DENSE_CODEC = "zstd"

_Arguments = ParamSpec("_Arguments")
_Folders = dict[str, SparkSession]

_scope_folders: ContextVar[_Folders | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder, which goes
    away with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="feedmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a UUID suffix, valid as a folder or database name."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder` that the enclosing :func:`scratch_scope`, if any, will delete."""
    path = new_folder(spark, prefix)
    if (folders := _scope_folders.get()) is not None:
        folders[path] = spark
    return path


def materialize(
    df: DataFrame, reader: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, using the ``reader`` session if given.

    This truncates the lineage, survives executor loss, and gives downstream queries column pruning
    and accurate size statistics. ``dense`` trades write time for better compression.
    """
    spark = reader or df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path, compression=DENSE_CODEC if dense else None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits.

    Intended for jobs that write their output to a table inside the block. DataFrames created in
    the block must not be used afterwards.
    """
    folders: _Folders = {}
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path, spark in folders.items():
            _delete_path(spark, path)


def clean_scratch_except(*dfs: DataFrame) -> None:
    """Delete the scratch folders of the innermost scope that none of ``dfs`` reads.

    Call this after each loop iteration to free obsolete intermediate results. Spark does not
    report files read only by a subquery, so pass the subqueries' DataFrames too.
    """
    folders = _scope_folders.get()
    if not folders:
        return
    referenced_names = {
        name for df in dfs for file in df.inputFiles() for name in file.split("/")
    }
    for path in [
        path for path in folders if path.rpartition("/")[2] not in referenced_names
    ]:
        _delete_path(folders.pop(path), path)


def releases_scratch(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``job`` to run in its own scratch scope, keeping only the folders its result reads.

    The enclosing scope takes ownership of those folders. If there is none, they are not deleted,
    because the result may be read at any time.
    """

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        parent_folders = _scope_folders.get()
        with scratch_scope():
            result = job(*args, **kwargs)
            clean_scratch_except(result)
            remaining_folders = _scope_folders.get()
            if parent_folders is not None:
                parent_folders.update(remaining_folders)
            remaining_folders.clear()
        return result

    return wrapper


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = storage.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
