"""File system helpers for any storage that Spark can address by URI."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded :func:`qualified` path, as Spark reports a row's source file."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(qualified(spark, path)).toUri().toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename the file ``path`` to ``target`` on the same file system, overwriting ``target``."""
    (fs, source), hadoop = get_fs_and_path(spark, path), spark._jvm.org.apache.hadoop.fs
    destination = hadoop.Path(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        hadoop.FileUtil.copy(fs, source, fs, destination, False, True, fs.getConf())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under ``path``; empty if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def glob_paths(spark: SparkSession, prefix: str, pattern: str) -> list[str]:
    """Return the paths that match the literal ``prefix`` followed by the glob ``pattern``."""
    fs, hadoop_path = get_fs_and_path(spark, literal_path(prefix) + pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fail if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file; fail if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def content_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list files with their ``path``, ``uri``, ``size_bytes`` and ``modified_at``."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.select(
        "path",
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`list_files` on ``folder`` and add each file's relative path as ``object_key``."""
    root = qualified(spark, folder).rstrip("/")
    key = substr("path", lit(len(root) + 2))
    return list_files(spark, literal_path(f"{root}/")).withColumn("object_key", key)
