"""File-system helpers that work on any Hadoop-compatible store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its (possibly remote) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is a folder on its (possibly remote) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (a staging area)."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that readers see whole or not at all; it must not exist yet."""
    p, fs = _fs_path(spark, path)
    draft, _ = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(f"{path} was written by another job")


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a path on its file system (atomic for folders on HDFS)."""
    src, fs = _fs_path(spark, source)
    dst, _ = _fs_path(spark, target)
    return bool(fs.rename(src, dst))
