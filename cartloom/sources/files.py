"""Hadoop-compatible filesystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    fs, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    (fs, path), (_, new_path) = _resolve_hadoop_path(
        spark, location
    ), _resolve_hadoop_path(spark, new_location)
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"Could not rename {location} to {new_location}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fails if the file already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves consistently across machines and outside Hadoop."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
