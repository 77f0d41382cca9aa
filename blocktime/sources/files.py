"""File utilities that work on any Hadoop-compatible file system configured in Spark."""

import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    file_system, path = _locate(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    file_system, path = _locate(spark, pattern)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path points to a single file."""
    file_system, path = _locate(spark, location)
    return file_system.isFile(path)


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _locate(spark, folder)
    return file_system.getContentSummary(path).getLength()


def copy(spark: SparkSession, original: str, location: str) -> str:
    """Copy a file to ``location`` and return that path."""
    copy_args = (*_locate(spark, original), *_locate(spark, location))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )
    return location


def all_files_under(spark: SparkSession, uris: Iterable[str], folder: str) -> bool:
    """Return whether all URIs, in ``DataFrame.inputFiles`` format, are under a directory."""
    file_system, path = _locate(spark, folder)
    parent = urlsplit(file_system.makeQualified(path).toUri().toString())
    return all(
        uri.netloc == parent.netloc and uri.path.startswith(f"{parent.path}/")
        for uri in map(urlsplit, uris)
    )


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small JSON document atomically, failing if the file already exists."""
    file_system, path = _locate(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} has been written already.")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON document."""
    file_system, path = _locate(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
