"""Hadoop and Arrow file system helpers for Spark applications."""

import os
import re

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as Spark reports it in a scan: absolute, with its scheme and no trailing slash."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> list[str]:
    """List the folders that match a glob pattern and contain a file named `marker`, sorted by path."""
    fs, marker_glob = get_hadoop_path(spark, f"{pattern}/{marker}")
    return sorted(
        status.getPath().getParent().toString()
        for status in fs.globStatus(marker_glob) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    fs, hadoop_path = get_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_arrow_filesystem(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path for use in Python tasks."""
    if qualified_path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), os.path.normpath(
            qualified_path.removeprefix("file:")
        )
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", qualified_path))
