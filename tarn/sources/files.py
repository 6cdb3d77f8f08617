"""Utilities for small control files and directory listings on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def url_to_literal_path(url: str) -> str:
    """Decode a file URL from Spark and escape glob characters so readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` relative to its file system root."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_split_count(spark: SparkSession, path: str, split_bytes: int) -> int:
    """Estimate input splits as the greater of the file count and total size // ``split_bytes``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return max(summary.getFileCount(), summary.getLength() // split_bytes)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, except those Spark ignores; empty if missing."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or contains one, directly or in a partition."""
    return any(
        (
            contains_parquet(spark, f"{path}/{entry}")
            if "=" in entry
            else entry.endswith(".parquet")
        )
        for entry in list_names(spark, path)
    )


def require_replaceable(
    spark: SparkSession, path: str, expected_globs: Sequence[str]
) -> None:
    """Raise ``FileExistsError`` if a non-hidden entry in ``path`` matches no expected glob.

    ``expected_globs`` describe previous output. This prevents data loss from a mistyped target.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    pattern = "{" + ",".join([*expected_globs, "_*", ".*"]) + "}"
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    if len(fs.listStatus(hadoop_path, glob_filter)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds something other than earlier output of this kind"
        )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``source`` and ``target`` are equal or one contains the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"The target {target} overlaps the source {source}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write ``record`` to a new file as a single line of JSON."""
    write_text(spark, path, json.dumps(record) + "\n")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
