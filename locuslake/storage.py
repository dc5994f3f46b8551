"""Path and file system utilities, using Hadoop on the driver and Arrow in executor tasks."""

import os
import re
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style path or URI."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and no trailing slash, as it appears in file listings.

    ViewFS paths are resolved to their targets because Arrow doesn't support Hadoop mount tables.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    if not (qualified_path := hadoop_path.toString()).startswith("viewfs:"):
        return qualified_path.rstrip("/")
    if file_system.exists(hadoop_path):
        return file_system.resolvePath(hadoop_path).toString().rstrip("/")
    return f"{qualify_path(spark, hadoop_path.getParent().toString())}/{hadoop_path.getName()}"


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a qualified path to the URI form that Spark's readers report."""
    return resolve_hadoop_path(spark, path)[1].toUri().toString()


def list_subfolders(path: str) -> list[str]:
    """List the names of the immediate subdirectories of `path`, which may not exist."""
    file_system, arrow_path = resolve_arrow_path(path)
    entries = file_system.get_file_info(
        fs.FileSelector(arrow_path, allow_not_found=True)
    )
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unescape_glob(pattern: str) -> str:
    """Remove the escaping added by `literal_pattern`."""
    return re.sub(r"\\(.)", r"\1", pattern)


def expand_globs(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """Return the glob-escaped paths of all files and directories matching `patterns`."""
    paths = []
    for pattern in patterns:
        file_system, glob = resolve_hadoop_path(spark, pattern)
        paths += [
            status.getPath().toString() for status in file_system.globStatus(glob) or []
        ]
    return [literal_pattern(path) for path in paths]


def list_committed_tables(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the glob-escaped subdirectories of `parent` that contain a `_SUCCESS` marker."""
    markers = expand_globs(spark, [f"{literal_pattern(parent)}/{prefix}*/_SUCCESS"])
    return [marker.removesuffix("/_SUCCESS") for marker in markers]
