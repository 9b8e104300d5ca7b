"""Hadoop FileSystem helpers for operations that Spark's readers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    return len(_glob(spark, pattern)) > 0


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    return glob_exists(spark, escape_glob(path))


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern; empty if the folder is missing."""
    return [
        path.rpartition("/")[2]
        for path in glob_paths(spark, f"{escape_glob(folder)}/{pattern}")
    ]


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the full paths of folders and non-empty files that Spark treats as hidden.

    A name is hidden if it starts with a dot, or starts with an underscore and has no equals sign.
    """
    hidden_paths, level_glob = [], escape_glob(folder)
    while glob_exists(spark, level_glob):
        for status in _glob(spark, f"{level_glob}/[_.]*"):
            path = status.getPath().toString()
            is_hidden = re.search(r"/(\.[^/]*|_[^/=]*)\Z", path) and not path.endswith(
                ".crc"
            )
            has_hidden_ancestor = path.startswith(
                tuple(f"{ancestor}/" for ancestor in hidden_paths)
            )
            if (
                is_hidden
                and not has_hidden_ancestor
                and (status.isDirectory() or status.getLen())
            ):
                hidden_paths.append(path)
        level_glob += "/*"
    return sorted(hidden_paths)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if the file does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder whose path starts with ``prefix`` and delete it on exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, such as ``file:/data/landing``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
