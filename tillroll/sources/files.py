"""File operations that use the session's Hadoop file systems, so paths resolve as they do in Spark."""

import re

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def contents(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under ``folder`` and their total size in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. ``new_path`` must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    if _GLOB_CHARACTERS.search(folder):
        raise ValueError(f"Spark would read this folder's name as a pattern: {folder}")
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_completed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the subfolders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, folder, f"{pattern}/_SUCCESS")
    ]
