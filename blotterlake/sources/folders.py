"""Hive-style (``name=value``) partition discovery and path utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str | None, ...]


def parse_partition(path: str, depth: int) -> Partition:
    """Parse partition values from the last ``depth`` segments of a path such as ``ano=2023/mes=4``."""
    parts = path.split("/")
    values = (unquote(part.partition("=")[2]) for part in parts[len(parts) - depth :])
    return tuple(None if value == _NULL_VALUE else value for value in values)


def list_partition_folders(
    spark: SparkSession, root: str, partition_columns: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition under ``root`` to its folder, without listing the files inside it."""
    file_system, *folders = _resolve_hadoop_path(spark, root)
    for column in partition_columns:
        children = (
            status.getPath()
            for folder in folders
            for status in file_system.listStatus(folder)
        )
        folders = [
            child for child in children if child.getName().startswith(f"{column}=")
        ]
    paths = [folder.toString() for folder in folders]
    return {parse_partition(path, len(partition_columns)): path for path in paths}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Intended only for folders created by this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
