"""Path utilities and validation for any Hadoop file system (HDFS, object store or local disk)."""

import re
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


class FolderError(ValueError):
    """Raised when a job's input or output paths are invalid or unsafe to use."""


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system of ``path`` and the fully qualified Hadoop path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_completed_subfolders(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of subdirectories with the ``prefix`` and a ``_SUCCESS`` marker."""
    return sorted(
        path.split("/")[-2] for path in find_paths(spark, folder, f"{prefix}*/_SUCCESS")
    )


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting any existing file. This is atomic on HDFS."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = resolve_path(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(
        file_system, resolve_path(spark, source)[1], target_path, options
    )


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a file Spark would read, stopping at the first match."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return False
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        relative_path = (
            files.next()
            .getPath()
            .toUri()
            .getPath()[len(hadoop_path.toUri().getPath()) :]
        )
        if not any(part.startswith(("_", ".")) for part in relative_path.split("/")):
            return True
    return False


def validate_folders(
    spark: SparkSession,
    inputs: Sequence[str],
    outputs: Sequence[str | None] = (),
    allow_empty: bool = False,
) -> None:
    """Reject missing or empty inputs, and outputs that overlap an input or each other.

    Jobs call this first so that a bad argument cannot overwrite an input or a previous result.
    """
    for folder in inputs:
        if not exists(spark, folder):
            raise FolderError(f"input folder does not exist: {folder}")
        if not allow_empty and not has_data_files(spark, folder):
            raise FolderError(f"input folder is empty: {folder}")
    output_paths = [output for output in outputs if output is not None]
    for output, other in [
        *product(output_paths, inputs),
        *combinations(output_paths, 2),
    ]:
        shorter, longer = sorted(
            (_folder_prefix(spark, output), _folder_prefix(spark, other)), key=len
        )
        if longer.startswith(shorter):
            raise FolderError(f"output folder {output} overlaps {other}")


def _folder_prefix(spark: SparkSession, folder: str) -> str:
    return resolve_path(spark, folder)[1].toString().rstrip("/") + "/"
