"""File listings and small records, through Hadoop's file-system API so that any store that Spark reads will do."""

import hashlib
import json
import posixpath
import re
import threading
import uuid
from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
    file_system, destination = locate(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(locate(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_any_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary entry in a directory, or None if the directory is empty or missing."""
    file_system, hadoop_path = locate(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return entries[0].getPath().toString() if entries else None


def read_file_listing(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """List the given paths or globs recursively on the cluster, returning each file's ``path`` and ``length``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return files_df.select("path", "length")


def list_data_files(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """Return the sorted, distinct file paths that Spark would read for the given paths or globs."""
    if not (
        matched_patterns := [
            pattern for pattern in patterns if matches_any(spark, pattern)
        ]
    ):
        return []
    paths = map(unquote, read_file_listing(spark, matched_patterns).inputFiles())
    return sorted(
        {path for path in paths if not posixpath.basename(path).startswith("_")}
    )


def fingerprint(spark: SparkSession, patterns: Iterable[str]) -> str:
    """Hash the path, file count, size and completion time of every matching file or directory.

    Uses one content summary request per directory instead of one per file, since a table may have a million files.
    """
    path_stats = []
    for pattern in patterns:
        file_system, hadoop_path = locate(spark, pattern)
        for status in file_system.globStatus(hadoop_path) or ():
            path = status.getPath().toString()
            summary = file_system.getContentSummary(status.getPath())
            completed_at = _get_modification_time(
                spark, f"{path}/{SUCCESS_MARKER}" if status.isDirectory() else path
            )
            path_stats.append(
                (path, summary.getFileCount(), summary.getLength(), completed_at)
            )
    return hashlib.sha256(repr(sorted(path_stats)).encode()).hexdigest()


def _get_modification_time(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getModificationTime()
        if file_system.exists(hadoop_path)
        else 0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a new JSON record atomically by writing a hidden temporary file and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(record))
    rename(spark, temp_path, path)


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON record, or return None if the file does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class Journal:
    """An append-only log of completed work, stored as numbered JSON files. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._numbering = threading.Lock()

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [
            read_record(self.spark, f"{self.folder}/{name}") for name in self._names()
        ]

    def append(self, record: dict) -> None:
        with self._numbering:
            write_record(
                self.spark, f"{self.folder}/{len(self._names()) + 1:08d}.json", record
            )

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]
