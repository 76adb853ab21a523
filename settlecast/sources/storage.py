"""Helpers for directories and small metadata files on any file system configured in Spark."""

import hashlib
import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from settlecast.errors import OutputPathConflictError

SUCCESS_MARKER = "_SUCCESS"


def child(directory: str, *names: str) -> str:
    """Join ``names`` onto ``directory``, which may be a URI or a local path."""
    return "/".join([str(directory).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory with a ``_SUCCESS`` marker, or a single file."""
    return exists(spark, child(path, SUCCESS_MARKER)) or is_file(spark, path)


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent or a directory with only Spark part files and markers.

    Overwriting clears the directory, so a mistyped path could otherwise delete unrelated data.
    """

    def count_matches(pattern: str) -> int:
        fs, hadoop_path = _get_fs_and_path(spark, child(path, pattern))
        return len(fs.globStatus(hadoop_path) or [])

    if is_file(spark, path) or count_matches("[^_.]*") > count_matches("part-*"):
        raise OutputPathConflictError(
            f"{path} holds something other than a table; not overwriting it"
        )


def iter_paths_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Iterate over a directory's paths by descending name, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, child(directory, "*"))
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def compute_fingerprint(spark: SparkSession, pattern: str) -> str | None:
    """Hash the metadata of paths matching ``pattern`` to detect changes; None if nothing matches.

    The hash covers each match's path, modification time, recursive file count and total size.
    """
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    entries = []
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath()
        mtime = status.getModificationTime()
        summary = fs.getContentSummary(path)
        entries.append(
            (path.toString(), mtime, summary.getFileCount(), summary.getLength())
        )
    return (
        hashlib.sha256(repr(sorted(entries)).encode()).hexdigest() if entries else None
    )


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Return a file's native Parquet schema, which is more detailed than its Spark schema."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return footer.getFileMetaData().getSchema().toString()


def delete_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on uniquely named ones created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a JSON array or object, or return None if the file is missing or partially written."""
    try:
        return json.loads(read_text_file(spark, path) or "")
    except json.JSONDecodeError:
        return None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
