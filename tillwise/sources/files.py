"""Directory listing and small-file I/O, including JSON records, on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

_PATH_SEGMENT_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_path_segment(name: str) -> str:
    """Check that a run ID, batch ID or model version is valid as a single directory name."""
    if not _PATH_SEGMENT_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those and '_.-'"
        )
    return name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List the entry names in a directory. A file yields its own name, and a missing path yields nothing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (status.getPath().getName() for status in statuses)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob`` match without fetching the others from the JVM. Relies on Hadoop sorting the matches."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a single record to a JSON file. Dates and times are serialized as ISO 8601 strings."""
    write_bytes(
        spark,
        path,
        json.dumps(record, indent=2, default=lambda value: value.isoformat()).encode(),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write a new JSON record. Raise ``FileExistsError`` rather than overwrite an existing one."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json_record(spark, temp_path, record)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise (FileExistsError if file_system.exists(hadoop_path) else OSError)(
            f"Could not publish {path}"
        )


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a single record from a JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No record at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
