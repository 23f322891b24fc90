"""Distribute this library to the executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tillwise
from tillwise.scratch import new_scratch_path
from tillwise.sources import files

_ARCHIVE = "tillwise-for-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and register them with ``addPyFile``, at most once per Spark context.

    Does nothing if the library is running from an archive, since Spark already has that archive.
    """
    package_dir = Path(tillwise.__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    archive_path = f"{new_scratch_path(spark)}/{_ARCHIVE}"
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
