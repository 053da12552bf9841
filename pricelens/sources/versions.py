"""Stored outputs that are replaced as a whole, while readers go on reading.

A published output is a folder with one sub-folder per version and a small
pointer file that names the current one. A write fills a new version and moves
the pointer last, in one step. So readers see the previous version until the
new one is complete, and keep it if the write fails. Earlier versions stay:
running readers may need them, and their owner removes them when they see fit.

A path without a pointer is an ordinary file or folder and is read as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTER = "CURRENT"
VERSIONS = "versions"


def _storage(spark: SparkSession, path: str):
    """Hadoop's classes, and the file system that holds ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_path(spark: SparkSession, path: str) -> str:
    """The folder to read for ``path``: its current version, or ``path`` itself if it was never published.

    If no version was ever completed, the result is a path that does not exist.
    """
    hadoop, files = _storage(spark, path)
    pointer = hadoop.Path(f"{path}/{POINTER}")
    if files.exists(pointer):
        stream = files.open(pointer)
        try:
            return f"{path}/{VERSIONS}/{stream.readLine()}"
        finally:
            stream.close()
    return str(pointer) if files.exists(hadoop.Path(f"{path}/{VERSIONS}")) else path


def publish(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    check: Callable[[str], None] | None = None,
    part: str = "",
) -> None:
    """Fill a new version of ``path`` with ``write(folder)``, then make it the current one.

    ``check(folder)`` may look at the new version first; if it raises, the
    current version stays. With ``part``, readers get only that sub-folder.
    """
    version = uuid.uuid4().hex
    folder = f"{path}/{VERSIONS}/{version}"
    write(folder)
    if check is not None:
        check(folder)
    hadoop, files = _storage(spark, path)
    note = files.makeQualified(hadoop.Path(f"{path}/{POINTER}-{version}"))
    stream = files.create(note, False)
    stream.writeBytes(f"{version}/{part}".rstrip("/") + "\n")
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(note.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(note, files.makeQualified(hadoop.Path(f"{path}/{POINTER}")), how)
