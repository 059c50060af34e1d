"""Read and write metadata and report files through the Hadoop FileSystem API."""

import posixpath
import uuid
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import SparkSession

CHUNKS_PER_WRITE = 10_000


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def copy_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Copy a folder of bounded size to ``target``, which must not exist yet."""
    if exists(spark, target):
        raise FileExistsError(f"{target} was written by another run")
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *resolve_path(spark, folder),
        *resolve_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Create a UTF-8 file atomically, raising if ``path`` already exists."""
    fs, target_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        for chunks in batched(
            [text] if isinstance(text, str) else text, CHUNKS_PER_WRITE
        ):
            stream.write("".join(chunks).encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another run")
