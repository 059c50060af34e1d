"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from returnscope.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return Spark's checkpoint directory, which must be accessible to every executor.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="returnscope-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/returnscope/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def lasting_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path to write to, then mark it for deletion on application exit."""
    folder = new_scratch_path(spark, purpose)
    yield folder
    fs, path = files.resolve_path(spark, folder)
    fs.deleteOnExit(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted on application exit."""
    with lasting_folder(rows.sparkSession, "scratch") as folder:
        return _write_and_reload(rows.sparkSession, rows, folder, partition_by)


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch table, read it with ``spark``, and delete it after the block."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield _write_and_reload(spark, rows, folder, partition_by)
    finally:
        fs, path = files.resolve_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated scans within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    reloaded_df = spark.read.schema(rows.schema).parquet(folder)
    return reloaded_df.select(*rows.columns) if partition_by else reloaded_df
