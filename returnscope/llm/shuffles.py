"""Helpers that clean up shuffle files early and limit skew in multi-pass operators."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.runtime import files
from returnscope.runtime.scratch import new_scratch_path, materialize, staged

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage, where it survives executor loss.

    The upstream shuffle files are never read again, so Spark deletes them immediately.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large temporary table like ``stored``, and delete it when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            table = stack.enter_context(staged(rows.sparkSession, rows))
        yield table


@contextmanager
def bucketed_briefly(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like ``stored_briefly``, but bucketed so that joins on ``key`` shuffle only the other side.

    If ``rows`` comes from a join or aggregation on ``key``, one file is written per bucket.
    """
    spark = rows.sparkSession
    table_dir = new_scratch_path(spark, "scratch")
    table_name = f"returnscope_scratch_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(shuffle_partition_count(spark), key)
    try:
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(
                table_name, "parquet", path=table_dir, compression="zstd"
            )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        fs, path = files.resolve_path(spark, table_dir)
        fs.delete(path, True)


def repartition_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into one partition per ``bucketed_briefly`` bucket."""
    return rows.repartition(shuffle_partition_count(rows.sparkSession), key)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for writing and joining large tables of hashes.

    It disables Parquet dictionary encoding, which does not compress hashes, and allows a shuffled
    hash join instead of a sort when all partitions of one side are small. It also avoids shuffling
    a table that is bucketed by one of the join keys.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hash_join_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size
    }
    copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    return _override_spark_conf(
        spark,
        hash_join_conf | copartition_conf | {"parquet.enable.dictionary": "false"},
    )


def join_totals(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on ``key`` so that adaptive execution can split a skewed key.

    A plain join would reuse the aggregate's partitioning, which prevents skew join optimization.
    Null-safe equality partitions by different expressions, so the join gets its own shuffles.
    """
    totals_key = f"{key}_of_totals"
    renamed = totals.withColumnRenamed(key, totals_key)
    return rows.join(renamed, F.col(key).eqNullSafe(F.col(totals_key)), how).drop(
        totals_key
    )


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_spark_conf(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
