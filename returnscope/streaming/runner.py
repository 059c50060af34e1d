"""Write streams to a warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from returnscope.runtime.scratch import staged
from returnscope.runtime.warehouse import Warehouse

FILES_PER_BATCH = 1000

# State store defaults, applied to a stream unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Spark's stateful deduplication shuffles every row by key. Duplicates within each Arrow batch
    are dropped before the shuffle so that a hot key cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def upsert_stream(
    updates: DataFrame, warehouse: Warehouse, table: str, key: str, every: str | None
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``table`` and return the table."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.last_batch(table) == batch_id:
            # The batch is already written, but it must be consumed for the state store to advance.
            batch.write.format("noop").mode("append").save()
        else:
            warehouse.upsert(table, batch, key, batch_id)

    _run(updates, warehouse, table, "update", upsert_batch, every)
    return warehouse.read(table)


def process_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    handler: BatchHandler,
    every: str | None,
) -> DataFrame:
    """Call ``handler`` on each micro-batch and return ``table``, which the handler writes.

    Each batch is materialized first so that it can be read repeatedly and its joins can use
    adaptive query execution, which is disabled for stateful streams. ``handler`` must pass the
    batch id to the warehouse, which uses it to detect batches replayed after a restart.
    """

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        with staged(warehouse.spark, batch) as staged_batch:
            handler(staged_batch, batch_id)

    _run(stream, warehouse, table, "append", stage_and_process, every)
    return warehouse.read(table)


def _run(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    output_mode: str,
    handler: BatchHandler,
    every: str | None,
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table}")
        .trigger(**trigger)
        .foreachBatch(handler)
    )
    with _temporary_conf_defaults(warehouse.spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.has(table):
        # No input files yet. Create the tables from an empty batch whose id precedes batch 0.
        handler(warehouse.spark.createDataFrame([], stream.schema), -1)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a stream copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
