"""Find duplicate signatures in a corpus, and the first occurrence of each, in one shuffle.

Signatures are shuffled as packed binary records, which take half the space of rows, and the many
that occur only once are then dropped. A hot signature that would skew its shard is salted across
all shards, and Spark combines the partial aggregates.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from returnscope.llm import arrays
from returnscope.llm.shuffles import shuffle_partition_count, stored, stored_briefly

SignatureFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Measure = Callable[[np.ndarray], np.ndarray]

ROWS_PER_BLOCK = 500_000

# Approximate upper bound on the amount of text whose signatures go to one shard.
BYTES_PER_SHARD = 2**23

# Using several shards per partition balances the load across partitions.
SHARDS_PER_PARTITION = 4


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the number of shards needed for the signatures of the ``text`` column."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_partition_count(docs.sparkSession)
    return max(
        math.ceil(n_bytes / BYTES_PER_SHARD), SHARDS_PER_PARTITION * n_partitions
    )


@contextmanager
def recurring(
    docs: DataFrame,
    sign: SignatureFunction,
    layout: str,
    n_shards: int,
    maxima: Mapping[str, Measure] | None = None,
    stays: Measure | None = None,
) -> Iterator[DataFrame]:
    """Apply ``sign`` to ``docs`` and yield the rows whose ``signature`` occurs more than once.

    ``layout`` is the DDL schema of those rows: non-null integer columns, including ``doc_id`` and
    ``anchor``. Each row gains its signature's occurrence count (``n_holders``), the maximum of each
    measure in ``maxima``, and the first occurrence (``source_id`` and ``at``). The ``stays``
    predicate selects rows to keep even if their signature is unique. The result is backed by
    temporary tables and is valid only inside the context.
    """
    schema, maxima = to_arrow_schema(StructType.fromDDL(layout)), maxima or {}
    fields = [(field.name, field.type.to_pandas_dtype()) for field in schema]
    record_dtype = np.dtype([*fields, ("is_spread", bool)])

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_records_by_shard(block, record_dtype, n_shards)
            for block in _coalesce_batches(sign(batches))
        )

    def filter_recurring(shard: pa.Table) -> pa.Table:
        records = _unpack_records(shard, record_dtype)
        group_ids, _ = pd.factorize(records["signature"])
        is_recurring = records["is_spread"] | (np.bincount(group_ids)[group_ids] > 1)
        return _with_totals(
            records[is_recurring | stays(records) if stays else is_recurring], maxima
        )

    aggregate_fields = ", ".join(
        f"{name} long" for name in ("n_holders", *maxima, "source_id")
    )
    shards = docs.mapInArrow(pack_signatures, "shard long, records binary").groupBy(
        "shard"
    )
    output_schema = (
        f"{layout}, {aggregate_fields}, at int, is_spread boolean, leads boolean"
    )
    with stored_briefly(shards.applyInArrow(filter_recurring, output_schema)) as rows:
        salted_rows = rows.where("is_spread")
        totals = stored(
            salted_rows.where("leads")
            .groupBy("signature")
            .agg(
                F.min(F.struct("source_id", "at")).alias("source"),
                F.sum("n_holders").alias("n_holders"),
                *(F.max(name).alias(name) for name in maxima),
            )
            .select("signature", "source.*", "n_holders", *maxima)
        )
        with stored_briefly(
            salted_rows.select(schema.names).join(totals, "signature")
        ) as hot_key_rows:
            yield rows.where("NOT is_spread").select(hot_key_rows.columns).union(
                hot_key_rows
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_records_by_shard(
    block: pa.Table, record_dtype: np.dtype, n_shards: int
) -> pa.RecordBatch:
    records = np.zeros(len(block), record_dtype)
    for name in block.column_names:
        records[name] = block[name].to_numpy()
    group_ids, _ = pd.factorize(records["signature"])
    records["is_spread"] = np.bincount(group_ids)[group_ids] > math.ceil(
        len(block) / n_shards
    )
    # Leave a hot signature's first row unsalted, so its original shard also flags it as spread.
    is_salted = records["is_spread"] & ~arrays.run_start_mask(
        np.maximum.accumulate(group_ids)
    )
    shard_keys = (records["signature"] + is_salted * np.arange(len(records))).view(
        np.uint64
    )
    shards = (arrays.mix64(shard_keys) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    shard_starts = np.flatnonzero(arrays.run_start_mask(shards[order]))
    # Transpose the record bytes so that unused ones are contiguous and compress well in the shuffle.
    parts = np.split(
        records.view(np.uint8).reshape(len(records), -1).take(order, 0),
        shard_starts[1:],
    )
    packed = [part.T.tobytes() for part in parts]
    return pa.record_batch(
        {"shard": shards[order[shard_starts]].astype(np.int64), "records": packed}
    )


def _unpack_records(shard: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    buffers = map(partial(np.frombuffer, dtype=np.uint8), shard["records"].to_pylist())
    return (
        np.hstack([buffer.reshape(record_dtype.itemsize, -1) for buffer in buffers])
        .T.ravel()
        .view(record_dtype)
    )


def _with_totals(records: np.ndarray, maxima: Mapping[str, Measure]) -> pa.Table:
    """Sort a shard's records in corpus order and add shard-local aggregates for each signature."""
    records = records.take(np.lexsort((records["anchor"], records["doc_id"])))
    group_ids, _ = pd.factorize(records["signature"])
    is_first = arrays.run_start_mask(np.maximum.accumulate(group_ids))
    totals = {
        "n_holders": np.bincount(group_ids),
        "is_spread": np.bincount(group_ids, records["is_spread"]) > 0,
        "source_id": records["doc_id"][is_first],
        "at": records["anchor"][is_first],
    }
    for name, measure in maxima.items():
        values = measure(records).astype(np.int64)
        totals[name] = values[is_first]
        np.maximum.at(totals[name], group_ids, values)
    columns = {name: records[name].copy() for name in records.dtype.names} | {
        "leads": is_first
    }
    return pa.table(
        columns | {name: values[group_ids] for name, values in totals.items()}
    )
