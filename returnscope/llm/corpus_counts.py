"""Compute corpus-wide totals for the hashed keys in each block of a corpus.

Each block sends its distinct keys and local counts to shards partitioned by hash range, and
receives the totals (following Brants et al., 2007). With very many blocks, a hot key present in all
of them would overload its shard. To limit this skew, blocks are hash-partitioned into regions whose
own shards pre-aggregate the requests and forward each key once. A task then receives a key at most
once per block of one region, or once per region.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm import arrays

REQUEST_SCHEMA = "sender long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, shard long, totals binary, n_distinct long"


class ShardingConfig(NamedTuple):
    """The number of regions that blocks are partitioned into, and the number of shards per region."""

    n_regions: int
    n_shards: int


def build_count_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request per shard. ``keys`` must be distinct 63-bit values in ascending order."""
    shards = ((keys.view(np.uint64) >> 31) * n_shards >> 32).astype(np.int64)
    bounds = np.append(np.flatnonzero(arrays.run_start_mask(shards)), len(keys))
    return pa.record_batch(
        {
            "sender": np.full(len(bounds) - 1, sender),
            "shard": shards[bounds[:-1]],
            "keys": arrays.pack_binary(keys, bounds),
            "counts": arrays.pack_binary(counts, bounds),
        }
    )


def resolve_count_requests(requests: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Sum the 32-bit counts by key and return each request's 64-bit ``totals`` in key order.

    Summing ``n_distinct`` over all responses gives the number of keys with a positive total. The
    totals do not depend on ``sharding``. Empty input produces empty output.
    """
    n_regions, n_shards = sharding
    if n_regions == 1:
        return _sum_counts_by_shard(requests, np.int32)

    def merge_requests(asked: pa.Table) -> pa.Table:
        keys, key_ids = np.unique(
            _flatten_column(asked, "keys", np.int64), return_inverse=True
        )
        counts = np.bincount(
            key_ids, _flatten_column(asked, "counts", np.int32)
        ).astype(np.int64)
        return pa.table(
            build_count_requests(
                asked["region"][0].as_py(), keys, counts, n_shards * n_regions
            )
        )

    region = F.pmod(F.xxhash64("sender"), F.lit(n_regions))
    region_requests = requests.withColumn("region", region).groupBy("region", "shard")
    # Each regional shard covers the same hash range as ``n_regions`` consecutive global shards.
    region_responses = _sum_counts_by_shard(
        region_requests.applyInArrow(merge_requests, REQUEST_SCHEMA), np.int64
    ).select(
        F.col("sender").alias("region"),
        F.floor(F.col("shard") / n_regions).alias("shard"),
        F.col("shard").alias("part"),
        "totals",
        "n_distinct",
    )
    return region_requests.cogroup(
        region_responses.groupBy("region", "shard")
    ).applyInArrow(_distribute_region_totals, _RESPONSE_SCHEMA)


def _sum_counts_by_shard(requests: DataFrame, count_dtype: type) -> DataFrame:
    def sum_counts(asked: pa.Table) -> pa.Table:
        key_ids, _ = pd.factorize(_flatten_column(asked, "keys", np.int64))
        totals = np.bincount(
            key_ids, _flatten_column(asked, "counts", count_dtype)
        ).astype(np.int64)
        return _build_responses(asked, totals[key_ids], np.count_nonzero(totals))

    return requests.groupBy("shard").applyInArrow(sum_counts, _RESPONSE_SCHEMA)


def _distribute_region_totals(asked: pa.Table, returned: pa.Table) -> pa.Table:
    """Build the responses for a region's blocks from the global totals of their merged keys."""
    _, key_ids = np.unique(
        _flatten_column(asked, "keys", np.int64), return_inverse=True
    )
    totals = _flatten_column(returned.sort_by("part"), "totals", np.int64)
    return _build_responses(
        asked, totals[key_ids], returned["n_distinct"].to_numpy().sum()
    )


def _build_responses(asked: pa.Table, totals: np.ndarray, n_distinct: int) -> pa.Table:
    """Build one response per request in a shard; only the first carries ``n_distinct``."""
    _, offsets = arrays.unpack_binary(asked["keys"].combine_chunks(), np.int64)
    return pa.table(
        {
            "sender": asked["sender"],
            "shard": asked["shard"],
            "totals": arrays.pack_binary(totals, offsets),
            "n_distinct": np.append(n_distinct, np.zeros(len(asked) - 1, np.int64)),
        }
    )


def _flatten_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return arrays.unpack_binary(table[column].combine_chunks(), dtype)[0]
