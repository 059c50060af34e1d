"""Test that each block receives the corpus-wide totals for its keys, regardless of sharding."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from returnscope.llm.corpus_counts import (
    ShardingConfig,
    resolve_count_requests,
    build_count_requests,
)


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(1, 5), ShardingConfig(3, 1), ShardingConfig(7, 5)]
)
def test_handles_hot_keys_and_totals_beyond_32_bits(spark, sharding):
    rng = np.random.default_rng(1)
    blocks = []
    totals = Counter()
    vocabulary = rng.integers(2**63, size=200)
    for _ in range(20):
        keys = np.unique([0, 2**63 - 1, *rng.choice(vocabulary, 30)])
        counts = rng.choice([0, 1, 2**31 - 1], len(keys)).astype(np.int32)
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
        blocks.append((keys, counts))
    requests = [
        build_count_requests(n, *block, sharding.n_shards)
        for n, block in enumerate(blocks)
    ]
    requests_df = spark.createDataFrame(pa.Table.from_batches(requests))
    responses = sorted(resolve_count_requests(requests_df, sharding).collect())

    for sender, (keys, _) in enumerate(blocks):
        packed = b"".join(row.totals for row in responses if row.sender == sender)
        assert np.frombuffer(packed, np.int64).tolist() == [
            totals[key] for key in keys.tolist()
        ]
    assert sum(row.n_distinct for row in responses) == len(+totals)
