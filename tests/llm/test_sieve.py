"""Tests that aggregates for recurring signatures are exact regardless of partitioning."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from returnscope.llm import sieve
from tests.comparison import assert_same_rows

SCHEMA = "signature long, doc_id long, anchor int"


def test_filters_to_recurring_signatures_and_attaches_first_occurrence(spark):
    rng = np.random.default_rng(3)
    # Signature 7 is a hot key in the first block and occurs only once in the last.
    signatures = [7] * 150 + rng.integers(-400, 0, 450).tolist() + [7]
    doc_ids = (rng.integers(-20, 20, len(signatures)) * 2**58).tolist()
    rows = list(zip(signatures, doc_ids, range(len(signatures))))
    occurrences_by_signature = defaultdict(list)
    for signature, *occurrence in rows:
        occurrences_by_signature[signature].append(occurrence)
    expected = [
        (
            signature,
            *occurrence,
            *min(occurrences),
            len(occurrences),
            max(occurrences)[0],
        )
        for signature, occurrences in occurrences_by_signature.items()
        for occurrence in occurrences
        if len(occurrences) > 1 or occurrence[1] % 10 == 0
    ]

    occurrences_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), SCHEMA
    )
    max_aggregations = {"latest": lambda records: records["doc_id"]}
    with sieve.recurring(
        occurrences_df,
        iter,
        SCHEMA,
        16,
        max_aggregations,
        lambda records: records["anchor"] % 10 == 0,
    ) as recurring_df:
        aggregate_columns = ("source_id", "at", "n_holders", "latest")
        assert_same_rows(
            recurring_df.select(*occurrences_df.columns, *aggregate_columns), expected
        )


def test_hot_signature_does_not_skew_shards():
    block = pa.table(
        {"signature": np.append(np.zeros(9000, np.int64), np.arange(1000))}
    )
    record_dtype = np.dtype([("signature", np.int64), ("is_spread", bool)])
    shard_buffers = sieve._pack_records_by_shard(block, record_dtype, 10)[
        "records"
    ].to_pylist()
    shard_sizes = [len(buffer) // record_dtype.itemsize for buffer in shard_buffers]
    assert sum(shard_sizes) == 10_000 and max(shard_sizes) < 1200
