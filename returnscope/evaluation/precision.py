"""Exact average precision for imbalanced data with few positives (returned orders).

Precision is only evaluated at the scores of positives, so the negatives between two such scores
are pre-aggregated in sorted blocks. Only the aggregated rows are then ranked.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.evaluation.metrics import average_precision
from returnscope.operators.running_totals import running_totals
from returnscope.runtime.scratch import materialize

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These control roughly how many scores a task sorts at a time.
ROWS_PER_RANGE, BATCHES_PER_BLOCK = 250_000, 50

# Range boundaries only affect load balancing, so a small sample per range is enough.
SAMPLES_PER_RANGE = 100

_COUNT_COLUMNS = ("place", "pos", "neg")


def average_precision_by_key(scored: DataFrame, key: str) -> DataFrame:
    """Compute ``n_scored`` and ``pr_auc`` per ``key`` from stored scores, matching ``evaluate``."""
    pos, neg = F.col("pos"), F.col("neg")
    counts = materialize(merge_class_counts(scored, key))
    ranked = running_totals(
        counts, [key], [F.col("place")], {"pos_above": pos, "neg_above": neg}
    )
    return ranked.groupBy(key).agg(
        F.sum(pos + neg).alias("n_scored"), average_precision()
    )


def merge_class_counts(scored: DataFrame, key: str) -> DataFrame:
    """Sum ``pos`` and ``neg`` per ``key`` over each interval (previous ``place``, ``place``].

    The sort key ``place`` is the negated score. Rows are emitted only for the scores of positives
    and for the last score in each range.
    """
    sort_key = F.coalesce(-F.col("score"), F.lit(-math.inf)).alias("place")
    is_positive = F.col("returned") == 1
    class_flags = (
        condition.eqNullSafe(True) for condition in (is_positive, ~is_positive)
    )
    rows = scored.select(key, sort_key, *class_flags).toDF("key", *_COUNT_COLUMNS)
    key_field = f"key {dict(scored.dtypes)[key]}"
    blocks = rows.mapInArrow(
        partial(_split_blocks_by_range, _estimate_range_bounds(rows)),
        f"{key_field}, part long, place array<double>, pos array<long>, neg array<long>",
    )
    schema = f"{key_field}, place double, pos long, neg long"
    return (
        blocks.groupBy("key", "part")
        .applyInArrow(_merge_range, schema)
        .toDF(key, *_COUNT_COLUMNS)
    )


def _estimate_range_bounds(rows: DataFrame) -> list[float]:
    max_group_size, n_rows = (
        rows.groupBy("key").count().agg(F.max("count"), F.sum("count")).first()
    )
    n_ranges = math.ceil((max_group_size or 0) / ROWS_PER_RANGE)
    if n_ranges < 2:
        return []
    sample = rows.sample(min(SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0)
    return sample.approxQuantile(
        "place", [k / n_ranges for k in range(1, n_ranges)], 0.1 / n_ranges
    )


def _split_blocks_by_range(
    edges: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_batches in batched(batches, BATCHES_PER_BLOCK):
        block = pa.Table.from_batches(block_batches)
        keys = block["key"].combine_chunks().dictionary_encode(null_encoding="encode")
        key_indices, columns = keys.indices.to_numpy(), [
            block[name].to_numpy() for name in _COUNT_COLUMNS
        ]
        for key_index, key in enumerate(keys.dictionary):
            row_indices = np.flatnonzero(key_indices == key_index)
            counts = _sum_counts_by_position(
                *(column[row_indices] for column in columns)
            )
            range_ids, range_starts = np.unique(
                np.searchsorted(edges, counts[0]), return_index=True
            )
            offsets = pa.array(np.append(range_starts, len(counts[0])), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in counts
            ]
            names = ["key", "part", *_COUNT_COLUMNS]
            yield pa.record_batch(
                [pa.repeat(key, len(range_ids)), range_ids, *list_arrays], names
            )


def _merge_range(blocks: pa.Table) -> pa.Table:
    places, pos, neg = _sum_counts_by_position(
        *(pc.list_flatten(blocks[name]).to_numpy() for name in _COUNT_COLUMNS)
    )
    interval_ends = np.append(np.flatnonzero(pos[:-1]), len(pos) - 1)
    counts = [
        places[interval_ends],
        pos[interval_ends],
        np.diff(np.cumsum(neg)[interval_ends], prepend=0),
    ]
    return pa.table(
        [pa.repeat(blocks["key"][0], len(interval_ends)), *counts],
        ["key", *_COUNT_COLUMNS],
    )


def _sum_counts_by_position(
    places: np.ndarray, *counts: np.ndarray
) -> list[np.ndarray]:
    unique_positions, inverse_indices = np.unique(places, return_inverse=True)
    return [
        unique_positions,
        *(np.bincount(inverse_indices, count).astype(np.int64) for count in counts),
    ]
