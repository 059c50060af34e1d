"""Keep per-task memory usage bounded as tables grow."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from returnscope.operators.reshape import union_all

ROWS_PER_TASK = 500_000


def estimate_task_count(*dfs: DataFrame) -> int:
    """Return a task count that uses every core and averages at most ``ROWS_PER_TASK`` rows each."""
    n_rows = union_all(df.select() for df in dfs).count()
    n_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / ROWS_PER_TASK), n_cores)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` within each Arrow batch to reduce hot-key skew before a shuffle.

    Spark's own partial aggregation does the same, but holds every distinct row of a file split.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
