"""Range-partition skewed groups into slices, so that a window can run on each in parallel.

A bounded sample identifies the groups that are too large for one task and their slice boundaries.
The boundaries become literals in the query plan, so a row's slice depends only on its own values,
and a task recomputed after executor loss assigns the same slices. The sample only affects load
balance: any boundaries give the same results.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from returnscope.functions.literals import array_literal
from returnscope.runtime.scratch import cached

# Groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.returnscope.minSliceRows"
MIN_SLICE_ROWS = 25_000

# Sources up to this size cannot overload a task, so sampling is skipped.
SMALL_SOURCE_BYTES = 4 * 2**20

SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 4
SAMPLE_SIZE_RANGE = (20_000, 1_000_000)

# A boundary sorts before, among or after the rows of its group.
_OPENS, _INSIDE, _CLOSES = range(3)


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries in (group, position) order. Slice ``i`` follows the first ``i`` boundaries.

    ``runs[i]`` is the first slice of the group that slice ``i`` belongs to. The slices between two
    split groups hold any number of small groups, and each forms its own run.
    """

    place: Column
    cuts: list[tuple]
    runs: list[int]

    def assign(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add each row's slice id using a binary search, unrolled so that Spark can compile it."""
        position_type = df.select(self.place).schema[0].dataType
        df = df.withColumns({"_place": self.place, slice_col: F.lit(0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            records = [dict(zip(position_type.names, pivot)) for pivot in pivots]
            pivot = F.get(
                array_literal(records, ArrayType(position_type)), F.col(slice_col)
            )
            next_bit = F.when(pivot <= F.col("_place"), 1).otherwise(0)
            df = df.withColumn(slice_col, F.col(slice_col) * 2 + next_bit)
        # The optimizer traces a join key back through projections, which would double the search at
        # every level. It stops at a generator, so explode acts as an optimization barrier.
        return df.withColumn(slice_col, F.explode(F.array(slice_col))).drop("_place")

    def run_of(self, slice_col: str) -> Column:
        """Return the run id, which is shared only by slices of the same split group."""
        return F.get(array_literal(self.runs, "array<int>"), F.col(slice_col))


def plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> SlicePlan | None:
    """Compute group slice boundaries along ``order_by``, or None if every group fits in one task.

    Without ``keys``, all rows form one group and a plan is always returned.
    """
    if keys and _has_small_sources(df):
        return None
    conf = df.sparkSession.conf
    target_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))

    sort_keys = [*map(F.col, keys), F.lit(_INSIDE), *order_by]
    fields = [
        sort_key.alias(f"part_{index}") for index, sort_key in enumerate(sort_keys)
    ]
    min_samples, max_samples = SAMPLE_SIZE_RANGE
    limit = min(max(SAMPLES_PER_SLICE * target_slices, min_samples), max_samples)
    sample = _sample_positions(
        df.select(*fields), min(SAMPLES_PER_SLICE / min_rows, 1.0), limit
    )

    groups = defaultdict(list, {} if keys else {(): []})
    for position in sorted(sample, key=_nulls_first_key):
        groups[position[: len(keys)]].append(tuple(position))

    stride = max(SAMPLES_PER_SLICE, len(sample) // target_slices)
    boundaries, runs = [], [0]
    for group_key, positions in groups.items():
        split_points = positions[stride::stride]
        if split_points or not keys:
            first_slice = len(boundaries) + 1
            boundaries += [(*group_key, _OPENS), *split_points, (*group_key, _CLOSES)]
            runs += [first_slice] * (len(split_points) + 1) + [len(boundaries)]
    return SlicePlan(F.struct(*fields), boundaries, runs) if boundaries else None


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total source size of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def _has_small_sources(df: DataFrame) -> bool:
    broadcast_limit = (
        df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return _estimate_source_bytes(df) <= min(SMALL_SOURCE_BYTES, broadcast_limit)


def _sample_positions(positions: DataFrame, fraction: float, limit: int) -> list[Row]:
    """Sample at most ``limit`` distinct positions in one scan.

    Hash-based sampling lets Spark push the filter down to the scan. Selecting distinct positions
    lets it skip an upstream deduplication and prune the extra columns that it would read.
    """
    normalised_hash = F.xxhash64(*positions.columns) / 2.0**64 + 0.5
    sampled = positions.filter(normalised_hash < fraction).distinct()
    if _estimate_source_bytes(positions) * fraction <= limit:
        return sampled.take(limit)
    with cached(sampled):
        n_sampled = sampled.count()
        subsample_fraction = 1.0 if n_sampled <= limit else 0.9 * limit / n_sampled
        return sampled.filter(normalised_hash < fraction * subsample_fraction).take(
            limit
        )


def _nulls_first_key(place: Row) -> list[tuple]:
    return [(value is not None, value) for value in place]
