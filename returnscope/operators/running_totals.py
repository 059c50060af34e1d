"""Running totals and row numbers over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.operators.slicing import SlicePlan, plan_slices

Measures = Mapping[str, Column]

_SLICE_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Measures,
    maxima: Measures | None = None,
    totals: Measures | None = None,
) -> DataFrame:
    """Add running aggregates over each group's preceding rows, excluding the current row.

    ``order_by`` holds ascending sort keys that uniquely identify a row within its group. ``sums``
    (initially 0) and ``maxima`` (initially null) cover the preceding rows; ``totals`` sum the whole
    group. Without ``keys``, all rows form one group.

    A plain window would send a whole group to one task. Instead, skewed groups are split into
    slices, the window runs within each, and one offset row per slice accounts for the other slices.
    The rows are shuffled once. On large sources, calling this triggers a sampling job, so
    materialize ``df`` first if it is expensive to compute.
    """
    maxima, totals = maxima or {}, totals or {}
    slice_plan = plan_slices(df, keys, order_by)
    if slice_plan is None:
        return df.withColumns(_window_aggregates(keys, order_by, sums, maxima, totals))

    sliced = slice_plan.assign(df, _SLICE_COLUMN)
    windowed = sliced.withColumns(
        _window_aggregates([_SLICE_COLUMN, *keys], order_by, sums, maxima, totals)
    )
    # Safe to broadcast at any input size: one row per slice, and the sample bounds the slice count.
    offsets = F.broadcast(_carried(sliced, slice_plan, sums, maxima, totals))
    offset = F.col("_carried")
    return (
        windowed.join(offsets, _SLICE_COLUMN, "left")
        .withColumns({name: F.col(name) + offset[name] for name in [*sums, *totals]})
        .withColumns({name: F.greatest(name, offset[name]) for name in maxima})
        .drop(_SLICE_COLUMN, "_carried")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, without gaps, as a bigint column."""
    numbered = running_totals(df, keys, order_by, sums={output_col: F.lit(1)})
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def _window_aggregates(
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Measures,
    maxima: Measures,
    totals: Measures,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        **{
            name: F.zeroifnull(F.sum(value).over(preceding))
            for name, value in sums.items()
        },
        **{name: F.max(value).over(preceding) for name, value in maxima.items()},
        **{
            name: F.zeroifnull(F.sum(value).over(unbounded))
            for name, value in totals.items()
        },
    }


def _carried(
    sliced: DataFrame,
    slice_plan: SlicePlan,
    sums: Measures,
    maxima: Measures,
    totals: Measures,
) -> DataFrame:
    """Compute each slice's offsets: what its group's other slices contribute to each measure."""
    per_slice = sliced.groupBy(_SLICE_COLUMN).agg(
        *(
            F.zeroifnull(F.sum(value)).alias(name)
            for name, value in {**sums, **totals}.items()
        ),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    measure_cols = (
        {name: F.col(name) for name in measures} for measures in (sums, maxima, totals)
    )
    offsets = _window_aggregates(["_run"], [F.col(_SLICE_COLUMN)], *measure_cols)
    offsets.update({name: offsets[name] - F.col(name) for name in totals})
    offset_struct = F.struct(*(value.alias(name) for name, value in offsets.items()))
    return per_slice.withColumn("_run", slice_plan.run_of(_SLICE_COLUMN)).select(
        _SLICE_COLUMN, offset_struct.alias("_carried")
    )
