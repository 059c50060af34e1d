"""Column profiling: null counts, distinct counts and quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.operators.reshape import (
    unpivot_columns,
    alias_columns,
    create_literal_dataframe,
)
from returnscope.operators.running_totals import number_rows, running_totals
from returnscope.runtime.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``value`` in one scan and one shuffle.

    Every column gets a null ``value`` row, possibly with count 0, so reports include all columns.
    """
    dtypes = dict(df.dtypes)
    # Adding zero normalises -0.0 to 0.0; the two would differ when cast to string.
    values = {
        name: (F.col(name) + 0.0 if dtypes[name] == "double" else F.col(name)).cast(
            value_type
        )
        for name in columns
    }
    long_df = unpivot_columns(df, values, "column_name", "value").withColumn(
        "n_rows", F.lit(1)
    )
    defaults = [{"column_name": name, "n_rows": 0} for name in columns]
    defaults_df = create_literal_dataframe(
        df.sparkSession, defaults, "column_name string, n_rows int"
    )
    return (
        long_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count and exact distinct count of each column."""
    null_count = F.when(F.col("value").isNull(), F.col("n_rows"))
    return (
        value_counts(df, df.columns, "string")
        .groupBy("column_name")
        .agg(F.sum(null_count).alias("n_missing"), F.count("value").alias("n_distinct"))
        .withColumn("is_constant", F.col("n_distinct") <= 1)
    )


def sorted_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null ``value_counts`` of string columns, with ``value_no`` in code point order."""
    counts = value_counts(df, columns, "string").filter(F.col("value").isNotNull())
    return number_rows(
        materialize(counts), ["column_name"], [F.col("value")], "value_no"
    )


def describe_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles of numeric columns.

    Spark's exact ``percentile`` holds all of a column's values in one task. This ranks the
    distinct values in parallel instead and interpolates between those adjacent to each quartile.
    """
    value = F.col("value")
    weight = F.col("weight")
    n_values = F.col("n_values")
    counts = value_counts(df, columns, "double").withColumn(
        "weight", F.when(value.isNotNull(), F.col("n_rows"))
    )
    ranked = running_totals(
        materialize(counts),
        ["column_name"],
        [value],
        sums={"n_below": weight},
        totals={"n_values": weight, "value_sum": value * weight},
    )
    mean = F.try_divide("value_sum", n_values)
    sum_of_squares = F.sum(weight * (value - mean) ** 2)
    return ranked.groupBy("column_name", "n_values").agg(
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, n_values - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *alias_columns(
            {
                name: _interpolate_at_position((n_values - 1) * q)
                for name, q in QUARTILES.items()
            }
        ),
        F.max(value).alias("max_value"),
    )


def describe_approx(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per group and numeric column."""
    values = {name: F.col(name).cast("double") for name in columns}
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    return (
        unpivot_columns(df, values, "column_name", "value", keep=[group_col])
        .groupBy(group_col, "column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def _interpolate_at_position(position: Column) -> Column:
    """Build an aggregate that interpolates sorted values at a fractional, 0-based ``position``."""
    lower, upper = (
        F.max(F.when(F.col("n_below") <= index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
