"""Reshape DataFrames: unpivot, union, and nest rows as report fields."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.literals import array_literal


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in ``columns`` with its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    variable_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format so that a single aggregation can cover them all."""
    wide_df = df.select(*keep, *alias_columns(columns))
    return wide_df.unpivot(list(keep), None, variable_col, value_col)


def as_scalar_struct(df: DataFrame) -> Column:
    """Convert a single-row report to a scalar struct for a document; null if it is empty."""
    return df.select(F.struct(*df.columns)).scalar()


def document(spark: SparkSession, **fields: Column) -> DataFrame:
    """Build a single-row DataFrame of nested reports to be written as a JSON document."""
    return spark.range(1, numPartitions=1).select(*alias_columns(fields))


def create_literal_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python records without starting Python workers."""
    rows = F.inline(array_literal(records, f"array<struct<{schema}>>"))
    return spark.range(1, numPartitions=1).select(rows)
