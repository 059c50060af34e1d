"""Read the input tables. Each is a Parquet file or folder ``<data_dir>/<table>.parquet``.

The sheets and the labeled orders come from upstream systems, and may be ``<table>.csv`` instead.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from returnscope.runtime import files
from returnscope.sources.csv_files import read_csv
from returnscope.sources.schemas import (
    SCHEMAS,
    SHEET_DEFAULTS,
    declared_name,
    get_schema,
)


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table``, raising if it does not exist."""
    path = f"{data_dir}/{table}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Input table '{table}' is missing: nothing at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a fixed-schema table using its declared schema."""
    return spark.read.schema(get_schema(table)).parquet(
        table_path(spark, data_dir, table)
    )


def read_with_merged_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table, merging the schemas of all its Parquet files."""
    return spark.read.parquet(table_path(spark, data_dir, table), mergeSchema=True)


def read_sheet(spark: SparkSession, data_dir: str, sheet: str) -> DataFrame:
    """Read a workbook sheet with its declared schema, using defaults for missing optional columns.

    The files of a CSV sheet must all have the same header.
    """
    if path := _find_csv_path(spark, data_dir, sheet):
        return conform_to_schema(read_csv(spark, path), sheet, SHEET_DEFAULTS)
    return _read_normalized_parquet(spark, data_dir, sheet, SHEET_DEFAULTS)


def read_labeled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labeled orders, including duplicates; a type mismatch fails the job."""
    if path := _find_csv_path(spark, data_dir, "labeled_orders"):
        return read_labeled_csv(spark, path)
    return _read_normalized_parquet(spark, data_dir, "labeled_orders", {})


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labeled orders from a CSV file or folder; a malformed record fails the job."""
    return read_csv(spark, path, get_schema("labeled_orders"))


def conform_to_schema(
    df: DataFrame, table: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Normalize the column names of ``df`` and cast its strings to the schema of ``table``."""
    positions = _find_column_positions(df.columns, table, defaults)
    exprs = {
        name: F.col(f"column_{matches[0]}") if matches else F.lit(defaults[name])
        for name, matches in positions.items()
    }
    return _rename_by_position(df).select(
        *(
            exprs[name].cast(data_type).alias(name)
            for name, data_type in SCHEMAS[table].items()
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    # The file stream source needs a folder or a glob, and only a glob can also match a single file.
    escaped_path = re.sub(
        r"([*?\[\]{}\\])", r"\\\1", table_path(spark, data_dir, table)
    )
    glob_pattern = escaped_path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(get_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def _read_normalized_parquet(
    spark: SparkSession, data_dir: str, table: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Read Parquet files with the declared types, inferring only the source column names.

    Spark's reader applies a field's ``EXISTS_DEFAULT`` only to files that lack the column.
    """
    headers = read_with_merged_schema(spark, data_dir, table).columns
    if not defaults and headers == list(SCHEMAS[table]):
        return read_table(spark, data_dir, table)
    positions, fields, exprs = _find_column_positions(headers, table, defaults), [], []
    for field in StructType.fromDDL(get_schema(table)):
        default, matches = defaults.get(field.name), positions[field.name]
        metadata = {} if default is None else {"EXISTS_DEFAULT": repr(default)}
        alias_cols = [
            F.col(f"column_{len(fields) + index}") for index in range(len(matches))
        ]
        fields += [
            StructField(headers[pos], field.dataType, True, metadata) for pos in matches
        ]
        exprs.append(_coalesce_aliases(alias_cols, F.lit(default)).alias(field.name))
    df = spark.read.schema(StructType(fields)).parquet(
        table_path(spark, data_dir, table)
    )
    return _rename_by_position(df).select(*exprs)


def _coalesce_aliases(alias_cols: list[Column], default: Column) -> Column:
    """Return the first non-default value in ``alias_cols``, falling back to ``default``.

    Aliases that a file does not use are read as ``default``, so this selects the file's own value.
    """
    first, *rest = alias_cols or [default]
    if not rest:
        return first
    return F.when(
        first.eqNullSafe(default), _coalesce_aliases(rest, default)
    ).otherwise(first)


def _find_column_positions(
    headers: Sequence[str], table: str, defaults: Mapping
) -> dict[str, list[int]]:
    """Map declared columns to positions in ``headers``, raising if a required one is missing."""
    names = list(map(declared_name, headers))
    if missing_cols := [
        name for name in SCHEMAS[table] if name not in [*names, *defaults]
    ]:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing_cols)}")
    return {
        name: [pos for pos, col in enumerate(names) if col == name]
        for name in SCHEMAS[table]
    }


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"column_{position}" for position in range(len(df.columns))))


def _find_csv_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    stem = f"{data_dir}/{table}"
    is_csv = not files.exists(spark, f"{stem}.parquet") and files.exists(
        spark, f"{stem}.csv"
    )
    return f"{stem}.csv" if is_csv else None
