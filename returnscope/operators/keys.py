"""Derive, compare and validate keys. Every operator pre-aggregates by key before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the lowest ``order_by`` value."""
    value_columns = [name for name in rows.columns if name != key]
    first_row = F.min_by(F.struct(*value_columns), order_by).alias("_first")
    return rows.groupBy(key).agg(first_row).select(key, "_first.*")


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``child`` keys missing from ``parent``, including null, with an ``n_rows`` count."""
    key_counts = child.groupBy(key).agg(F.count("*").alias("n_rows"))
    return key_counts.join(parent.select(key), key, "left_anti")


def require_unique(rows: DataFrame, key: str, table: str) -> None:
    """Raise ``ValueError`` unless ``key`` is unique and non-null in ``rows``."""
    invalid_keys = (
        rows.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    )
    n_invalid, example = invalid_keys.agg(F.count("*"), F.min(key)).first()
    if n_invalid:
        raise ValueError(
            f"{table}.{key} is not a primary key: {example!r} is one of {n_invalid} bad value(s)"
        )


def fingerprint(*columns: str) -> Column:
    """Return an aggregate checksum of ``columns``, independent of row order and partitioning."""
    hashes = F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)")
    return F.concat_ws("_", F.count("*"), F.sum(hashes))
