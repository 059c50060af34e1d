"""Corpus table readers and the document expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm.shuffles import stored
from returnscope.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality bigint"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Explode duplicate rows in batches of this many copies to bound array sizes.
COPIES_PER_BATCH = 2**16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with its declared schema."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(spark, data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which marks the ``quality`` of some documents as 0 or 1."""
    return spark.read.schema(LABELS_SCHEMA).parquet(
        table_path(spark, data_dir, "labels")
    )


def resolve_tokenizer_path(name: str) -> str:
    """Resolve ``name`` against ``$TOKENIZER_DIR``, leaving absolute paths unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def sanitized_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, or an empty string if it is null."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or duplicate ids.

    Keys sort by id, nulls last. Duplicate rows have the same key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` is 1; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, adding a 1-based ``copy`` index."""
    batch_starts = F.sequence(F.lit(1), "n_rows", F.lit(COPIES_PER_BATCH))
    batch = F.sequence("copy", F.least(F.col("copy") + COPIES_PER_BATCH - 1, "n_rows"))
    return df.withColumn("copy", F.explode(batch_starts)).withColumn(
        "copy", F.explode(batch)
    )


def filter_documents(docs: DataFrame, decisions: DataFrame, keep_col: str) -> DataFrame:
    """Keep one unchanged row of ``docs`` per ``key`` with ``keep_col`` true in any of its ``decisions``.

    Every row must have a decision. Only the keys with rows to drop are materialized and joined to
    the texts, which avoids shuffling the texts as long as Spark can broadcast those keys.
    """
    by_key = decisions.groupBy("key").agg(
        F.max(keep_col).alias("stays"), F.count("*").alias("n_rows")
    )
    affected_keys = stored(by_key.filter("NOT stays OR n_rows > 1").drop("n_rows"))
    retained_docs = key_documents(docs).join(affected_keys, "key", "left_anti")
    if not (duplicate_keys := affected_keys.filter("stays")).isEmpty():
        retained_docs = retained_docs.union(
            key_documents(docs)
            .join(duplicate_keys, "key", "left_semi")
            .dropDuplicates(["key"])
        )
    return retained_docs.select("row.*")


def join_results(docs: DataFrame, results: DataFrame, result_col: str) -> DataFrame:
    """Left-join the array ``result_col`` from ``results`` to ``docs`` on ``key``, defaulting to empty."""
    joined = key_documents(docs.drop(result_col)).join(results, "key", "left")
    return joined.select("row.*", F.coalesce(result_col, F.array()).alias(result_col))
