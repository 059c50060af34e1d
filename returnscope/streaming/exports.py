"""Ingest order export files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources import exports
from returnscope.sources.tables import stream_table
from returnscope.streaming.runner import FILES_PER_BATCH, process_stream


@job
def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each order export file exactly once, and record per-file load statistics in a ledger.

    Appends to ``ingested_lines``, ``ingest_quarantine`` and ``ingest_ledger``. A file is added to
    the ledger only after its records are committed.
    """
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = exports.get_valid_records(batch_df)
        rejected_df = exports.get_rejected_records(batch_df)
        run_concurrently(
            spark,
            lambda: warehouse.append("ingested_lines", valid_df, batch_id),
            lambda: warehouse.append("ingest_quarantine", rejected_df, batch_id),
        )
        warehouse.append("ingest_ledger", _summarize_by_file(batch_df), batch_id)

    files_df = stream_table(spark, data_dir, "export_files", files_per_batch)
    records_df = exports.parse_typed_records(files_df, "orders")
    return process_stream(records_df, warehouse, "ingest_ledger", process_batch, every)


def _summarize_by_file(records_df: DataFrame) -> DataFrame:
    is_valid = exports.is_valid_record()
    order_date = F.when(is_valid, F.col("order_date"))
    return records_df.groupBy("file_name").agg(
        F.count_if(is_valid).alias("n_loaded"),
        F.count("reason").alias("n_rejected"),
        F.sum(F.when(is_valid, F.col("sales"))).alias("total_sales"),
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
    )
