"""Load and audit CSV exports from a secondary source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.operators.reshape import unpivot_columns
from returnscope.orders.database import HEADER_COLUMNS, label_orders
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import materialize, staged
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources import exports
from returnscope.sources.tables import read_table


@job
def read_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order exports with varying headers into one typed table of line items.

    Writes valid records to ``exported_orders`` and malformed records to
    ``exported_orders_quarantine``.
    """
    files = read_table(spark, data_dir, "export_files")
    return load_files(files, "orders", Warehouse(spark, output_dir))


@job
def read_return_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load return exports with varying headers into one table of returned line items.

    Writes valid records to ``exported_returns`` and malformed records to
    ``exported_returns_quarantine``.
    """
    files = read_table(spark, data_dir, "export_files")
    return load_files(files, "returns", Warehouse(spark, output_dir))


@job
def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header variant in the export files to detect schema drift."""
    headers = exports.extract_header_fields(read_table(spark, data_dir, "export_files"))
    return headers.groupBy("kind", "raw_header", "column_name").agg(
        F.count("*").alias("n_files")
    )


@job
def source_overlap_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether the return and order exports overlap enough to label the orders.

    Writes the single-row result to the JSON report ``source_overlap``.
    """
    audit = measure_overlap(read_table(spark, data_dir, "export_files"))
    return Warehouse(spark, output_dir).write_json("source_overlap", audit)


@job
def label_export_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    orders_dir: str | None = None,
    returns_dir: str | None = None,
) -> DataFrame:
    """Build labelled orders from directories of order and return CSV exports.

    The directories default to ``orders`` and ``returns`` under ``data_dir``. Redelivered order
    files are deduplicated. Writes ``source_overlap``, ``exported_orders_quarantine``,
    ``exported_returns_quarantine`` and ``labeled_exports``. If no order matches a return, the
    sources are treated as unrelated: all labels are null and ``labeled_exports`` is not written.
    """
    warehouse = Warehouse(spark, output_dir)
    order_files, return_files = (
        exports.read_export_folder(spark, folder or f"{data_dir}/{kind}", kind)
        for kind, folder in {"orders": orders_dir, "returns": returns_dir}.items()
    )
    overlap = measure_overlap(order_files.unionByName(return_files))
    line_items, returns, _ = run_concurrently(
        spark,
        lambda: load_files(exports.deduplicate_files(order_files), "orders", warehouse),
        lambda: load_files(return_files, "returns", warehouse),
        lambda: warehouse.write_json("source_overlap", overlap),
    )
    labeled = materialize(
        label_orders(_aggregate_orders(line_items), returns).drop("n_return_rows")
    )
    if labeled.filter("returned = 1").isEmpty():
        return labeled.withColumn("returned", F.lit(None).cast("int"))
    return warehouse.write("labeled_exports", labeled)


def measure_overlap(files: DataFrame) -> DataFrame:
    """Return one row counting the records, distinct IDs and shared IDs in order and return files."""
    columns = ["order_id", "country"]
    records = exports.parse_text_records(files, columns)
    value_columns = {name: F.col(name) for name in columns}
    kind_if_complete = F.when(F.col("is_complete"), F.col("kind"))
    value_counts = (
        unpivot_columns(
            records, value_columns, "column_name", "value", keep=["kind", "is_complete"]
        )
        .groupBy("column_name", "value")
        .agg(
            *(
                F.count_if(kind_if_complete == kind).alias(kind)
                for kind in ("orders", "returns")
            )
        )
    )
    is_id, is_country = (F.col("column_name") == name for name in columns)
    value = F.col("value")
    order_count = F.col("orders")
    return_count = F.col("returns")
    in_orders, in_returns = (
        value.isNotNull() & (count > 0) for count in (order_count, return_count)
    )
    audit = value_counts.agg(
        F.sum(F.when(is_id, order_count)).alias("n_line_items"),
        F.count_if(is_id & in_orders).alias("n_unique_orders"),
        F.count_if(is_country & in_orders).alias("n_countries"),
        F.sum(F.when(is_country & (value == "India"), order_count)).alias(
            "n_india_line_items"
        ),
        F.sum(F.when(is_id, return_count)).alias("n_return_rows"),
        F.count_if(is_id & in_returns).alias("n_return_orders"),
        F.count_if(is_id & in_orders & in_returns).alias("n_overlap"),
    )
    return audit.fillna(0)


def load_files(files: DataFrame, kind: str, warehouse: Warehouse) -> DataFrame:
    """Parse export ``files`` of one kind once, write valid records and quarantine the rest."""
    table = f"exported_{kind}"
    with staged(warehouse.spark, exports.parse_typed_records(files, kind)) as records:
        valid_records, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(table, exports.get_valid_records(records)),
            lambda: warehouse.write(
                f"{table}_quarantine", exports.get_rejected_records(records)
            ),
        )
    return valid_records


def _aggregate_orders(line_items: DataFrame) -> DataFrame:
    """Aggregate line items by order ID, taking the header columns from the first line item."""
    first_header = F.min_by(
        F.struct(*HEADER_COLUMNS), F.struct("file_name", "record_no")
    )
    orders = (
        line_items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            first_header.alias("header"),
            F.sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.avg("discount").alias("average_discount"),
            F.max("discount").alias("max_discount"),
            F.count("*").alias("number_of_products"),
            F.count_distinct("category").alias("number_of_categories"),
        )
    )
    return orders.select(
        "order_id", "header.*", *orders.drop("order_id", "header").columns
    )
