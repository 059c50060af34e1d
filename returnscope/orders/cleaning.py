"""Clean and deduplicate raw labelled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.sources.tables import read_labeled_orders

# Maps source column names to their names in the clean table.
COLUMN_RENAMES = {
    "total_sales": "order_value",
    "total_quantity": "quantity",
    "average_discount": "discount",
}
AMOUNT_COLUMNS = ("order_value", "quantity", "discount", "max_discount")


def clean(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """Rename columns and deduplicate to one row per order, leaving values unchanged.

    The source has one identical row per returned line of an order. If ``columns`` are given, only
    they and ``order_id`` are selected, so that no other column is read or shuffled.
    """
    renamed = raw_orders.withColumnsRenamed(COLUMN_RENAMES)
    return (renamed.select("order_id", *columns) if columns else renamed).distinct()


def require_labels(raw_orders: DataFrame) -> DataFrame:
    """Add a lazy check that fails the consuming job if an order has a null label."""
    error_message = F.concat_ws(" ", F.lit("Order without a label:"), "order_id")
    return raw_orders.withColumn(
        "returned", F.coalesce("returned", F.raise_error(error_message))
    )


def read_clean_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the labelled orders from ``data_dir`` and apply ``clean``."""
    return clean(read_labeled_orders(spark, data_dir), *columns)
