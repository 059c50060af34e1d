"""Streaming jobs that update customer history and order labels as orders and returns arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.rates import return_counts, return_rate, smoothed_rate
from returnscope.jobs import job
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.tables import stream_table
from returnscope.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    upsert_stream,
)


@job
def stream_customer_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert per-customer order and return aggregates into the ``customer_state`` table."""
    warehouse = Warehouse(spark, output_dir)
    orders = stream_table(spark, data_dir, "labeled_orders", files_per_batch).select(
        "order_id", "customer_id", "order_date", "total_sales", "returned"
    )
    totals = (
        deduplicate_stream(orders, "order_id")
        .groupBy("customer_id")
        .agg(
            *return_counts(),
            return_rate(),
            F.zeroifnull(F.avg("total_sales")).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    state = totals.select(
        "customer_id",
        "n_orders",
        "n_returns",
        "return_rate",
        smoothed_rate("n_returns", "n_orders").alias("smoothed_return_rate"),
        "avg_order_value",
        "first_order_date",
        "last_order_date",
    )
    return upsert_stream(state, warehouse, "customer_state", "customer_id", every)


@job
def stream_order_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert labels into ``live_order_labels``, handling out-of-order orders and returns.

    The two streams are unioned and aggregated by order id instead of joined. A return that arrives
    before its order is held as a count in the aggregation state, and multiple returns for one order
    never produce duplicate rows.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = stream_table(spark, data_dir, "shop_orders", files_per_batch).select(
        "order_id", "customer_id", "order_date", F.lit(True).alias("is_order")
    )
    returns = stream_table(spark, data_dir, "order_returns", files_per_batch).select(
        "order_id", F.lit(False).alias("is_order")
    )
    is_return = ~F.col("is_order")
    labels = (
        orders.unionByName(returns.dropna(), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("order_date").alias("order_date"),
            F.count_if(is_return).alias("n_return_rows"),
            F.bool_or(is_return).cast("int").alias("returned"),
            F.bool_or("is_order").alias("has_arrived"),
        )
        .filter("has_arrived")
        .drop("has_arrived")
    )
    return upsert_stream(labels, warehouse, "live_order_labels", "order_id", every)
