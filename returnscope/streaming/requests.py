"""Streaming jobs that score and count requests. Labelled orders are read once at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.models.serving import score_requests
from returnscope.orders import intake
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.history import EVENT_COLUMNS, TOTALS, to_order_events
from returnscope.plans.modeling.training import serving_model
from returnscope.plans.scoring.requests import known_customers
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import materialize, staged
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.requests import parse_requests
from returnscope.sources.tables import read_labeled_orders, stream_table
from returnscope.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    process_stream,
)

SECONDS_PER_HOUR = 3600


@job
def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "logistic",
    history_buckets: int = 32,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming request exactly once with the saved model.

    ``model`` is resolved as in ``score_requests_batch``, before the stream starts. History is hash
    partitioned by customer into ``history_buckets`` partitions, and each micro-batch reads only the
    partitions of its customers, so set it to several times the number of customers per batch.
    Appends to ``live_request_scores`` and ``live_rejected_requests``.
    """
    warehouse = Warehouse(spark, output_dir)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(history_buckets)).alias("bucket")
    daily_totals = (
        to_order_events(read_clean_orders(spark, data_dir, *EVENT_COLUMNS))
        .groupBy(bucket, "customer_id", "order_date")
        .agg(*(F.sum(name).alias(name) for name in TOTALS))
    )
    saved_model, history = run_concurrently(
        spark,
        lambda: serving_model(spark, data_dir, warehouse, model),
        lambda: materialize(daily_totals.hint("rebalance", "bucket"), ["bucket"]),
    )

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        batch_customers = requests.select("customer_id").distinct()
        batch_buckets = [
            row.bucket for row in requests.select(bucket).distinct().collect()
        ]
        pruned_history = history.filter(F.col("bucket").isin(batch_buckets))
        customer_history = pruned_history.join(
            batch_customers, "customer_id", "left_semi"
        )
        with staged(
            spark, score_requests(saved_model, requests, customer_history)
        ) as scores:
            rejected = intake.rejected(scores.join(requests, "request_id"))
            run_concurrently(
                spark,
                lambda: warehouse.append("live_request_scores", scores, batch_id),
                lambda: warehouse.append("live_rejected_requests", rejected, batch_id),
            )

    deliveries = stream_table(spark, data_dir, "score_requests", files_per_batch)
    new_requests = parse_requests(
        deduplicate_stream(deliveries.drop("received_at"), "request_id")
    )
    return process_stream(
        new_requests, warehouse, "live_request_scores", score_batch, every
    )


@job
def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count deliveries and distinct requests per UTC hour and status in ``request_counts``."""
    warehouse = Warehouse(spark, output_dir)
    customers = known_customers(read_labeled_orders(spark, data_dir))
    group_cols = ["hour_start", "status"]
    count_cols = ["n_deliveries", "n_requests"]
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        if warehouse.last_batch("request_counts") == batch_id:
            return
        requests = batch.groupBy("request_id").agg(
            F.max("request").alias("request"), *sums
        )
        df = intake.with_status(requests.select("request.*", *count_cols), customers)
        if warehouse.has("request_counts"):
            df = df.select(*group_cols, *count_cols).unionByName(
                warehouse.read("request_counts")
            )
        warehouse.write(
            "request_counts", df.groupBy(*group_cols).agg(*sums), batch=batch_id
        )

    # Truncate epoch seconds to get UTC hours regardless of the session time zone.
    hour = F.floor(F.unix_seconds("received_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    request = F.struct(
        F.timestamp_seconds(hour).alias("hour_start"), *intake.STATUS_SOURCES
    )
    deliveries = stream_table(spark, data_dir, "score_requests", files_per_batch)
    parsed_deliveries = parse_requests(deliveries).select(
        "request_id", request.alias("request"), F.lit(1).alias("n_deliveries")
    )
    # Deduplication emits an id in the same micro-batch as its first delivery, so the two rows
    # are aggregated together.
    new_ids = deduplicate_stream(deliveries.select("request_id"), "request_id")
    events = parsed_deliveries.unionByName(
        new_ids.withColumn("n_requests", F.lit(1)), allowMissingColumns=True
    )
    return process_stream(events, warehouse, "request_counts", update_counts, every)
