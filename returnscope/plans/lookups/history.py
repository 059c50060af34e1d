"""Point-in-time customer history lookups, using only orders strictly before the as-of date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import days_since, order_sort_keys
from returnscope.functions.rates import (
    MARKET_PRIOR,
    ratio_or_zero,
    smoothed_rate,
    format_yes_no,
)
from returnscope.functions.text import empty_to_null
from returnscope.jobs import job
from returnscope.operators.asof import all_events, latest_events, with_totals_before
from returnscope.operators.running_totals import number_rows
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.database import label_orders, mean_discount, read_shop_orders
from returnscope.orders.history import (
    EVENT_COLUMNS,
    HISTORY_COLUMNS,
    to_order_events,
    with_history_as_of,
    with_shop_history,
)
from returnscope.runtime.scratch import materialize
from returnscope.sources.tables import read_table

LISTED_COLUMNS = (
    "order_date",
    "region",
    "segment",
    "order_value",
    "quantity",
    "discount",
)


@job
def asof_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history features used for scoring, as of each lookup's date.

    If the customer ID or date is missing, or the customer is unknown, the features are null and
    ``status`` gives the reason.
    """
    lookups = read_table(spark, data_dir, "history_lookups")
    events = to_order_events(read_clean_orders(spark, data_dir, *EVENT_COLUMNS))
    is_key_missing = (
        empty_to_null(F.col("customer_id")).isNull() | F.col("as_of").isNull()
    )
    status = F.when(is_key_missing, "missing_key").when(F.col("is_known"), "ok")
    return (
        with_history_as_of(lookups, events, "as_of")
        .withColumn("status", status.otherwise("unknown_customer"))
        .select(
            "lookup_id",
            "status",
            *(
                F.when(F.col("status") == "ok", F.col(name)).alias(name)
                for name in HISTORY_COLUMNS
            ),
        )
    )


@job
def asof_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all of the customer's prior orders, oldest first, for lookups with ``with_rows`` set."""
    lookups = read_table(spark, data_dir, "history_lookups").filter("with_rows")
    orders = read_clean_orders(
        spark, data_dir, "customer_id", *LISTED_COLUMNS, "returned"
    )
    lookup_counts, numbered_orders = _assign_sequence_numbers(
        lookups, orders.filter(F.col("customer_id") != "")
    )
    return all_events(
        lookup_counts, numbered_orders, "customer_id", "row_no", "n_earlier"
    ).select(
        "lookup_id",
        "row_no",
        "order_id",
        *LISTED_COLUMNS,
        format_yes_no("returned").alias("returned"),
    )


@job
def asof_recent_orders(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the customer's latest database orders before each lookup date, with order details.

    Only the requested customers' orders are ranked, and only the selected orders are aggregated.
    """
    lookups = read_table(spark, data_dir, "history_lookups")
    customer_ids = materialize(lookups.select("customer_id").distinct())
    headers = read_table(spark, data_dir, "shop_orders").join(
        customer_ids, "customer_id", "left_semi"
    )
    orders = materialize(headers.select("order_id", "customer_id", "order_date"))
    lookup_counts, numbered_orders = _assign_sequence_numbers(lookups, orders)
    latest = latest_events(
        lookup_counts, numbered_orders, "customer_id", "row_no", "n_earlier", count
    )
    rank = (F.col("n_earlier") - F.col("row_no") + 1).cast("int").alias("rank_no")
    recent_orders = materialize(
        latest.select("lookup_id", rank, "order_id", "order_date")
    )

    order_ids = materialize(recent_orders.select("order_id").distinct())
    return recent_orders.join(
        materialize(get_order_details(spark, data_dir, order_ids)), "order_id"
    ).select(
        *recent_orders.columns,
        "sales",
        "quantity",
        "discount",
        F.coalesce("categories", F.array()).alias("categories"),
        format_yes_no("returned").alias("returned"),
    )


@job
def asof_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed customer and market return rates from the database for each lookup."""
    lookups = read_table(spark, data_dir, "history_lookups")
    items = read_table(spark, data_dir, "order_items")
    sales = items.groupBy("order_id").agg(F.sum("sales").alias("sales"))
    orders = read_shop_orders(spark, data_dir).join(sales, "order_id", "left")
    return with_shop_history(lookups, orders, "as_of", "sales").select(
        "lookup_id",
        F.col("n_orders").alias("historical_orders"),
        F.col("n_returns").alias("historical_returns"),
        smoothed_rate("n_returns", "n_orders").alias("customer_rate"),
        ratio_or_zero(F.col("sales").cast("double"), "n_orders").alias(
            "avg_order_value"
        ),
        days_since("last_date", "as_of").alias("days_since_previous_order"),
        "market_orders",
        "market_returns",
        smoothed_rate("market_returns", "market_orders", MARKET_PRIOR).alias(
            "market_rate"
        ),
        smoothed_rate("market_returns", "market_orders").alias("market_rate_training"),
    )


def get_order_details(
    spark: SparkSession, data_dir: str, order_ids: DataFrame
) -> DataFrame:
    """Return totals, categories and labels for ``order_ids``, which must exist and be distinct."""
    # The collect_set size is bounded by the product catalogue, regardless of the line item count.
    order_totals = (
        read_table(spark, data_dir, "order_items")
        .join(order_ids, "order_id", "left_semi")
        .join(read_table(spark, data_dir, "shop_products"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("sales").cast("double").alias("sales"),
            F.sum("quantity").alias("quantity"),
            mean_discount().alias("discount"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
    )
    returns = read_table(spark, data_dir, "order_returns")
    return label_orders(order_ids.join(order_totals, "order_id", "left"), returns)


def _assign_sequence_numbers(
    lookups: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return lookups with their prior order count (``n_earlier``) and orders with their ``row_no``.

    A lookup's history is exactly its customer's orders with ``row_no`` from 1 to ``n_earlier``.
    """
    valid_orders = orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    events = valid_orders.withColumns(
        {"as_of": F.col("order_date"), "n_earlier": F.lit(1)}
    )
    lookup_keys = lookups.select("lookup_id", "customer_id", "as_of")
    lookup_counts = with_totals_before(
        lookup_keys, events, "customer_id", "as_of", ["n_earlier"]
    )
    return lookup_counts, number_rows(
        valid_orders, ["customer_id"], order_sort_keys(), "row_no"
    )
