"""Return-rate reports on the order database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import year_month
from returnscope.functions.rates import (
    percent,
    return_counts,
    return_rate,
    rounded_percent,
)
from returnscope.jobs import job
from returnscope.models.recipes import PLACEMENT_MODEL
from returnscope.operators.ranking import top_ranked
from returnscope.operators.reshape import create_literal_dataframe
from returnscope.operators.sizing import deduplicate_within_batches, estimate_task_count
from returnscope.orders.database import OrderDatabase, label_orders, read_shop_orders
from returnscope.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_LOG_SIZE = 14


@job
def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate by product category, counting each order once per category."""
    tables = ("shop_orders", "order_items", "order_returns")
    orders, items, returns = (read_table(spark, data_dir, table) for table in tables)
    n_partitions = estimate_task_count(orders, items, returns)
    order_categories = deduplicate_within_batches(
        _read_lines_with_products(spark, data_dir).select("order_id", "category")
    )
    deduplicated = order_categories.repartition(n_partitions, "order_id").distinct()
    matched = deduplicated.join(
        orders.select("order_id").repartition(n_partitions, "order_id"), "order_id"
    )
    # Co-partition the returns, or Spark would reshuffle all order-category pairs into a few large
    # partitions.
    returned_ids = deduplicate_within_batches(returns.select("order_id")).repartition(
        n_partitions, "order_id"
    )
    return _return_share_by_group(
        label_orders(matched, returned_ids), F.col("category")
    )


@job
def rate_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate by market, alongside the overall rate."""
    market_rates = _return_share_by_group(
        read_shop_orders(spark, data_dir), F.col("market")
    )
    overall_rate = market_rates.agg(
        percent(F.sum("returned_orders"), F.sum("total_orders"))
    )
    return market_rates.withColumn("overall_pct", overall_rate.scalar())


@job
def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts and the return rate by month."""
    return _return_share_by_group(
        read_shop_orders(spark, data_dir), year_month().alias("order_month")
    )


@job
def processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean days from order to shipping for returned and non-returned orders."""
    status = F.when(F.col("returned") == 1, "Returned").otherwise("Not Returned")
    days_to_ship = F.datediff("ship_date", "order_date")
    return (
        read_shop_orders(spark, data_dir)
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count(days_to_ship).alias("n_timed"),
            F.avg(days_to_ship).alias("avg_processing_days"),
        )
    )


@job
def high_value_customers(
    spark: SparkSession, data_dir: str, *, min_orders: int = 6, count: int = 10
) -> DataFrame:
    """List the frequent customers with the highest return rates, with their total sales.

    ``naive_orders`` and ``naive_sales`` show the effect of join fan-out on line items and returns.
    """
    order_totals = (
        read_table(spark, data_dir, "order_items")
        .groupBy("order_id")
        .agg(F.count("*").alias("n_lines"), F.sum("sales").alias("sales"))
    )
    fanout_factor = F.greatest("n_return_rows", F.lit(1))
    n_orders, n_returns = return_counts("total_orders", "returned_orders")
    frequent_customers = (
        read_shop_orders(spark, data_dir)
        .join(order_totals, "order_id")
        .groupBy("customer_id")
        .agg(
            n_orders,
            n_returns,
            rounded_percent(n_returns, n_orders).alias("return_pct"),
            F.sum("sales").cast("double").alias("total_sales"),
            F.sum(F.col("n_lines") * fanout_factor).alias("naive_orders"),
            F.sum(F.col("sales") * fanout_factor).cast("double").alias("naive_sales"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
    enriched = frequent_customers.join(
        read_table(spark, data_dir, "shop_customers"), "customer_id"
    )
    ranked = top_ranked(enriched, [F.desc("return_pct"), F.col("customer_id")], count)
    return ranked.select(
        "customer_id", "rank_no", "customer_name", *frequent_customers.columns[1:]
    )


@job
def yearly_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, order and customer counts and return rate, by year and overall."""
    return stats_by_year(read_shop_orders(spark, data_dir))


@job
def year_split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the class balance of the placement model's train, validation and test years."""
    return class_distribution(OrderDatabase.read(spark, data_dir).at_placement())


@job
def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, returned orders and customers by category and year.

    Line items are already aggregated by order and category before the join, so both order counts
    are exact at no extra cost. Customers are counted with a mergeable HyperLogLog sketch to avoid
    another shuffle.
    """
    # Hash the ids because the sketch ignores empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    approx_customers = F.hll_sketch_estimate(
        F.hll_sketch_agg(customer_hash, SKETCH_LOG_SIZE)
    )
    return (
        _orders_by_category(spark, data_dir)
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *return_counts("approx_orders", "approx_returned_orders"),
            approx_customers.alias("approx_customers"),
        )
    )


def stats_by_year(orders: DataFrame) -> DataFrame:
    """Summarise labelled orders by year, with ``undated`` for null dates and an ``all`` total."""
    year = F.coalesce(F.date_format("order_date", "yyyy"), F.lit("undated"))
    orders_with_period = orders.withColumn(
        "period", F.explode(F.array(year, F.lit("all")))
    )
    # An uncounted placeholder row ensures the ``all`` total appears even when there are no orders.
    placeholder = create_literal_dataframe(
        orders.sparkSession, [{"period": "all"}], "period string"
    )
    return (
        orders_with_period.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.count("returned").alias("n_orders"),
            F.count_if(F.col("returned") == 1).alias("n_returns"),
            return_rate(),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def class_distribution(orders: DataFrame) -> DataFrame:
    """Count returned and non-returned orders in each split of the placement model."""
    n_orders, n_returned = return_counts(returns="n_returned")
    return orders.groupBy(PLACEMENT_MODEL.periods.split()).agg(
        (n_orders - n_returned).alias("n_kept"),
        n_returned,
        percent(n_returned, n_orders).alias("return_pct"),
    )


def _read_lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "shop_products")
    return read_table(spark, data_dir, "order_items").join(products, "product_id")


def _orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled order and category, with its line item count as ``n_lines``.

    Line items with no matching product are excluded.
    """
    return (
        _read_lines_with_products(spark, data_dir)
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("n_lines"))
        .join(read_shop_orders(spark, data_dir), "order_id")
    )


def _return_share_by_group(orders: DataFrame, group_key: Column) -> DataFrame:
    n_orders, n_returns = return_counts("total_orders", "returned_orders")
    return_pct = rounded_percent(n_returns, n_orders).alias("return_pct")
    return orders.groupBy(group_key).agg(n_orders, n_returns, return_pct)
