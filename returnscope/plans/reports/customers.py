"""Customer lists and profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import order_sort_keys
from returnscope.functions.rates import return_counts
from returnscope.jobs import job
from returnscope.operators.ranking import top_ranked
from returnscope.orders.cleaning import read_clean_orders
from returnscope.sources.tables import read_table

DIRECTORY_SIZE = 400
PROFILE_COLUMNS = ("segment", "region", "country", "market")


@job
def customer_picklist(
    spark: SparkSession, data_dir: str, *, count: int = 200
) -> DataFrame:
    """List the first ``count`` customers with orders in the database, sorted by id."""
    customers = (
        read_table(spark, data_dir, "shop_orders")
        .select("customer_id")
        .dropna()
        .distinct()
    )
    return top_ranked(customers, [F.col("customer_id")], count)


@job
def customer_directory(
    spark: SparkSession, data_dir: str, *, count: int = DIRECTORY_SIZE
) -> DataFrame:
    """List the most active customers with their order count, return count and last order date."""
    return _get_most_active_customers(spark, data_dir, F.lit(True), count)


@job
def customer_search(
    spark: SparkSession, data_dir: str, *, text: str = "", count: int = DIRECTORY_SIZE
) -> DataFrame:
    """Find the customers whose id contains ``text``, most active first.

    Uses a case-insensitive literal substring match, ignoring whitespace around ``text``. An empty
    string matches all customers.
    """
    predicate = F.lower("customer_id").contains(F.lower(F.lit(text.strip())))
    return _get_most_active_customers(spark, data_dir, predicate, count)


@job
def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's profile from their first order and lifetime order and return counts."""
    orders = read_clean_orders(
        spark, data_dir, "customer_id", "order_date", "returned", *PROFILE_COLUMNS
    )
    profile = F.struct(
        F.col("order_id").alias("first_order_id"),
        F.col("order_date").alias("first_order_date"),
        *PROFILE_COLUMNS,
    )
    first_order = F.min_by(profile, F.struct(*order_sort_keys())).alias("first")
    customers = orders.groupBy("customer_id").agg(first_order, *_activity_aggregates())
    return customers.select(
        "customer_id", "first.*", "n_orders", "n_returns", "last_order"
    )


def _activity_aggregates() -> list[Column]:
    return [*return_counts(), F.max("order_date").alias("last_order")]


def _get_most_active_customers(
    spark: SparkSession, data_dir: str, predicate: Column, count: int
) -> DataFrame:
    orders = read_clean_orders(spark, data_dir, "customer_id", "order_date", "returned")
    customers = orders.groupBy("customer_id").agg(*_activity_aggregates())
    ranked = top_ranked(
        customers.filter(predicate), [F.desc("n_orders"), F.col("customer_id")], count
    )
    n_total = customers.agg(F.count("*")).scalar()
    return ranked.select(
        "customer_id", "rank_no", *customers.columns[1:], n_total.alias("n_total")
    )
