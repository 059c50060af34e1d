"""Data profiling for the labelled orders dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.rates import return_counts, return_rate
from returnscope.jobs import job
from returnscope.operators import profile
from returnscope.operators.keys import require_unique
from returnscope.operators.reshape import union_all
from returnscope.orders.cleaning import AMOUNT_COLUMNS, clean, read_clean_orders
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.documents import json_record, stream_records_by_group
from returnscope.runtime.scratch import staged
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.tables import read_labeled_orders

CATEGORIES = ("country", "market", "region", "segment", "order_priority")


@job
def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the labelled orders' size, class balance, dropped duplicates and invalid values.

    Fails if ``order_id`` is not unique after cleaning. Publishes the summary row as
    ``quality_summary``, and the JSON document ``data_quality``, which adds orders by year, column
    profiles, categorical value counts and the numeric summary.
    """
    raw_orders = read_labeled_orders(spark, data_dir)
    with staged(spark, clean(raw_orders)) as orders:
        return publish_quality_report(raw_orders, orders, Warehouse(spark, output_dir))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of the clean orders."""
    return profile.profile_columns(read_clean_orders(spark, data_dir))


@job
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the clean orders' value, quantity and discounts, with exact quartiles."""
    return profile.describe_exact(
        read_clean_orders(spark, data_dir, *AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )


@job
def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quartiles of value, quantity and discounts from mergeable sketches."""
    orders = read_clean_orders(spark, data_dir, "order_date", *AMOUNT_COLUMNS)
    orders_with_year = orders.withColumn("order_year", F.year("order_date"))
    return profile.describe_approx(orders_with_year, "order_year", AMOUNT_COLUMNS)


@job
def domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of each categorical column with their order counts."""
    orders = read_clean_orders(spark, data_dir, *CATEGORIES)
    return profile.sorted_values(orders, CATEGORIES).select(
        "column_name",
        F.col("value").alias("column_value"),
        F.col("value_no").cast("int"),
        F.col("n_rows").alias("n_orders"),
    )


def summarize_quality(raw_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row of quality metrics for clean ``orders``, including the dropped row count."""
    n_rows = raw_orders.agg(F.count("*")).scalar()
    n_orders, n_returns = return_counts()
    return orders.agg(
        n_rows.alias("n_rows"),
        n_orders,
        (n_rows - n_orders).alias("n_dropped"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("order_date").alias("date_min"),
        F.max("order_date").alias("date_max"),
        n_returns,
        F.count_if(F.col("returned") == 0).alias("n_non_returns"),
        return_rate(),
        F.avg(1 - F.col("returned")).alias("non_return_rate"),
        F.count_if(F.col("order_value") < 0).alias("invalid_order_value"),
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
        F.count_if(~F.col("discount").between(0, 1)).alias("invalid_discount"),
        (n_orders - F.least(*map(F.count, orders.columns))).alias("max_missing"),
        (F.count_if(F.col("country") == "India") > 0).alias("has_india"),
    )


def publish_quality_report(
    raw_orders: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Validate the stored clean ``orders``, publish the nested report and return its summary."""
    _, numeric_stats = run_concurrently(
        warehouse.spark,
        lambda: require_unique(orders, "order_id", "clean_orders"),
        lambda: profile.describe_exact(orders, AMOUNT_COLUMNS),
    )
    yearly_counts = orders.groupBy(F.year("order_date").alias("year")).agg(
        *return_counts()
    )
    value_counts = profile.value_counts(orders, CATEGORIES, "string").dropna()
    sections = {
        "orders_by_year": (yearly_counts, [F.lpad("year", 4, "0")]),
        "columns": (profile.profile_columns(orders), ["column_name"]),
        "values": (value_counts, ["column_name", "value"]),
        "numeric_summary": (numeric_stats, ["column_name"]),
    }
    records = union_all(
        df.select(
            F.lit(name).alias("part"),
            F.array(*sort_keys).alias("place"),
            json_record("*"),
        )
        for name, (df, sort_keys) in sections.items()
    )
    summary, records_by_section = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            "quality_summary", summarize_quality(raw_orders, orders)
        ),
        lambda: stream_records_by_group(records, "part", list(sections), ["place"]),
    )
    warehouse.write_note("data_quality", summary.first().asDict() | records_by_section)
    return summary
