"""Data quality checks for the order database."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import year_month
from returnscope.functions.rates import percent, return_counts
from returnscope.jobs import job
from returnscope.operators.keys import find_orphan_keys
from returnscope.operators.reshape import unpivot_columns, alias_columns, union_all
from returnscope.orders.database import read_shop_orders
from returnscope.sources.tables import read_table

SALES_LIMIT = 10_000

PRIMARY_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "order_items": "item_id",
    "order_returns": "return_id",
}
# (child, parent) pairs: each child table references its parent's primary key.
FOREIGN_KEYS = (
    ("shop_orders", "shop_customers"),
    ("order_items", "shop_orders"),
    ("order_items", "shop_products"),
    ("order_returns", "shop_orders"),
)


@job
def database_quality_checks(
    spark: SparkSession, data_dir: str, *, sales_limit: int = SALES_LIMIT
) -> DataFrame:
    """Count the rows that fail each of the five data quality checks on orders and line items."""
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    order_checks = {
        "missing_dates": F.count_if(order_date.isNull() | ship_date.isNull()),
        "invalid_ship_dates": F.count_if(ship_date < order_date),
    }
    orphan_count = find_orphan_keys(items, orders, "order_id").agg(
        F.zeroifnull(F.sum("n_rows"))
    )
    item_checks = {
        "invalid_items": F.count_if((F.col("quantity") <= 0) | (F.col("sales") < 0)),
        "orphaned_items": orphan_count.scalar(),
        "sales_outliers": F.count_if(F.col("sales") > sales_limit),
    }
    return _run_checks(orders, order_checks).unionByName(
        _run_checks(items, item_checks)
    )


@job
def sales_outliers(
    spark: SparkSession, data_dir: str, *, sales_limit: int = SALES_LIMIT
) -> DataFrame:
    """List the line items whose sales amount exceeds ``sales_limit``."""
    items = read_table(spark, data_dir, "order_items")
    return items.filter(F.col("sales") > sales_limit).select(
        "item_id", "order_id", "sales"
    )


@job
def primary_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys per table, since Parquet has no key constraints."""
    key_stats = union_all(
        read_table(spark, data_dir, table)
        .groupBy(key)
        .count()
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col(key).isNull(), F.col("count"))).alias("n_null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias(
                "n_repeated_keys"
            ),
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return key_stats.fillna(0)


@job
def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-null foreign key values that have no match in their parent table."""

    def find_violations(child: str, parent: str) -> DataFrame:
        key = PRIMARY_KEYS[parent]
        child_df = read_table(spark, data_dir, child).filter(F.col(key).isNotNull())
        return find_orphan_keys(
            child_df, read_table(spark, data_dir, parent), key
        ).select(
            F.lit(f"{child}.{key}").alias("relation"),
            F.col(key).alias("missing_key"),
            "n_rows",
        )

    return union_all(find_violations(child, parent) for child, parent in FOREIGN_KEYS)


@job
def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates return rates by counting an order once per return row.

    The ``naive`` metrics match a direct left join to the returns table, without running that join.
    """
    sections = {
        "overall": F.lit("all"),
        "market": F.col("market"),
        "month": year_month(),
    }
    orders = read_shop_orders(spark, data_dir)
    n_orders, n_returns = return_counts()
    naive_orders = F.sum(F.greatest("n_return_rows", F.lit(1)))
    naive_returns = F.sum("n_return_rows")
    return (
        unpivot_columns(
            orders,
            sections,
            "section",
            "group_label",
            keep=["returned", "n_return_rows"],
        )
        .groupBy("section", "group_label")
        .agg(
            n_orders,
            n_returns,
            percent(n_returns, n_orders).alias("return_pct"),
            naive_orders.alias("naive_orders"),
            naive_returns.alias("naive_returns"),
            percent(naive_returns, naive_orders).alias("naive_pct"),
        )
    )


def _run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(F.count("*").alias("n_checked"), *alias_columns(checks))
    results = counts.unpivot("n_checked", None, "check_name", "n_failed")
    return results.select("check_name", "n_checked", "n_failed")
