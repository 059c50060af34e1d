"""Read the five tables of the order database and denormalise them to one row per order.

Lines and returns are always aggregated per order before they are joined to the orders. Joining the
raw returns would duplicate only the returned orders, which inflates every rate and leaks an order
into its own history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.sources.tables import read_table

# Order header and customer columns included in a labelled order.
HEADER_COLUMNS = (
    "customer_id",
    "order_date",
    "market",
    "region",
    "country",
    "segment",
    "order_priority",
)

# Maximum number of categories that fit in a bigint bitmask.
CATEGORY_BITS = 64


@dataclass(frozen=True)
class OrderDatabase:
    """Customers, products, order headers, order lines and returned lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    returns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderDatabase":
        """Read the database from ``data_dir``, failing if any table is missing."""
        return cls(
            customers=read_table(spark, data_dir, "shop_customers"),
            products=read_table(spark, data_dir, "shop_products"),
            orders=read_table(spark, data_dir, "shop_orders"),
            order_items=read_table(spark, data_dir, "order_items"),
            returns=read_table(spark, data_dir, "order_returns"),
        )

    def at_placement(self) -> DataFrame:
        """Return one labelled row per order, with only the features known at placement time.

        Orders need a known customer and a line with a known product. The customer and product joins
        read stored tables directly, so adaptive query execution can split skewed partitions.
        """
        baskets = (
            self.order_items.join(self.products, "product_id")
            .groupBy("order_id")
            .agg(
                F.sum("sales").cast("double").alias("total_sales"),
                F.sum("quantity").alias("total_quantity"),
                mean_discount().alias("average_discount"),
                F.max("discount").cast("double").alias("max_discount"),
                F.count("*").alias("number_of_products"),
                _category_count(self.products)
                .cast("bigint")
                .alias("number_of_categories"),
            )
        )
        customer_orders = self.orders.join(self.customers, "customer_id")
        headers = customer_orders.select("order_id", *HEADER_COLUMNS)
        return label_orders(headers.join(baskets, "order_id"), self.returns).drop(
            "n_return_rows"
        )


def _category_count(products: DataFrame) -> Column:
    """Build a distinct category count that avoids the second shuffle of ``count_distinct``.

    A bitmask is preferred: Spark sorts all lines to collect sets, but merges bits incrementally.
    """
    category = F.col("category").cast("binary")
    categories = products.select(category).dropna().distinct().take(CATEGORY_BITS + 1)
    if len(categories) > CATEGORY_BITS:
        return F.size(F.collect_set("category"))
    category_array = F.array(*(F.lit(value) for (value,) in categories)).cast(
        "array<binary>"
    )
    bit_index = (F.array_position(category_array, category) - 1).cast("int")
    bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return F.zeroifnull(F.bit_count(F.bit_or(bitmask)))


def mean_discount() -> Column:
    """Build an aggregate for the mean line discount, without the rounding of a decimal average."""
    return F.try_divide(F.sum("discount").cast("double"), F.count("discount"))


def label_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``n_return_rows`` and the ``returned`` label, ignoring the flag on each return row."""
    return_counts = returns.groupBy("order_id").agg(F.count("*").alias("n_return_rows"))
    return (
        orders.join(return_counts, "order_id", "left")
        .fillna({"n_return_rows": 0})
        .withColumn("returned", (F.col("n_return_rows") > 0).cast("int"))
    )


def read_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order headers from the database and add their labels."""
    return label_orders(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_returns"),
    )
