"""Load a workbook's order and return sheets into the five tables of an order database."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.operators.keys import require_unique
from returnscope.operators.reshape import union_all
from returnscope.orders.database import OrderDatabase
from returnscope.orders.workbook import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    PRODUCT,
    build_order_lines,
    build_return_lines,
)
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.tables import read_sheet

TABLES = (*ENTITIES, "order_items", "returns")


@job
def extract_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the customer table from the order sheet.

    Keeps the first row per customer. Conflicting versions, which would violate the primary key,
    are written to ``customer_versions``.
    """
    sheet = read_sheet(spark, data_dir, "order_sheet")
    Warehouse(spark, output_dir).write(
        "customer_versions", CUSTOMER.further_versions(sheet)
    )
    return CUSTOMER.table(sheet)


@job
def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product table from the order sheet, keeping the first row per product."""
    return PRODUCT.table(read_sheet(spark, data_dir, "order_sheet"))


@job
def extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order headers from the order sheet, keeping the first row per order."""
    return ORDER.table(read_sheet(spark, data_dir, "order_sheet"))


@job
def extract_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items from the order sheet, assigning consecutive IDs in sheet order."""
    return build_order_lines(read_sheet(spark, data_dir, "order_sheet"))


@job
def sheet_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and order IDs with conflicting attributes across sheet rows."""
    sheet = read_sheet(spark, data_dir, "order_sheet")
    versions = union_all(
        entity.versions(sheet).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("entity_id"),
            "n_rows",
            "first_row_id",
        )
        for entity in ENTITIES.values()
    )
    return (
        versions.groupBy("entity", "entity_id")
        .agg(
            F.count("*").alias("n_versions"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .filter(F.col("n_versions") > 1)
    )


@job
def load_order_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the workbook into five tables and return a reconciliation summary.

    Writes ``customers``, ``products``, ``orders``, ``order_items`` and ``returns``, validating
    each primary key before publishing. Returns each table's row count and conflicting key count.
    """
    warehouse = Warehouse(spark, output_dir)
    order_sheet = read_sheet(spark, data_dir, "order_sheet")
    return_sheet = read_sheet(spark, data_dir, "return_sheet")

    def load_table(table: str, key: str, df: DataFrame) -> DataFrame:
        written = warehouse.write(
            table, df, check=partial(require_unique, key=key, table=table)
        )
        return written.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("n_rows")
        )

    def load_entity(table: str) -> tuple[DataFrame, int]:
        entity = ENTITIES[table]
        observation = Observation()
        df = entity.rows(order_sheet).observe(
            observation, F.count_if("has_conflict").alias("n")
        )
        return (
            load_table(table, entity.key, df.drop("has_conflict")),
            observation.get["n"],
        )

    results = run_concurrently(
        spark,
        *(partial(load_entity, table) for table in ENTITIES),
        lambda: (
            load_table("order_items", "item_id", build_order_lines(order_sheet)),
            0,
        ),
        lambda: (
            load_table("returns", "return_id", build_return_lines(return_sheet)),
            0,
        ),
    )
    return union_all(
        stats.withColumn("n_conflicts", F.lit(n).cast("bigint")) for stats, n in results
    )


def read_published_database(warehouse: Warehouse) -> OrderDatabase:
    """Read the tables written by ``load_order_database``."""
    return OrderDatabase(**{table: warehouse.read(table) for table in TABLES})
