"""Normalise the line-level sheets of a workbook into the tables of the order database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.running_totals import number_rows, running_totals

LINE_COLUMNS = (
    "order_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
    "shipping_cost",
)

# Duplicate return rows are numbered in chunks of this size, so that no array has to hold them all.
COPIES_PER_RUN = 100_000


@dataclass(frozen=True)
class Entity:
    """An entity whose attributes are repeated on every order sheet line that references it."""

    name: str
    key: str
    attributes: tuple[str, ...]

    def rows(self, sheet: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the first line's attributes and flagging conflicts."""
        version = F.struct(*self.attributes)
        return (
            self._lines(sheet)
            .groupBy(self.key)
            .agg(
                F.min_by(version, "row_id").alias("first"),
                (F.min(version) != F.max(version)).alias("has_conflict"),
            )
            .select(self.key, "first.*", "has_conflict")
        )

    def table(self, sheet: DataFrame) -> DataFrame:
        """Return the deduplicated entity table, with only its key and attributes."""
        return self.rows(sheet).drop("has_conflict")

    def versions(self, sheet: DataFrame) -> DataFrame:
        """Return distinct attribute combinations per key, with ``n_rows`` and ``first_row_id``."""
        return (
            self._lines(sheet)
            .groupBy(self.key, *self.attributes)
            .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
        )

    def further_versions(self, sheet: DataFrame) -> DataFrame:
        """Return the ``versions`` dropped by deduplication: all but the first for each key."""
        first_ids = (
            self._lines(sheet)
            .groupBy(self.key)
            .agg(F.min("row_id").alias("first_row_id"))
        )
        versions = self.versions(sheet)
        return versions.join(first_ids, "first_row_id", "left_anti").select(
            *versions.columns
        )

    def _lines(self, sheet: DataFrame) -> DataFrame:
        return sheet.filter(F.col(self.key).isNotNull())


CUSTOMER = Entity("customer", "customer_id", ("customer_name", "segment"))
PRODUCT = Entity("product", "product_id", ("category", "sub_category", "product_name"))
ORDER = Entity(
    "order",
    "order_id",
    (
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "market",
        "region",
        "country",
        "state",
        "city",
        "postal_code",
        "order_priority",
    ),
)
ENTITIES = {"customers": CUSTOMER, "products": PRODUCT, "orders": ORDER}


def build_order_lines(sheet: DataFrame) -> DataFrame:
    """Return all order lines with a sequential ``item_id``, assigned in sheet order."""
    numbered = number_rows(
        sheet.select("row_id", *LINE_COLUMNS), [], [F.col("row_id")], "item_id"
    )
    return numbered.select("item_id", *LINE_COLUMNS)


def build_return_lines(sheet: DataFrame) -> DataFrame:
    """Assign a sequential surrogate key, ``return_id``, to every row of the return sheet.

    The sheet has no natural key, so duplicate rows are counted and then given consecutive ids in
    the order of their values. The ids therefore do not depend on the sheet's file layout.
    """
    columns = ["order_id", "market", "returned_flag"]
    n_copies = F.col("count")
    counts = (
        sheet.withColumnRenamed("returned", "returned_flag").groupBy(*columns).count()
    )
    offsets = running_totals(
        counts, [], [*map(F.col, columns)], sums={"n_before": n_copies}
    )
    chunk_starts = F.sequence(F.lit(1), n_copies, F.lit(COPIES_PER_RUN))
    chunks = offsets.withColumn("start", F.explode(chunk_starts))
    copy_numbers = F.sequence(
        "start", F.least(F.col("start") + COPIES_PER_RUN - 1, n_copies)
    )
    return (
        chunks.repartition("n_before", "start")
        .withColumn("copy_no", F.explode(copy_numbers))
        .select((F.col("n_before") + F.col("copy_no")).alias("return_id"), *columns)
    )
