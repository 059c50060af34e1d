"""Incrementally merge a new workbook into existing tables, writing only changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import order_sort_keys
from returnscope.jobs import job
from returnscope.operators.keys import find_orphan_keys, fingerprint
from returnscope.operators.running_totals import running_totals
from returnscope.orders.database import read_shop_orders
from returnscope.orders.workbook import ORDER
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import materialize
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.schemas import SHEET_DEFAULTS
from returnscope.sources.tables import read_sheet, read_table


@job
def upsert_orders_from_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new order sheet into the existing order headers.

    ``merged_orders`` is initialised from the database's orders. Returns that table with the merge
    ``action`` for each order. Idempotent: replaying any previously merged sheet is a no-op.
    """
    warehouse = Warehouse(spark, output_dir)
    sheet = read_sheet(spark, data_dir, "order_sheet")
    sheet = sheet.select("row_id", ORDER.key, *ORDER.attributes)
    batch_id = _prepare_merge(
        warehouse,
        "merged_orders",
        lambda: read_table(spark, data_dir, "shop_orders"),
        sheet,
    )
    plan_table = f"order_merge/{batch_id}"
    if not _is_applied(warehouse, "merged_orders", batch_id):
        plan = plan_order_merge(warehouse.read("merged_orders"), ORDER.table(sheet))
        changes = warehouse.write(plan_table, plan).filter(
            F.col("action") != "unchanged"
        )
        warehouse.upsert("merged_orders", changes.drop("action"), "order_id", batch_id)

    merged = warehouse.read("merged_orders")
    actions = warehouse.read(plan_table)
    merged_with_actions = merged.join(
        actions.select("order_id", "action"), "order_id", "left"
    )
    return merged_with_actions.fillna("kept", "action")


@job
def late_returns_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving returns into existing labels and update the history of later orders.

    ``order_labels`` is initialised from the database. Returns the orders changed by this sheet
    and writes IDs with no matching order to ``unmatched_returns``.
    """
    warehouse = Warehouse(spark, output_dir)
    late_returns = read_sheet(spark, data_dir, "return_sheet").select("order_id")
    batch_id = _prepare_merge(
        warehouse,
        "order_labels",
        lambda: build_initial_labels(read_shop_orders(spark, data_dir)),
        late_returns,
    )
    plan_table = f"label_changes/{batch_id}"
    if not _is_applied(warehouse, "order_labels", batch_id):
        labels = warehouse.read("order_labels")
        changes, _ = run_concurrently(
            spark,
            lambda: warehouse.write(plan_table, plan_relabeling(labels, late_returns)),
            lambda: warehouse.write(
                "unmatched_returns", find_orphan_keys(late_returns, labels, "order_id")
            ),
        )
        column_mapping = {
            f"{name}_after": name for name in ("returned", "previous_returns")
        }
        updated_labels = changes.withColumnsRenamed(column_mapping).select(
            *labels.columns
        )
        warehouse.upsert("order_labels", updated_labels, "order_id", batch_id)
    return warehouse.read(plan_table).drop("order_date")


def plan_order_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each source order with its post-merge values and merge ``action``.

    Existing orders keep their values for columns that the sheet may have filled with defaults.
    """
    before = F.col("before")
    existing = target.select("order_id", F.struct(*ORDER.attributes).alias("before"))
    preserved_columns = {
        name: F.when(before.isNull(), F.col(name)).otherwise(before[name])
        for name in ORDER.attributes
        if name in SHEET_DEFAULTS
    }
    action = (
        F.when(before.isNull(), "inserted")
        .when(before.eqNullSafe(F.struct(*ORDER.attributes)), "unchanged")
        .otherwise("updated")
    )
    merged = source.join(existing, "order_id", "left").withColumns(preserved_columns)
    return merged.select(*source.columns, action.alias("action"))


def build_initial_labels(shop_orders: DataFrame) -> DataFrame:
    """Return each order's label and its customer's ``previous_returns`` count."""
    labels = shop_orders.select("order_id", "customer_id", "order_date", "returned")
    return _with_previous_count(labels, "returned", "previous_returns")


def plan_relabeling(labels: DataFrame, late_returns: DataFrame) -> DataFrame:
    """Return the ``labels`` rows changed by late-arriving returns, with before and after values.

    Running counts are computed only for customers with a new return.
    """
    returned = F.col("returned")
    previous_returns = F.col("previous_returns")
    returned_ids = late_returns.select("order_id").distinct()
    relabeled = materialize(
        labels.filter(returned == 0).join(returned_ids, "order_id", "left_semi")
    )
    customer_ids = materialize(relabeled.select("customer_id").distinct())
    other_orders = labels.join(customer_ids, "customer_id", "semi").join(
        relabeled, "order_id", "anti"
    )
    flagged_orders = materialize(
        relabeled.withColumn("newly", F.lit(1)).unionByName(
            other_orders.withColumn("newly", F.lit(0))
        )
    )
    returned_delta = F.col("newly")
    previous_returns_delta = F.col("newly_earlier")
    return (
        _with_previous_count(flagged_orders, "newly", "newly_earlier")
        .filter(returned_delta + previous_returns_delta > 0)
        .select(
            "order_id",
            "customer_id",
            "order_date",
            returned.alias("returned_before"),
            (returned + returned_delta).alias("returned_after"),
            previous_returns.alias("previous_returns_before"),
            (previous_returns + previous_returns_delta).alias("previous_returns_after"),
        )
    )


def _with_previous_count(
    orders: DataFrame, flag_column: str, output_column: str
) -> DataFrame:
    """Add a running count of each customer's prior flagged orders, ignoring null customer IDs."""
    increment = F.when(F.col("customer_id").isNotNull(), F.col(flag_column))
    return running_totals(
        orders, ["customer_id"], order_sort_keys(), {output_column: increment}
    )


def _prepare_merge(
    warehouse: Warehouse,
    table: str,
    load_initial: Callable[[], DataFrame],
    sheet: DataFrame,
) -> str:
    """Create the target ``table`` if missing and return the sheet's fingerprint as the batch ID."""

    def ensure_table() -> None:
        if not warehouse.has(table):
            warehouse.write(table, load_initial())

    _, fingerprint_row = run_concurrently(
        warehouse.spark, ensure_table, sheet.agg(fingerprint(*sheet.columns)).first
    )
    return fingerprint_row[0]


def _is_applied(warehouse: Warehouse, table: str, batch_id: str) -> bool:
    """Return whether ``batch_id`` has already been merged into ``table``.

    The table commits its latest batch ID together with the data. That ID is added to the batch
    log here, before the next merge can overwrite it, so an interrupted run cannot lose it.
    """
    batch_log = f"{table}_deliveries"
    last_batch_id = warehouse.last_batch(table)
    if last_batch_id and not warehouse.has(f"{batch_log}/{last_batch_id}"):
        warehouse.write_note(
            f"{batch_log}/{last_batch_id}", {"merged_into": warehouse.location(table)}
        )
    return warehouse.has(f"{batch_log}/{batch_id}")
