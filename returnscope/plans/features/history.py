"""Customer history jobs: incremental builds, delayed labels and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import days_since
from returnscope.functions.rates import ratio_or_zero
from returnscope.jobs import job
from returnscope.operators.asof import totals_before, with_totals_before
from returnscope.operators.keys import fingerprint
from returnscope.operators.reshape import union_all
from returnscope.operators.running_totals import running_totals
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.history import (
    EVENT_COLUMNS,
    HISTORY_COLUMNS,
    update_customer_state,
    with_incremental_history,
)
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import materialize
from returnscope.runtime.warehouse import Warehouse

UNDATED = "undated"

_COUNT_COLUMNS = ["n_orders", "n_returns"]


@job
def same_day_history_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose history features differ between training and scoring.

    Training counts a customer's same-day orders with a lower id; scoring counts earlier days only.
    """
    day_keys = ["customer_id", "order_date"]
    orders = _read_orders_with_counts(spark, data_dir)
    orders = orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    sums = {"orders_today": F.col("n_orders"), "returns_today": F.col("n_returns")}
    repeat_orders = running_totals(orders, day_keys, [F.col("order_id")], sums).filter(
        "orders_today > 0"
    )
    return (
        repeat_orders.drop(*_COUNT_COLUMNS)
        .join(totals_before(orders, orders, *day_keys, _COUNT_COLUMNS), day_keys)
        .select(
            "order_id",
            *day_keys,
            (F.col("n_orders") + F.col("orders_today")).alias("training_orders"),
            F.col("n_orders").alias("serving_orders"),
            (F.col("n_returns") + F.col("returns_today")).alias("training_returns"),
            F.col("n_returns").alias("serving_returns"),
            days_since("last_date", "order_date").alias("serving_days"),
        )
    )


@job
def matured_return_history(
    spark: SparkSession, data_dir: str, *, delay_days: int = 30
) -> DataFrame:
    """Build return history only from orders old enough for their outcome to have been known.

    Returns have no date, so an order is included once it is at least ``delay_days`` old.
    """
    if delay_days < 1:
        raise ValueError(
            "delay_days must be at least 1, or an order would be its own history"
        )
    orders = _read_orders_with_counts(spark, data_dir)
    delayed_events = orders.withColumn(
        "order_date", F.date_add("order_date", delay_days - 1)
    )
    requests = orders.drop(*_COUNT_COLUMNS)
    return with_totals_before(
        requests, delayed_events, "customer_id", "order_date", _COUNT_COLUMNS
    ).select(
        "order_id",
        F.col("n_orders").alias("matured_order_count"),
        F.col("n_returns").alias("matured_return_count"),
        ratio_or_zero("n_returns", "n_orders").alias("matured_return_rate"),
    )


@job
def incremental_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored history features in yearly increments, from saved per-customer totals.

    Undated orders are processed last. The input may hold all orders or only new ones, of any year.
    Each year stores its orders, features, final state and the fingerprint of its latest input.
    Processing starts at the first changed year, or resumes from an interrupted run's checkpoint.
    Returns the union of the ``history_features/<year>`` tables.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = read_clean_orders(spark, data_dir, *EVENT_COLUMNS)
    progress = _merge_changed_increments(warehouse, orders)
    finished = progress["finished"]
    for name in sorted(progress["delivered"], key=_increment_sort_key)[len(finished) :]:
        _apply_increment(warehouse, name, finished[-1] if finished else None)
        finished.append(name)
        warehouse.write_note("history_increments", progress)
    if not finished:
        return _build_history_features(orders, None)
    return union_all(warehouse.read(f"history_features/{name}") for name in finished)


def _merge_changed_increments(warehouse: Warehouse, orders: DataFrame) -> dict:
    """Upsert orders into changed increments, and mark those and all later ones for reprocessing."""
    progress = {"delivered": {}, "finished": []}
    if warehouse.has("history_increments"):
        progress = warehouse.read_note("history_increments")
    increment = F.coalesce(F.year("order_date").cast("string"), F.lit(UNDATED)).alias(
        "increment"
    )
    # Safe to collect: one row per year, plus one for undated orders.
    checksums = dict(
        orders.groupBy(increment).agg(fingerprint(*orders.columns)).collect()
    )
    changed = [
        name for name in checksums if progress["delivered"].get(name) != checksums[name]
    ]
    if not changed:
        return progress

    first_changed = min(map(_increment_sort_key, changed))
    progress["finished"] = [
        name
        for name in progress["finished"]
        if _increment_sort_key(name) < first_changed
    ]
    warehouse.write_note("history_increments", progress)
    pending = orders.select("*", increment).filter(F.col("increment").isin(changed))
    pending = materialize(pending, ["increment"])
    for name in changed:
        table = f"history_orders/{name}"
        increment_df = pending.filter(F.col("increment") == name)
        if warehouse.has(table):
            unmatched_df = warehouse.read(table).join(
                increment_df, "order_id", "left_anti"
            )
            increment_df = increment_df.unionByName(
                unmatched_df, allowMissingColumns=True
            )
        warehouse.write(table, increment_df.drop("increment"))
    progress["delivered"] |= checksums
    warehouse.write_note("history_increments", progress)
    return progress


def _apply_increment(
    warehouse: Warehouse, name: str, previous_name: str | None
) -> None:
    """Overwrite an increment's features and state, using its orders and the previous state."""
    orders = warehouse.read(f"history_orders/{name}")
    state = warehouse.read(f"history_state/{previous_name}") if previous_name else None
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            f"history_features/{name}", _build_history_features(orders, state)
        ),
        # A year updates most customers, so the upsert rewrites the whole state table.
        lambda: warehouse.write(
            f"history_state/{name}", update_customer_state(orders, state)
        ),
    )


def _build_history_features(orders: DataFrame, state: DataFrame | None) -> DataFrame:
    return with_incremental_history(orders, state).select(
        "order_id",
        "customer_id",
        F.year("order_date").alias("order_year"),
        *HISTORY_COLUMNS,
    )


def _increment_sort_key(increment: str) -> float:
    return float("inf") if increment == UNDATED else int(increment)


def _read_orders_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_clean_orders(spark, data_dir, "customer_id", "order_date", "returned")
    return orders.withColumnRenamed("returned", "n_returns").withColumn(
        "n_orders", F.lit(1)
    )
