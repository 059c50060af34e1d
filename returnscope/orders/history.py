"""Point-in-time customer and market history features, as of order placement.

Training and scoring derive their features from the same additive ``TOTALS``. They differ only in
same-day handling: a stored order's history includes same-day orders with a lower id, while a
scoring request has no intraday ordering and uses earlier days only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.calendar import calendar_fields, days_since, order_sort_keys
from returnscope.functions.rates import ratio_or_zero, smoothed_rate
from returnscope.operators.asof import totals_before, with_totals_before
from returnscope.operators.reshape import alias_columns
from returnscope.operators.running_totals import running_totals

EVENT_COLUMNS = ("customer_id", "order_date", "order_value", "returned")
TOTALS = ("n_orders", "n_returns", "value_sum", "n_values")
HISTORY_COLUMNS = (
    "previous_order_count",
    "previous_return_count",
    "historical_return_rate",
    "historical_average_order_value",
    "days_since_previous_order",
    "is_first_order",
)


def order_measures() -> dict[str, Column]:
    """Return expressions for a clean order's contribution to its customer's ``TOTALS``."""
    return {
        "n_orders": F.lit(1),
        "n_returns": F.col("returned"),
        "value_sum": F.col("order_value"),
        "n_values": F.col("order_value").isNotNull().cast("int"),
    }


def history_fields(date_col: str) -> dict[str, Column]:
    """Derive ``HISTORY_COLUMNS`` as of ``date_col`` from the prior ``TOTALS`` and ``last_date``."""
    return {
        "previous_order_count": F.col("n_orders"),
        "previous_return_count": F.col("n_returns"),
        "historical_return_rate": ratio_or_zero("n_returns", "n_orders"),
        "historical_average_order_value": ratio_or_zero("value_sum", "n_values"),
        "days_since_previous_order": days_since("last_date", date_col),
        "is_first_order": (F.col("n_orders") == 0).cast("int"),
    }


def with_model_features(orders: DataFrame) -> DataFrame:
    """Add calendar and customer history features to clean orders."""
    totals = running_totals(
        orders,
        ["customer_id"],
        order_sort_keys(),
        sums=order_measures(),
        maxima={"last_date": F.col("order_date")},
    )
    return totals.select(
        *orders.columns,
        *alias_columns(calendar_fields() | history_fields("order_date")),
    )


def with_previous_return_count(orders: DataFrame) -> DataFrame:
    """Add only ``previous_return_count``, for jobs that need no other history features."""
    return running_totals(
        orders,
        ["customer_id"],
        order_sort_keys(),
        {"previous_return_count": F.col("returned")},
    )


def with_customer_return_rate(orders: DataFrame) -> DataFrame:
    """Add the customer's prior counts and smoothed return rate to each order."""
    totals = running_totals(
        orders,
        ["customer_id"],
        order_sort_keys(),
        sums={"historical_orders": F.lit(1), "historical_returns": F.col("returned")},
        maxima={"last_date": F.col("order_date")},
    )
    rate = smoothed_rate("historical_returns", "historical_orders")
    return totals.select(
        *orders.columns,
        days_since("last_date", "order_date").alias("days_since_previous_order"),
        "historical_orders",
        "historical_returns",
        rate.alias("customer_historical_return_rate"),
    )


def with_market_return_rate(orders: DataFrame) -> DataFrame:
    """Add the market's prior counts and smoothed return rate; null if ``market`` is null."""
    sums = {"n_orders": F.lit(1), "n_returns": F.col("returned")}
    history = {
        "market_historical_orders": F.col("n_orders"),
        "market_historical_returns": F.col("n_returns"),
        "market_historical_return_rate": smoothed_rate("n_returns", "n_orders"),
    }
    has_market = F.col("market").isNotNull()
    return running_totals(orders, ["market"], order_sort_keys(), sums).select(
        *orders.columns,
        *(F.when(has_market, value).alias(name) for name, value in history.items()),
    )


def with_placement_features(placed: DataFrame) -> DataFrame:
    """Add calendar features and smoothed customer and market return rates to denormalised orders.

    ``placed`` is read several times, so it should be materialized first.
    """
    return with_market_return_rate(
        with_customer_return_rate(placed.withColumns(calendar_fields()))
    )


def to_order_events(orders: DataFrame) -> DataFrame:
    """Convert clean orders to dated events that increment their customer's ``TOTALS``."""
    return orders.select("customer_id", "order_date", *alias_columns(order_measures()))


def with_history_as_of(
    requests: DataFrame, events: DataFrame, date_col: str
) -> DataFrame:
    """Add the customer's history strictly before ``date_col``, and the ``is_known`` flag."""
    renamed_events = events.withColumnRenamed("order_date", date_col)
    totals = with_totals_before(
        requests, renamed_events, "customer_id", date_col, TOTALS
    )
    return totals.select(
        *requests.columns, *alias_columns(history_fields(date_col)), "is_known"
    )


def with_shop_history(
    requests: DataFrame, orders: DataFrame, date_col: str, *amount_cols: str
) -> DataFrame:
    """Add counts of labelled ``orders`` strictly before ``date_col``, by customer and by market.

    Customer columns are ``n_orders``, ``n_returns``, ``last_date`` and the sums of any
    ``amount_cols``. Market columns are ``market_orders`` and ``market_returns``.
    """
    events = orders.withColumnRenamed("order_date", date_col).withColumns(
        dict.fromkeys(["n_orders", "market_orders"], F.lit(1))
        | dict.fromkeys(["n_returns", "market_returns"], F.col("returned"))
    )
    customer_cols = ["n_orders", "n_returns", *amount_cols]
    market_cols = ["market_orders", "market_returns"]
    market_totals = totals_before(events, requests, "market", date_col, market_cols)
    return (
        with_totals_before(requests, events, "customer_id", date_col, customer_cols)
        .join(
            market_totals.select("market", date_col, *market_cols),
            ["market", date_col],
            "left",
        )
        .fillna(0, market_cols)
    )


def with_incremental_history(orders: DataFrame, state: DataFrame | None) -> DataFrame:
    """Add ``HISTORY_COLUMNS`` to ``orders``, which must all follow those aggregated in ``state``.

    Each customer's state is unioned in ahead of their new orders, which avoids a join on a hot key.
    """
    events = orders.withColumns(
        {f"_{name}": value for name, value in order_measures().items()}
    )
    events = events.withColumns(
        {"_date": F.col("order_date"), "_is_order": F.lit(True)}
    )
    if state is not None:
        initial_state = state.select(
            "customer_id",
            *(F.col(name).alias(f"_{name}") for name in TOTALS),
            F.col("last_date").alias("_date"),
            F.lit(False).alias("_is_order"),
        )
        events = events.unionByName(initial_state, allowMissingColumns=True)
    totals = running_totals(
        events,
        ["customer_id"],
        [F.col("_is_order"), *order_sort_keys()],
        sums={name: F.col(f"_{name}") for name in TOTALS},
        maxima={"last_date": F.col("_date")},
    )
    return totals.filter("_is_order").select(
        *orders.columns, *alias_columns(history_fields("order_date"))
    )


def update_customer_state(orders: DataFrame, state: DataFrame | None) -> DataFrame:
    """Merge ``orders`` into ``state`` and return each customer's ``TOTALS`` and ``last_date``."""
    events = to_order_events(orders).withColumnRenamed("order_date", "last_date")
    if state is not None:
        events = events.unionByName(state)
    return events.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in TOTALS),
        F.max("last_date").alias("last_date"),
    )
