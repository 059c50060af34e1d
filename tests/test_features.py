"""Tests for cleaning and point-in-time features: an order's own or later labels must not leak."""

import pytest
from pyspark.sql import functions as F

from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.history import with_model_features, with_placement_features
from returnscope.plans.features import history
from tests.builders import append_rows, order, stopping_at
from tests.comparison import assert_matches_definition, assert_same_rows


@pytest.mark.parametrize("add_features", [with_model_features, with_placement_features])
def test_labels_affect_only_features_of_later_orders(
    spark, tiny, as_if_large, add_features
):
    orders_df = read_clean_orders(spark, tiny).dropna(subset="order_date")
    guest_orders_df = orders_df.filter(F.col("customer_id").startswith("GUEST"))
    cutoff = sorted(guest_orders_df.select("order_date", "order_id").collect())[40]
    sort_key = F.struct("order_date", "order_id")
    cutoff = F.struct(*map(F.lit, cutoff))
    flip_mask = (sort_key >= cutoff).cast("int")
    flipped_df = orders_df.withColumn(
        "returned", F.col("returned").bitwiseXOR(flip_mask)
    )

    before_df, after_df = (
        add_features(df).drop("returned") for df in (orders_df, flipped_df)
    )
    assert_same_rows(
        before_df.filter(sort_key <= cutoff), after_df.filter(sort_key <= cutoff)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(before_df, after_df)


def test_label_matures_exactly_at_delay_days(spark, data):
    order_dates = {"A": "2020-01-01", "B": "2020-01-07", "C": "2020-01-08", "D": None}
    append_rows(
        data,
        "labeled_orders",
        [
            order(order_id, "C", order_date, 1)
            for order_id, order_date in order_dates.items()
        ],
    )
    matured_df = history.matured_return_history(spark, data, delay_days=7)
    expected = [("A", 0, 0, 0.0), ("B", 0, 0, 0.0), ("C", 1, 1, 1.0), ("D", 0, 0, 0.0)]
    assert_same_rows(matured_df, expected)
    with pytest.raises(ValueError, match="at least 1"):
        history.matured_return_history(spark, data, delay_days=0)


def test_incremental_job_resumes_after_failure_between_writes(spark, tiny, warehouse):
    failure_points = {
        "history_orders/2019": 1,
        "history_features/2019": 1,
        "history_state/2020": 1,
    }
    for output, version in (failure_points | {"history_increments": 7}).items():
        with stopping_at(output, version):
            history.incremental_history_features(spark, tiny, warehouse.root)
    history.incremental_history_features(spark, tiny, warehouse.root)
    rerun_df = history.incremental_history_features(spark, tiny, warehouse.root)
    assert_matches_definition(rerun_df, "incremental_history_features", tiny)


@pytest.mark.parametrize("resent", [True, False], ids=["all orders", "new orders only"])
def test_incremental_job_recomputes_from_first_changed_year(
    spark, data, tmp_path, warehouse, resent
):
    batches = [
        [
            order("0", "C", "2018-05-01"),
            order("A", "C", "2020-01-01"),
            order("U", "C", None),
        ],
        [order("B", "C", "2020-06-01", returned=1), order("D", "C", "2021-01-01")],
        [order("E", "C", "2022-01-01")],
    ]
    partition_paths = []
    for batch_id, rows in enumerate(batches):
        append_rows(data, "labeled_orders", rows)
        append_rows(tmp_path / str(batch_id), "labeled_orders", rows)
        source_dir = data if resent else str(tmp_path / str(batch_id))
        features_df = history.incremental_history_features(
            spark, source_dir, warehouse.root
        )
        assert_matches_definition(features_df, "incremental_history_features", data)
        partition_paths.append(
            [warehouse.location(f"history_features/{year}") for year in (2018, 2020)]
        )

    counts_df = features_df.select(
        "order_id", "previous_order_count", "previous_return_count"
    )
    expected = [
        ("0", 0, 0),
        ("A", 1, 0),
        ("B", 2, 0),
        ("D", 3, 1),
        ("E", 4, 1),
        ("U", 5, 1),
    ]
    assert_same_rows(counts_df, expected)
    assert [len(set(year_paths)) for year_paths in zip(*partition_paths)] == [1, 2]
