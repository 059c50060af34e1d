"""Tests that training from the order database avoids unnecessary sorts and scans."""

from dataclasses import replace
from unittest import mock

import pytest

from returnscope.models.periods import TRAIN, filter_splits
from returnscope.orders.database import OrderDatabase
from returnscope.plans.modeling import training


@pytest.mark.parametrize("n_categories", [0, 3, 64, 65])
def test_distinct_count_uses_bitmask_up_to_64_categories(spark, tiny, n_categories):
    database = OrderDatabase.read(spark, tiny)
    order = database.orders.join(database.customers, "customer_id").first()
    products = spark.range(70).selectExpr(
        "string(id) AS product_id",
        f"if(id < {n_categories}, repeat(' ', id), NULL) AS category",
    )
    order_items = spark.range(140).selectExpr(
        f"'{order.order_id}' AS order_id",
        "string(id % 70) AS product_id",
        *(f"1 AS {name}" for name in ("sales", "quantity", "discount")),
    )
    placement_df = replace(
        database, products=products, order_items=order_items
    ).at_placement()
    assert [row.number_of_categories for row in placement_df.collect()] == [
        n_categories
    ]
    plan = placement_df._jdf.queryExecution().executedPlan().toString()
    assert ("ObjectHashAggregate" in plan) == (n_categories > 64)


def test_training_split_scan_uses_partition_pruning(spark, tiny):
    def get_train_split_plan(recipe, examples, warehouse) -> str:
        return (
            filter_splits(examples, TRAIN)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with mock.patch.object(training, "train_and_select", get_train_split_plan):
        plan = training.train_placement_models(spark, tiny)
    assert "PartitionFilters: [isnotnull(split" in plan
