"""Tests for physical plan scalability, skew handling and fault tolerance."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.database import OrderDatabase, read_shop_orders
from returnscope.orders.history import with_model_features, with_shop_history
from returnscope.plans.loading.exports import measure_overlap
from returnscope.plans.lookups.history import asof_history_rows, get_order_details
from returnscope.plans.modeling.preparation import expanding_folds
from returnscope.plans.modeling.training import boosted_scores
from returnscope.plans.quality.database import sales_outliers
from returnscope.plans.reports import catalog, database, exploration
from returnscope.runtime.scratch import materialize
from returnscope.sources.tables import read_table
from tests.comparison import assert_same_rows


def get_final_plan(rows) -> str:
    """Run the query and return its final AQE plan, with the initial plan sections removed."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def get_skew_join_keys(rows) -> set[str]:
    """Return the first join key of each join that AQE optimized for skew."""
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_final_plan(rows)))


def with_skewed_values(rows, **values):
    """Materialize a multi-file copy with ``values`` set in about a third of the rows."""
    is_hot = F.pmod(F.xxhash64(rows.columns[0]), F.lit(3)) == 0
    skewed = {
        name: F.when(is_hot, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return materialize(rows.withColumns(skewed).repartition(8, rows.columns[0]))


@pytest.fixture
def eager_skew_handling(configure):
    """Lower the AQE size thresholds so that the test data triggers skew handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )


def test_denormalization_uses_skew_joins_for_hot_keys(
    spark, small, eager_skew_handling
):
    tables = vars(OrderDatabase.read(spark, small))
    skewed = {
        "orders": with_skewed_values(tables["orders"], customer_id="hot"),
        "order_items": with_skewed_values(tables["order_items"], product_id="hot"),
    }
    assert get_skew_join_keys(OrderDatabase(**tables | skewed).at_placement()) == {
        "customer_id",
        "product_id",
    }


@pytest.mark.parametrize("key", ["product_id", "order_id"])
def test_reports_use_skew_joins_for_order_items(
    spark, small, data, eager_skew_handling, key
):
    for table in ("shop_orders", "shop_products", "order_returns", "order_items"):
        hot_values = {key: "hot"} if table == "order_items" else {}
        with_skewed_values(read_table(spark, small, table), **hot_values).write.parquet(
            f"{data}/{table}.parquet"
        )
    order_ids = materialize(
        read_table(spark, data, "order_items").select("order_id").distinct()
    )
    assert key in get_skew_join_keys(get_order_details(spark, data, order_ids))
    if key == "product_id":
        assert key in get_skew_join_keys(database.rate_by_category(spark, data))


def test_history_uses_skew_join_for_hot_market_day(spark, small, eager_skew_handling):
    lookups = read_table(spark, small, "history_lookups")
    skewed = with_skewed_values(lookups, market="US", as_of=date(2020, 1, 1))
    assert "market" in get_skew_join_keys(
        with_shop_history(skewed, read_shop_orders(spark, small), "as_of")
    )


@pytest.mark.parametrize("job", [database.rate_by_category])
def test_order_items_are_shuffled_by_order_only_once(spark, small, job):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_final_plan(job(spark, small))
    )
    assert shuffles and not any(
        "order_id" in keys and "category" in keys for keys in shuffles
    )


def test_rates_scan_once_and_window_only_four_columns(spark, small):
    sections = list(exploration.section_labels())
    plan = get_final_plan(
        exploration.rates_by_section(read_clean_orders(spark, small), sections)
    )
    window_cols = re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*output=\[(.*)\]", plan
    )[1]
    assert plan.count("FileScan") == 1 and window_cols.count("#") == 4


def test_export_files_are_parsed_without_python_udfs(spark, small):
    plan = get_final_plan(measure_overlap(read_table(spark, small, "export_files")))
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("FileScan") == 1


def test_sliced_history_scans_once_and_windows_by_slice(spark, small, as_if_large):
    plan = get_final_plan(with_model_features(read_clean_orders(spark, small)))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert re.search(r"hashpartitioning\(_slice#\d+, customer_id", plan)
    assert "SinglePartition" not in plan and "from_json" not in plan


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [
        (database.rate_by_market, 2),
        (catalog.above_average_customers, 1),
    ],
)
def test_global_aggregates_avoid_rescans_and_cross_joins(spark, small, job, n_tables):
    plan = get_final_plan(job(spark, small))
    assert plan.count("FileScan") == n_tables
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_asof_history_deduplicates_orders_once(spark, small, as_if_large):
    plan = get_final_plan(asof_history_rows(spark, small))
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    assert "GreaterThan(sales,10000.0000)" in get_final_plan(
        sales_outliers(spark, small)
    )
    expected_schema = (
        "ReadSchema: struct<order_id:string,average_discount:double,returned:int>"
    )
    assert expected_schema in get_final_plan(catalog.discount_buckets(spark, small))


@pytest.mark.parametrize("job", [expanding_folds, asof_history_rows, boosted_scores])
def test_results_are_recomputed_after_executor_loss(
    spark, tiny, as_if_large, few_trees, job
):
    result = job(spark, tiny)
    expected = result.collect()

    context = spark.sparkContext
    spark_env = context._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in context._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result.collect(), expected)
