"""Tests that partition sizes stay bounded as the tables grow."""

import re

from returnscope.operators import sizing
from returnscope.plans.reports.database import rate_by_category
from returnscope.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_category_rates_scale_partition_count_with_input_size(
    spark, small, monkeypatch
):
    expected = list(map(tuple, rate_by_category(spark, small).collect()))
    n_items = read_table(spark, small, "order_items").count()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", n_items // 20)
    rates = rate_by_category(spark, small)
    plan = rates._jdf.queryExecution().executedPlan().toString()
    assert (
        max(map(int, re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", plan)))
        >= 20
    )
    assert "collect_set" not in plan
    assert_same_rows(rates, expected)


def test_category_rates_preserve_partition_count_without_broadcast_join(
    spark, small, configure
):
    expected = list(map(tuple, rate_by_category(spark, small).collect()))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "601",
        }
    )
    rates = rate_by_category(spark, small)
    plan = rates._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(order_id#\d+, (\d+)\)", plan
    )
    assert len(partition_counts) == 3 and len(set(partition_counts)) == 1
    assert_same_rows(rates, expected)
