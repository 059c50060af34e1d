"""Tests for generic operators against brute-force results, with skewed, null and duplicate keys."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnscope.operators import keys, profile, slicing
from returnscope.operators.newton import Derivatives, minimize
from returnscope.operators.ranking import top_ranked
from returnscope.operators.running_totals import number_rows, running_totals
from tests.comparison import assert_same_rows

ROWS = st.lists(
    st.tuples(
        st.sampled_from(
            ["hot", "hot", "hot", None, None, "", "Hot", "\U0001f600", "￮"]
        ),
        st.one_of(st.none(), st.integers(-5, 5)),
    ),
    min_size=80,
    max_size=200,
)


def fingerprint(df) -> str:
    return df.agg(keys.fingerprint(*df.columns)).first()[0]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(pairs=ROWS)
def test_sliced_running_totals_match_brute_force(spark, as_if_large, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    df = spark.createDataFrame(rows[::-1], "key string, position int, value int")
    value = F.col("value")
    result = running_totals(
        df,
        ["key"],
        [F.col("position")],
        {"sum": value},
        {"max": value},
        {"total": value},
    )
    expected = []
    for key, position, row_value in rows:
        group = [(pos, v) for k, pos, v in rows if k == key and v is not None]
        preceding = [v for pos, v in group if pos < position]
        total = sum(v for _, v in group)
        expected.append(
            (
                key,
                position,
                row_value,
                sum(preceding),
                max(preceding, default=None),
                total,
            )
        )
    assert_same_rows(result, expected)


@pytest.fixture
def one_third_hot(spark):
    """Return a skewed DataFrame where a third of the rows share one key and one day."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(600_000).select(
        "id",
        F.when(is_hot, "guest")
        .otherwise((F.col("id") % 50_000).cast("string"))
        .alias("key"),
        F.when(is_hot, 0).otherwise(F.col("id") % 1000).alias("day"),
    )


def test_hot_key_is_split_within_single_day(one_third_hot):
    plan = slicing.plan_slices(one_third_hot, ["key"], [F.col("day"), F.col("id")])
    sizes = plan.assign(one_third_hot, "slice").groupBy("slice", "key").count()
    assert sizes.agg(F.max("count")).first()[0] < 2 * slicing.MIN_SLICE_ROWS


def test_boundary_sample_is_bounded_for_large_input(one_third_hot, as_if_large):
    plan = slicing.plan_slices(one_third_hot, [], [F.col("id")])
    assert 25 <= len(plan.cuts) <= 8 * slicing.SLICES_PER_PARTITION + 2
    numbered = number_rows(one_third_hot, [], [F.col("id")], "row_no")
    assert numbered.filter("row_no != id + 1").isEmpty()


def test_slice_assignment_is_independent_of_partitioning(one_third_hot):
    plan = slicing.plan_slices(one_third_hot, ["key"], [F.col("day"), F.col("id")])
    layouts = (
        one_third_hot,
        one_third_hot.repartition(3).sortWithinPartitions(F.desc("id")),
    )
    assert len({fingerprint(plan.assign(df, "slice")) for df in layouts}) == 1


def test_small_groups_are_not_split(one_third_hot):
    unskewed_df = one_third_hot.filter("key != 'guest'")
    assert slicing.plan_slices(unskewed_df, ["key"], [F.col("id")]) is None


def test_slice_assignment_with_thousands_of_boundaries(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    df = spark.range(60_000)
    plan = slicing.plan_slices(df, [], [F.col("id")])
    assert len(plan.cuts) > 3000
    assert (
        plan.assign(df, "slice").agg(F.expr("every(slice = id div 16 + 1)")).first()[0]
    )


def test_exact_quartiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(2)
    values = [*(1e9 + rng.normal(size=300)).tolist(), *[1e9] * 200]
    rows = [(value, None, None) for value in values] + [(None, 7.0, None)]
    df = spark.createDataFrame(rows, "many double, one double, none double")
    summary = profile.describe_exact(df, df.columns)
    stats_by_column = {row[0]: row[1:] for row in summary.collect()}
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    expected = (500, np.mean(values), np.std(values, ddof=1), *quantiles)
    assert stats_by_column["many"] == pytest.approx(expected, rel=0, abs=1e-5)
    assert stats_by_column["one"] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert stats_by_column["none"] == (0, *[None] * 7)


def test_profile_compares_numbers_by_value_and_strings_exactly(spark):
    df = spark.createDataFrame(
        [(0.0, ""), (-0.0, " "), (None, None)], "x double, text string"
    )
    assert_same_rows(
        profile.profile_columns(df), [("x", 1, 1, True), ("text", 1, 2, False)]
    )


@pytest.mark.parametrize("ids", [["a", "b", "a"], ["a", None]])
def test_duplicate_or_null_primary_key_raises(spark, ids):
    with pytest.raises(ValueError, match="things.id is not a primary key"):
        keys.require_unique(
            spark.createDataFrame(zip(ids), "id string"), "id", "things"
        )


def test_fingerprint_depends_on_content_not_row_order(spark):
    rows = [("a", None), ("b", "c")]
    variants = [rows, rows[::-1], [(None, "a"), ("b", "c")], rows * 2]
    hashes = [
        fingerprint(spark.createDataFrame(v, "x string, y string")) for v in variants
    ]
    assert sorted(Counter(hashes).values()) == [1, 1, 2] and hashes[0] == hashes[1]


def test_top_ranked_avoids_global_sort(spark):
    top_df = top_ranked(spark.range(1000), [F.desc("id")], 2)
    assert_same_rows(top_df, [(999, 1), (998, 2)])
    assert (
        "TakeOrderedAndProject"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_newton_halves_steps_that_overshoot():
    def compute_derivatives(points):
        loss = np.sqrt(1 + points**2)
        return Derivatives(loss[:, 0], points / loss, loss[..., np.newaxis] ** -3)

    result = minimize(compute_derivatives, np.array([[5.0], [0.1]]), 100, 1e-8)
    assert (
        result.converged
        and np.allclose(result.points, 0)
        and np.allclose(result.losses, 1)
    )
    assert not minimize(compute_derivatives, np.array([[5.0]]), 3, 1e-8).converged
    with pytest.raises(ValueError, match="not finite"):
        minimize(compute_derivatives, np.array([[np.nan]]), 100, 1e-8)
