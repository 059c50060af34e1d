"""Tests for edge cases in column expressions."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from returnscope.functions import calendar, rates
from returnscope.functions.ranges import DISCOUNT_BINS, VALUE_BINS
from returnscope.sources.schemas import normalized_name


def apply(spark, column_fn, values, data_type):
    df = spark.createDataFrame(zip(values), f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_bins_include_upper_bound(spark):
    discount_labels = {
        -0.5: None,
        -0.01: "0%",
        0.0: "0%",
        0.2: "0–20%",
        0.2000001: "20–40%",
    }
    discount_labels |= {0.4: "20–40%", 1.0: ">40%", 1.5: None, None: None}
    value_labels = {
        -1.0: None,
        50.0: "≤$50",
        50.01: "$50–150",
        400.0: "$150–400",
        1e300: ">$400",
    }
    assert apply(spark, DISCOUNT_BINS.label, discount_labels, "double") == list(
        discount_labels.values()
    )
    assert apply(spark, VALUE_BINS.label, value_labels, "double") == list(
        value_labels.values()
    )


def test_weeks_start_on_monday(spark):
    dates = [date(2021, 1, day) for day in (1, 2, 3, 4)] + [None]
    fields = F.array(*calendar.calendar_fields("x").values())
    expected = [[1, 4, 0], [1, 5, 1], [1, 6, 1], [1, 0, 0], [None, None, 0]]
    assert apply(spark, lambda _: fields, dates, "date") == expected


def test_percentages_round_half_up(spark):
    pairs = [(numerator, 20_000) for numerator in range(1, 400)] + [
        (1, 3),
        (2, 3),
        (10**13, 32 * 10**13),
    ]
    expected = [
        int(Fraction(10_000 * numerator, denominator) + Fraction(1, 2)) / 100
        for numerator, denominator in pairs
    ]
    actual = apply(
        spark, lambda x: rates.rounded_percent(x[0], x[1]), pairs, "array<bigint>"
    )
    assert actual == expected


def test_normalizes_column_names_idempotently():
    names = {
        " Order  ID ": "order_id",
        "Sales ($)": "sales",
        "Région": "r_gion",
        "a__b": "a_b",
    }
    names |= {"Country/Region": "country_region", "?": ""}
    assert list(map(normalized_name, names)) == list(names.values())
    assert all(normalized_name(name) == name for name in names.values())
