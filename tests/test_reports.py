"""Tests for reports and data quality checks: JSON output, tie-breaking and approximation error."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pytest

from returnscope.models.encoding import FeatureSet
from returnscope.models.periods import SplitPeriods
from returnscope.models.recipes import Recipe
from returnscope.plans.quality import database as database_quality
from returnscope.plans.quality import labeled_orders
from returnscope.plans.reports import catalog, customers, database, exploration
from tests.builders import append_rows, load, make_edge_case_orders, order
from tests.comparison import assert_matches_definition, assert_same_rows, query


def document(warehouse, name) -> dict:
    (path,) = Path(warehouse.location(name)).glob("*.json")
    return json.loads(path.read_text(encoding="utf-8"))


def test_eda_report_lists_sections_and_groups_in_natural_order(spark, small, warehouse):
    exploration.eda_report(spark, small, warehouse.root)
    report = document(warehouse, "eda")
    assert list(report) == list(exploration.section_labels())
    labels = [group["group_label"] for group in report["order_value"]]
    assert labels == ["≤$50", "$50–150", "$150–400", ">$400", None]
    assert (
        len({sum(group["n_orders"] for group in groups) for groups in report.values()})
        == 1
    )


def test_ties_resolve_to_first_group_for_high_and_last_for_low(spark, data, warehouse):
    rows = [
        order("A", "C", None, region="b", total_sales=500.0),
        order("B", "C", None, region=None, total_sales=10.0),
        order("C", "C", None, region="a", total_sales=100.0),
    ]
    append_rows(data, "labeled_orders", rows)
    insights = exploration.business_insights(spark, data, warehouse.root)
    expected = [
        ("region", "a", None),
        ("order_value", "≤$50", ">$400"),
        ("discount", "0%", "0%"),
    ]
    assert_same_rows(insights.select("section", "high_group", "low_group"), expected)
    assert document(warehouse, "insights")["prior_return_test"]["n2"] == 3


def test_catalog_document_describes_every_report(spark, tiny, warehouse):
    catalog.report_catalog(spark, tiny, warehouse.root)
    reports = document(warehouse, "report_catalog")
    assert list(reports) == list(catalog.REPORTS)
    for report in reports.values():
        assert report["title"] and "FROM clean_orders" in report["statement"]
        assert [list(row) for row in report["rows"]] == [report["columns"]] * len(
            report["rows"]
        )
    by_region = catalog.run_report(spark, tiny, name="by_region")
    assert_same_rows(by_region, (row.values() for row in reports["by_region"]["rows"]))
    with pytest.raises(ValueError, match="no report 'by_moon'"):
        catalog.run_report(spark, tiny, name="by_moon")


def test_ad_hoc_sql_can_query_clean_orders(spark, data):
    append_rows(
        data,
        "labeled_orders",
        [order("A", "O'Neil", None)] * 2 + [order("B", "C", None)],
    )
    orders = catalog.run_sql(
        spark, data, statement="SELECT * FROM clean_orders WHERE returned = 0"
    )
    statement = "SELECT order_id FROM clean_orders WHERE customer_id = :customer"
    assert_same_rows(
        catalog.query_orders(orders, statement, {"customer": "O'Neil"}), [["A"]]
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [(" B. ", ["ab.", "AB."]), ("%", ["a%_"]), ("b_", []), ("é", ["É"]), ("", None)],
)
def test_search_is_literal_and_case_insensitive(spark, data, text, found):
    ids = ["ab.", "AB.", "abc", "a%_", "É"]
    append_rows(data, "labeled_orders", [order(key, key, None) for key in ids])
    matches = customers.customer_search(spark, data, text=text).select(
        "customer_id", "n_total"
    )
    assert_same_rows(matches, [(key, 5) for key in (ids if found is None else found)])


def test_quality_report_includes_nested_profiles(spark, tiny, warehouse):
    labeled_orders.quality_report(spark, tiny, warehouse.root)
    report = document(warehouse, "data_quality")
    assert (
        sum(year["n_orders"] for year in report["orders_by_year"]) == report["n_orders"]
    )
    expected_sections = {
        "columns": labeled_orders.column_profile(spark, tiny),
        "numeric_summary": labeled_orders.numeric_summary(spark, tiny),
        "values": labeled_orders.domain_values(spark, tiny).drop("value_no"),
    }
    for name, expected in expected_sections.items():
        assert_same_rows((row.values() for row in report[name]), expected)


def test_quality_report_raises_on_duplicate_order_id_after_cleaning(spark, data):
    append_rows(
        data,
        "labeled_orders",
        [order("A", "C", None), order("A", "C", None, returned=1)],
    )
    with pytest.raises(ValueError, match="order_id is not a primary key: 'A'"):
        labeled_orders.quality_report(spark, data)


def test_primary_key_violations_are_counted(spark, tiny, data):
    for table in database_quality.PRIMARY_KEYS:
        append_rows(data, table, load(tiny, table))
        append_rows(
            data, table, [*load(tiny, table).slice(0, 3).to_pylist() * 2, {}, {}]
        )
    checks = database_quality.primary_key_checks(spark, data)
    assert_matches_definition(checks, "primary_key_checks", data)
    assert_same_rows(checks.select("n_null_keys", "n_repeated_keys"), [(2, 3)] * 5)


def test_recipe_rejects_features_with_target_leakage():
    with pytest.raises(ValueError, match="placed: profit, returned"):
        Recipe(
            "leaky",
            FeatureSet(("profit", "quantity"), ("returned",)),
            SplitPeriods(),
            {},
        )


@pytest.fixture(params=["large", "odd"])
def sketched(request, data_root, data) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    append_rows(data, "labeled_orders", make_edge_case_orders())
    customer_ids = {"A": "", "B": None, "C": "", "D": "c"}
    orders = [
        {"order_id": oid, "customer_id": cid} for oid, cid in customer_ids.items()
    ]
    append_rows(data, "shop_orders", orders)
    append_rows(
        data,
        "shop_products",
        [{"product_id": "p", "category": ""}, {"product_id": "q"}],
    )
    items = ["Ap", "Ap", "Bq", "Cp", "Dp", "D?", "?p"]
    append_rows(
        data,
        "order_items",
        [{"order_id": oid, "product_id": pid} for oid, pid in items],
    )
    append_rows(data, "order_returns", [{"order_id": "A"}, {"order_id": "A"}, {}])
    return data


def test_approx_category_reach_is_within_five_percent(spark, sketched):
    exact = query(
        sketched,
        """SELECT category, year(order_date), count(*), count(DISTINCT order_id),
               count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM order_returns)),
               count(DISTINCT customer_id)
           FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
           GROUP BY 1, 2""",
    )
    reach = database.approx_category_reach(spark, sketched).collect()
    expected = {row[:-1]: row[-1] for row in exact}
    assert {row[:-1]: row[-1] for row in reach} == pytest.approx(expected, rel=0.05)
