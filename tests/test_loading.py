"""Tests for workbook loads and incremental merges: published tables and failure recovery."""

from datetime import date

import pytest

from returnscope.orders import workbook as workbook_rules
from returnscope.plans.loading import merges, workbook
from tests.builders import append_rows, stopping_at
from tests.comparison import assert_matches_definition, assert_same_rows, query


def test_rerun_after_failure_loads_same_tables(spark, tiny, warehouse):
    with stopping_at("orders"):
        workbook.load_order_database(spark, tiny, warehouse.root)
    first_returns = warehouse.read("returns")
    workbook.load_order_database(spark, tiny, warehouse.root)

    for table in ("customers", "products", "orders", "order_items"):
        assert_matches_definition(warehouse.read(table), f"extract_{table}", tiny)
    returns = warehouse.read("returns")
    assert returns.columns == ["return_id", "order_id", "market", "returned_flag"]
    assert_same_rows(returns, first_returns)
    expected = query(tiny, "SELECT order_id, 'US', returned FROM return_sheet")
    assert_same_rows(returns.drop("return_id"), expected)


def test_duplicate_return_rows_get_consecutive_ids(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(workbook_rules, "COPIES_PER_RUN", 4)
    rows = [("A", "US", "Yes")] * 9 + [(None, "US", None)] * 4
    rows += [(f"B{n}", "US", "Yes") for n in range(50)]
    sheet = spark.createDataFrame(
        rows, "order_id string, market string, returned string"
    )
    lines = workbook_rules.build_return_lines(sheet)
    assert_same_rows(lines.select("return_id"), zip(range(1, 64)))
    assert_same_rows(lines.drop("return_id"), rows)


def test_conflicting_customer_versions_are_stored_separately(spark, data, warehouse):
    names = {7: "Ann", 2: None, 9: "Ann", 5: None}
    lines = [
        {"row_id": n, "customer_id": "C", "customer_name": name}
        for n, name in names.items()
    ]
    append_rows(data, "order_sheet", [*lines, {"row_id": 1, "customer_name": "Nobody"}])
    assert_same_rows(
        workbook.extract_customers(spark, data, warehouse.root), [("C", None, None)]
    )
    assert_same_rows(warehouse.read("customer_versions"), [("C", "Ann", None, 2, 7)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.upsert_orders_from_sheet, "merged_orders"),
        (merges.late_returns_relabel, "order_labels"),
    ],
)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, small, warehouse, job, table
):
    with stopping_at(table, version=2):
        job(spark, small, warehouse.root)
    assert warehouse.last_batch(table) is None

    assert_matches_definition(job(spark, small, warehouse.root), job.__name__, small)
    merged = warehouse.read(table)
    assert_matches_definition(job(spark, small, warehouse.root), job.__name__, small)
    assert_same_rows(warehouse.read(table), merged)


def test_return_sheets_are_merged_incrementally(spark, data, warehouse):
    dated_orders = [
        {"order_id": order_id, "customer_id": "C", "order_date": date(2020, 1, day)}
        for day, order_id in enumerate("ABC", start=1)
    ]
    append_rows(
        data, "shop_orders", [*dated_orders, {"order_id": "X"}, {"order_id": "Y"}]
    )
    append_rows(data, "order_returns", [])
    append_rows(
        data, "return_sheet", [{"order_id": key} for key in ("B", "B", "X", "?", None)]
    )
    merges.late_returns_relabel(spark, data, warehouse.root)
    assert_same_rows(warehouse.read("unmatched_returns"), [("?", 1), (None, 1)])

    append_rows(data, "return_sheet", [{"order_id": "A"}])
    changes = merges.late_returns_relabel(spark, data, warehouse.root)
    expected = [("A", "C", 0, 1, 0, 0), ("B", "C", 1, 1, 0, 1), ("C", "C", 0, 0, 1, 2)]
    assert_same_rows(changes, expected)
    labels = warehouse.read("order_labels").select(
        "order_id", "returned", "previous_returns"
    )
    assert_same_rows(
        labels, [("A", 1, 0), ("B", 1, 1), ("C", 0, 2), ("X", 1, 0), ("Y", 0, 0)]
    )


def test_replayed_sheet_does_not_overwrite_later_update(spark, tmp_path, warehouse):
    for sheet, city in {"A": "Lyon", "B": "Paris"}.items():
        append_rows(tmp_path / sheet, "shop_orders", [])
        append_rows(
            tmp_path / sheet,
            "order_sheet",
            [{"row_id": 1, "order_id": "X", "city": city}],
        )
    results = [
        merges.upsert_orders_from_sheet(
            spark, str(tmp_path / sheet), warehouse.root
        ).first()
        for sheet in "ABA"
    ]
    expected = [("Lyon", "inserted"), ("Paris", "updated"), ("Paris", "inserted")]
    assert [(row.city, row.action) for row in results] == expected
