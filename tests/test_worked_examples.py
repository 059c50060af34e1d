"""Test jobs against hand-computed results on small datasets with ties, nulls and edge cases."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from returnscope.jobs import all_jobs
from returnscope.sources.schemas import SCHEMAS, SHEET_DEFAULTS
from tests.builders import ARROW_TYPES, append_rows, order
from tests.comparison import assert_same_rows

JOBS = all_jobs()
JAN = {day: date(2020, 1, day) for day in range(1, 32)}
NEW_YEARS_EVE = date(2019, 12, 31)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_order_lines(*rows: tuple) -> list[dict]:
    decimal_rows = (
        (
            item_id,
            order_id,
            product_id,
            sales and Decimal(sales),
            quantity,
            discount and Decimal(discount),
        )
        for item_id, (order_id, product_id, sales, quantity, discount) in enumerate(
            rows
        )
    )
    return make_rows(
        "item_id order_id product_id sales quantity discount", *decimal_rows
    )


SHEET = make_rows(
    "row_id order_id order_date postal_code customer_id customer_name product_id category sales",
    (30, "A", JAN[2], "01", "C", "Ann", "P", "Toys", 5.0),
    (7, "A", None, "007", "C", "ann", "P", None, -1.0),
    (31, "A", JAN[2], "01", "C", "Ann", "P", "Toys", 5.0),
    (9, "a", JAN[3], None, None, "Nobody", "p ", "Tools", None),
    (2, None, JAN[4], "9", "D", None, None, "Lost", 2.0),
)

TABLES = {
    "shop_customers": make_rows(
        "customer_id customer_name segment", ("C", "Ann", "Home"), ("D",)
    ),
    "shop_products": make_rows(
        "product_id category", ("P", "Toys"), ("Q", "Art"), ("N", None)
    ),
    "shop_orders": make_rows(
        "order_id order_date ship_date customer_id market",
        ("A", JAN[5], JAN[8], "C", "US"),
        ("B", JAN[5], JAN[4], "C", "US"),
        ("E", NEW_YEARS_EVE, None, "c", "EU"),
        ("F", JAN[31], JAN[31], None, "US"),
        ("U", None, JAN[1], "D", None),
    ),
    "order_items": make_order_lines(
        ("A", "P", "10", 1, "0.1"),
        ("A", "P", "10", 1, "0.4"),
        ("A", "Q", "10000", 0, None),
        ("A", "gone", "10000.0001", 5, "0.7"),
        ("B", "P", "-1", -1, "0"),
        ("E", "P", "3", None, None),
        ("U", "N", None, None, None),
        ("a", "gone", "1", 1, None),
        (None, None, "1", 1, None),
    ),
    "order_returns": make_rows(
        "return_id order_id returned_flag",
        (1, "A", "Yes"),
        (2, "A", None),
        (3, "A", "Yes"),
        (4, "U", "No"),
        (5, "b", "Yes"),
        (6, None, "Yes"),
    ),
    "labeled_orders": [
        *[order("B", "C", "2020-01-05", 1, total_sales=10.0, region=None)] * 3,
        order("a", "C", "2020-01-05", total_sales=None, total_quantity=-2),
        order("X", "C", "2020-01-09", total_sales=50.0, average_discount=0.5),
        *[order("Y", "C", "2020-01-09", 1, total_sales=-6.0, average_discount=None)]
        * 2,
        order("0", "C", None, total_sales=6.0),
        order("L", "c", None, total_quantity=4),
    ],
    "history_lookups": make_rows(
        "lookup_id customer_id as_of",
        (1, "C", JAN[5]),
        (2, "C", JAN[9]),
        (3, "c", JAN[1]),
        (4, "D", JAN[31]),
        (5, "", JAN[9]),
        (6, "C", None),
    ),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    for table, rows in TABLES.items():
        append_rows(data_dir, table, rows)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS["order_sheet"].items()}
    )
    append_rows(
        data_dir,
        "order_sheet",
        pa.Table.from_pylist(SHEET, schema).drop(list(SHEET_DEFAULTS)),
    )
    return str(data_dir)


def test_customer_rankings_break_ties_by_order_count_then_id_and_apply_limit(
    spark, data
):
    labels_by_customer = {"most": "111000", "a": "1100", "Z": "1100", "two": "11"}
    labels_by_customer |= {f"n{n:03d}": "000" if n < 20 else "0" for n in range(400)}
    rows = [
        order(f"{customer_id}-{n}", customer_id, None, int(label), total_sales=None)
        for customer_id, labels in labels_by_customer.items()
        for n, label in enumerate(labels)
    ]
    append_rows(data, "labeled_orders", rows)
    top_rows = [
        ("most", 1, 6, 3, 0.5, None),
        ("Z", 2, 4, 2, 0.5, None),
        ("a", 3, 4, 2, 0.5, None),
    ]
    top_rows += [(f"n{n:03d}", n + 4, 3, 0, 0.0, None) for n in range(12)]
    assert_same_rows(JOBS["top_repeat_returners"](spark, data), top_rows)
    directory_df = JOBS["customer_directory"](spark, data).filter(
        "rank_no IN (2, 24) OR rank_no >= 400"
    )
    expected = [("Z", 2, 4, 2, None, 404), ("two", 24, 2, 2, None, 404)]
    assert_same_rows(directory_df, [*expected, ("n395", 400, 1, 0, None, 404)])


def test_high_value_customers_requires_six_orders_with_lines_and_rounds_half_up(
    spark, data
):
    order_counts = {"many": 32, "six": 6, "Six": 6, "five": 6, "unknown": 6}
    orders = [
        (f"{customer}-{n}", customer)
        for customer, count in order_counts.items()
        for n in range(count)
    ]
    lines = [
        (order_id, "?", None if customer == "Six" else "2", 1, None)
        for order_id, customer in orders
    ]
    returned_ids = [
        "many-0",
        "many-0",
        "many-0",
        "six-1",
        "Six-1",
        "five-1",
        "unknown-1",
    ]
    customers = (
        (customer, "Lee") for customer in order_counts if customer != "unknown"
    )
    append_rows(
        data, "shop_customers", make_rows("customer_id customer_name", *customers)
    )
    append_rows(data, "shop_orders", make_rows("order_id customer_id", *orders))
    append_rows(
        data,
        "order_items",
        make_order_lines(lines[0], *(row for row in lines if row[0] != "five-0")),
    )
    append_rows(
        data, "order_returns", make_rows("return_id order_id", *enumerate(returned_ids))
    )
    expected = [
        ("Six", 1, "Lee", 6, 1, 16.67, None, 6, None),
        ("six", 2, "Lee", 6, 1, 16.67, 12.0, 6, 12.0),
        ("many", 3, "Lee", 32, 1, 3.13, 66.0, 37, 74.0),
    ]
    assert_same_rows(JOBS["high_value_customers"](spark, data), expected)
