"""Schema definitions for all input tables."""

import re

SCHEMAS: dict[str, dict[str, str]] = {
    "shop_customers": {
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
    },
    "shop_products": {
        "product_id": "string",
        "category": "string",
        "sub_category": "string",
        "product_name": "string",
    },
    "shop_orders": {
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "customer_id": "string",
        "market": "string",
        "region": "string",
        "country": "string",
        "state": "string",
        "city": "string",
        "postal_code": "string",
        "order_priority": "string",
    },
    "order_items": {
        "item_id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "sales": "decimal(10,4)",
        "quantity": "int",
        "discount": "decimal(5,4)",
        "profit": "decimal(10,4)",
        "shipping_cost": "decimal(10,4)",
    },
    "order_returns": {
        "return_id": "bigint",
        "order_id": "string",
        "market": "string",
        "returned_flag": "string",
    },
    "order_sheet": {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "customer_id": "string",
        "market": "string",
        "region": "string",
        "country": "string",
        "state": "string",
        "city": "string",
        "postal_code": "string",
        "order_priority": "string",
        "customer_name": "string",
        "segment": "string",
        "product_id": "string",
        "category": "string",
        "sub_category": "string",
        "product_name": "string",
        "sales": "double",
        "quantity": "int",
        "discount": "double",
        "profit": "double",
        "shipping_cost": "double",
    },
    "return_sheet": {"order_id": "string", "market": "string", "returned": "string"},
    "export_files": {"file_name": "string", "kind": "string", "content": "binary"},
    "labeled_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "market": "string",
        "region": "string",
        "country": "string",
        "segment": "string",
        "order_priority": "string",
        "total_sales": "double",
        "total_quantity": "int",
        "average_discount": "double",
        "max_discount": "double",
        "number_of_products": "int",
        "number_of_categories": "int",
        "returned": "int",
    },
    "history_lookups": {
        "lookup_id": "bigint",
        "customer_id": "string",
        "as_of": "date",
        "market": "string",
        "with_rows": "boolean",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "score_log": {
        "order_id": "string",
        "model": "string",
        "split": "string",
        "returned": "int",
        "score": "double",
    },
}

# Defaults for optional columns, and column name aliases, in sheets and export files.
SHEET_DEFAULTS = {"market": "US", "order_priority": "Medium", "shipping_cost": 0.0}
SHEET_SYNONYMS = {"country_region": "country"}

NAME_PART = "[A-Za-z0-9]+"


def normalized_name(header: str) -> str:
    """Normalize a header to a snake_case column name: ``' Sales ($)'`` becomes ``sales``."""
    return "_".join(re.findall(NAME_PART, header)).lower()


def declared_name(header: str) -> str:
    """Return the canonical column name for ``header``, resolving aliases."""
    name = normalized_name(header)
    return SHEET_SYNONYMS.get(name, name)


def get_schema(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
