"""Helpers to build small input tables and inject job failures. All rows are synthetic."""

import random
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from returnscope.runtime import files
from returnscope.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_rows(data_dir, table: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to a table as one Parquet file. Columns missing from a row are null."""
    if isinstance(rows, list):
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
        )
        rows = pa.Table.from_pylist(rows, schema)
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def load(data_dir, table: str) -> pa.Table:
    """Read an entire input table as an Arrow table."""
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def order(
    order_id: str, customer_id: str, day: str | None, returned: int = 0, **fields
) -> dict:
    """Build a labelled order with default values that ``fields`` can override."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": day and date.fromisoformat(day),
        "market": "US",
        "region": "Lakes",
        "country": "Guam",
        "segment": "Household",
        "order_priority": "Medium",
        "total_sales": 100.0,
        "total_quantity": 1,
        "average_discount": 0.0,
        "max_discount": 0.0,
        "number_of_products": 1,
        "number_of_categories": 1,
        "returned": returned,
        **fields,
    }


def make_edge_case_orders(n_orders: int = 600) -> list[dict]:
    """Build orders with a hot customer, duplicates, nulls, outliers and rare or late categories."""
    rng, rows = random.Random(9), []
    for i in range(n_orders):
        day = date(2018, 1, 1) + timedelta(rng.randrange(0, 1400, 9))
        sales = rng.lognormvariate(4, 1)
        regions = ["Lakes"] * 9 + ["Coast"] * 9 + ["lakes ", "", None, 'Côte "d’Or"']
        row = order(
            f"order-{i}",
            "guest" if i % 3 == 0 else f"customer-{rng.randrange(60)}",
            None if i % 53 == 0 else day.isoformat(),
            returned=int(rng.random() < sales / (sales + 200)),
            region=rng.choice(regions + ["Frontier"] * 3 * (day.year > 2019)),
            total_sales={7: None, 8: -sales, 9: 500 * sales}.get(i % 97, sales),
            total_quantity=rng.randrange(-1, 9),
            average_discount=rng.random(),
        )
        rows += [row] * (1 + 2 * row["returned"])
    return rows


def make_score_rows(model: str, split: str, pairs) -> list[dict]:
    """Build score log rows from (score, label) pairs."""
    return [
        {
            "order_id": f"{split}-{n}",
            "model": model,
            "split": split,
            "score": s,
            "returned": y,
        }
        for n, (s, y) in enumerate(pairs)
    ]


@contextmanager
def stopping_at(output: str, version: int = 1, *, after: bool = False):
    """Inject and expect a failure just before or after ``version`` of ``output`` is committed."""
    create_text = files.create_text

    def create_text_or_fail(spark, path, text):
        should_fail = path.endswith(f"/{output}/_versions/{version:08d}.json")
        if after or not should_fail:
            create_text(spark, path, text)
        if should_fail:
            raise OSError("simulated stop")

    with mock.patch.object(files, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield
