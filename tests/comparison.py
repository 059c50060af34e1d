"""Compare results with expected rows and with plain-SQL definitions."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from returnscope.definitions import get_sql_definition
from returnscope.sources.schemas import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table)
    return connection


def query(data_dir, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def run_definition(data_dir, name: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_sql_definition(name)).df()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles to about nine digits."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_definition(result: DataFrame, name: str, data_dir) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL definition ``name``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_sql_definition(name))
        schema = [
            (col, DUCKDB_TYPES.get(dtype, dtype.upper()))
            for col, dtype in result.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert schema == expected_schema, f"{schema} != {expected_schema}"
        assert_same_rows(result, expected.fetchall())


def _sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def _normalize_value(value):
    return int(value.timestamp()) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    doubles = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return repr(exact_values), doubles


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
