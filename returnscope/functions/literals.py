"""Literals for embedding lookup tables in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Build an array literal of values or records, which Spark constant-folds during planning."""
    return F.from_json(
        F.lit(json.dumps(values, default=str)), data_type, {"mode": "FAILFAST"}
    )
