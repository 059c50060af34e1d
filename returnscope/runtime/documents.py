"""Incremental serialization of JSON documents whose arrays may not fit in memory."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_record(*columns: str) -> Column:
    """Serialize the given columns to a JSON object in a string column named ``record``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record")


def stream_records_by_group(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Iterator[dict]]:
    """Return an iterator of parsed ``record`` values for each group, sorted by ``order_by``.

    The iterators share one sorted result that is fetched a partition at a time, so they must be
    consumed in the order of ``groups``.
    """
    sorted_df = df.orderBy(
        F.array_position(F.lit(list(groups)), F.col(group_col)), *order_by
    )
    row_iter = sorted_df.select(group_col, "record").toLocalIterator()
    next_row = next(row_iter, None)

    def iter_records(group: str) -> Iterator[dict]:
        nonlocal next_row
        while next_row and next_row[group_col] == group:
            yield json.loads(next_row.record)
            next_row = next(row_iter, None)

    return {group: iter_records(group) for group in groups}


def iter_json_chunks(value) -> Iterator[str]:
    """Yield ``value`` as chunks of JSON text, serializing iterators as arrays."""
    if isinstance(value, Mapping):
        yield "{"
        for index, (key, item) in enumerate(value.items()):
            yield f"{',' if index else ''}\n{json.dumps(key)}: "
            yield from iter_json_chunks(item)
        yield "\n}"
    elif isinstance(value, Iterator):
        yield "["
        for index, item in enumerate(value):
            yield f"{',' if index else ''}\n  {json.dumps(item)}"
        yield "\n]"
    else:
        yield json.dumps(value, default=str)
