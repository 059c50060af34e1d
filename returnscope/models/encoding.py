"""Encode feature columns as model inputs: standardised numerics and one-hot indicators.

Spark ML's scaler uses the sample standard deviation and its indexer cannot distinguish null from an
unseen value. Here the statistics are aggregated once and then applied as plain column expressions.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.literals import array_literal
from returnscope.operators.profile import value_counts
from returnscope.runtime.actions import collect_bounded, run_concurrently

# A model has one weight per input, so cap cardinality to reject id columns used as categoricals.
MAX_INPUTS = 100_000

# Up to this many category values, a linear search is cheaper than a hash lookup.
SEARCHED_VALUES = 128


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns. ``drop_first`` omits each categorical column's lowest value."""

    numerics: tuple[str, ...]
    categories: tuple[str, ...]
    drop_first: bool = False

    @property
    def names(self) -> tuple[str, ...]:
        """All feature columns, numerics first."""
        return self.numerics + self.categories

    def is_complete(self, rows: DataFrame) -> Column:
        """Return a predicate that checks all numeric features present in ``rows`` are non-null."""
        not_null = (
            F.col(name).isNotNull() for name in self.numerics if name in rows.columns
        )
        return reduce(and_, not_null, F.lit(True))


@dataclass(frozen=True)
class Summary:
    """The row count, class balance and feature statistics of a labelled dataset."""

    n_rows: int
    n_returns: int
    means: dict[str, float | None]
    deviations: dict[str, float | None]
    value_counts: dict[str, dict[str | None, int]]

    def require_both_classes(self) -> None:
        """Raise ``ValueError`` unless both returned and kept orders are present."""
        if not 0 < self.n_returns < self.n_rows:
            raise ValueError(
                "Training needs both returned and kept orders, "
                f"but {self.n_returns} of {self.n_rows} usable training orders were returned"
            )

    def balanced_weights(self) -> tuple[float, float]:
        """Return balanced class weights for kept and returned orders, respectively."""
        n_kept = self.n_rows - self.n_returns
        return self.n_rows / (2 * n_kept), self.n_rows / (2 * self.n_returns)


def summarize(examples: DataFrame, features: FeatureSet) -> Summary:
    """Summarise labelled ``examples``. Category values are sorted, with null last."""
    (means, stddevs), counts = run_concurrently(
        examples.sparkSession,
        lambda: _moments(examples, features.numerics),
        lambda: _category_counts(examples, [*features.categories, "returned"]),
    )
    label_counts = counts.pop("returned")
    return Summary(
        sum(label_counts.values()), label_counts.get("1", 0), means, stddevs, counts
    )


@dataclass(frozen=True)
class Encoder:
    """Scaling parameters and category vocabularies learned from the training data."""

    centers: dict[str, float | None]
    scales: dict[str, float]
    values: dict[str, list[str | None]]

    @classmethod
    def learn(
        cls, summary: Summary, *, standardize: bool, drop_first: bool
    ) -> "Encoder":
        """Build an encoder from ``summary``. Constant numeric features get a scale of 1."""
        return cls(
            centers={
                name: mean if standardize else 0.0
                for name, mean in summary.means.items()
            },
            scales={
                name: stddev if standardize and stddev else 1.0
                for name, stddev in summary.deviations.items()
            },
            values={
                name: list(counts)[1:] if drop_first else list(counts)
                for name, counts in summary.value_counts.items()
            },
        )

    @property
    def indicators(self) -> list[tuple[str, str | None]]:
        """The column name and category value of each one-hot indicator."""
        return [
            (name, value) for name, values in self.values.items() for value in values
        ]

    @property
    def terms(self) -> list[dict]:
        """The source ``feature`` column of each input and its ``category`` value, if any."""
        inputs = [*dict.fromkeys(self.centers).items(), *self.indicators]
        return [{"feature": name, "category": value} for name, value in inputs]

    @property
    def input_names(self) -> list[str]:
        """Numeric feature names, then indicator names like ``order_month_6`` or ``region_nan``."""
        indicator_names = (
            f"{name}_{'nan' if value is None else value}"
            for name, value in self.indicators
        )
        return [*self.centers, *indicator_names]

    def scaled(self) -> dict[str, Column]:
        """Return the centred and scaled expression for each numeric feature."""
        return {
            name: (F.col(name) - F.lit(center).cast("double")) / self.scales[name]
            for name, center in self.centers.items()
        }

    def active(self) -> dict[str, Column]:
        """Return each categorical column's active indicator index, or null if out of vocabulary."""
        indices, offset = {}, 0
        for name, values in self.values.items():
            indices[name] = offset + self._position(name)
            offset += len(values)
        return indices

    def inputs(self) -> Column:
        """Return all inputs as one array, in the order of ``input_names``."""
        arrays = [F.array(*self.scaled().values())]
        for name, values in self.values.items():
            leading_zeros = F.coalesce(self._position(name), F.lit(len(values)))
            padded = F.concat(
                _zeros(leading_zeros), F.lit([1.0]), _zeros(F.lit(len(values)))
            )
            arrays.append(F.slice(padded, 1, len(values)))
        return F.concat(*arrays)

    def compact_inputs(self) -> Column:
        """Return a struct of scaled numerics, then each categorical's active input index or -1."""
        indices = (
            F.coalesce(len(self.centers) + i, F.lit(-1)) for i in self.active().values()
        )
        fields = [*self.scaled().values(), *indices]
        return F.struct(
            *(field.alias(f"part_{index}") for index, field in enumerate(fields))
        )

    def with_vectors(self, rows: DataFrame) -> DataFrame:
        """Add all inputs to ``rows`` as the Spark ML vector ``features``, sparse where smaller."""
        # Out-of-vocabulary values map to an extra last index, which sets no indicator.
        index_cols = {
            f"_{name}": F.coalesce(self._position(name), F.lit(len(values))).alias(
                f"_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}},
            )
            for name, values in self.values.items()
            if values
        }
        one_hot_cols = [f"{name}_indicators" for name in index_cols]
        numerics = array_to_vector(F.array(*self.scaled().values())).alias(
            "_numerics", metadata={"ml_attr": {"num_attrs": len(self.centers)}}
        )
        encoded_df = rows.select("*", numerics, *index_cols.values())
        if index_cols:
            one_hot = OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=["_numerics", *one_hot_cols], outputCol="features"
        )
        # Drop the per-attribute metadata so trees treat indicators as continuous features.
        metadata = {"ml_attr": {"num_attrs": len(self.input_names)}}
        assembled_df = assembler.transform(encoded_df).withMetadata(
            "features", metadata
        )
        return assembled_df.select(*rows.columns, "features")

    def _position(self, name: str) -> Column:
        """Return the value's index in the column's vocabulary, or null if it is not listed."""
        values = self.values[name]
        text = F.col(name).cast("string")
        index = (
            _index_by_search if len(values) <= SEARCHED_VALUES else _index_by_hash
        )(values, text)
        if None not in values:
            return index
        return F.when(F.isnull(name), values.index(None)).otherwise(index)


def _index_by_search(values: list[str | None], text: Column) -> Column:
    position = F.array_position(array_literal(values, "array<string>"), text).cast(
        "int"
    )
    return F.get(array_literal([None, *range(len(values))], "array<int>"), position)


def _index_by_hash(values: list[str | None], text: Column) -> Column:
    """Look up a value's index in a hash table, so large vocabularies cost no more per row."""
    buckets = [{"values": [], "positions": []} for _ in range(len(values) + 1)]
    for position, value in enumerate(values):
        if value is not None:
            bucket = buckets[zlib.crc32(value.encode()) % len(buckets)]
            bucket["values"].append(value)
            bucket["positions"].append(position)
    table = array_literal(
        buckets, "array<struct<values array<string>, positions array<int>>>"
    )
    bucket = F.get(table, (F.crc32(text.cast("binary")) % len(buckets)).cast("int"))
    return F.get(
        bucket["positions"], F.array_position(bucket["values"], text).cast("int") - 1
    )


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0.0), count)


def _moments(examples: DataFrame, numerics: Sequence[str]) -> tuple[dict, dict]:
    """Return means and population standard deviations, avoiding rounding error for constants."""
    if not numerics:
        return {}, {}
    agg_exprs = (
        F.when(
            F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name))
        ).otherwise(F.array(F.min(name), F.lit(0.0)))
        for name in numerics
    )
    means, stddevs = zip(*examples.agg(*agg_exprs).first())
    return dict(zip(numerics, means)), dict(zip(numerics, stddevs))


def _category_counts(examples: DataFrame, categories: Sequence[str]) -> dict[str, dict]:
    counts_df = value_counts(examples, categories, "string").filter(F.col("n_rows") > 0)
    rows = collect_bounded(counts_df, MAX_INPUTS, "category values")
    dtypes = dict(examples.dtypes)
    counts = {}
    for name in categories:
        col_counts = {row.value: row.n_rows for row in rows if row.column_name == name}
        values = sorted(
            col_counts.keys() - {None}, key=int if dtypes[name].endswith("int") else str
        )
        counts[name] = {
            value: col_counts[value] for value in [*values, None] if value in col_counts
        }
    return counts
