"""Chronological splits and cross-validation folds that prevent temporal leakage."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.calendar import order_sort_keys
from returnscope.functions.rates import return_counts, return_rate
from returnscope.operators.running_totals import running_totals

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
N_FOLDS = 3


@dataclass(frozen=True)
class SplitPeriods:
    """The inclusive end date of each split. Orders outside all splits are labelled ``rest``."""

    train_end: date = date(2019, 12, 31)
    validation_end: date = date(2020, 12, 31)
    test_end: date | None = None
    rest: str = "undated"

    def through(self, split: str) -> Column:
        """Return a predicate for orders in ``split`` or an earlier split."""
        end_date = {
            TRAIN: self.train_end,
            VALIDATION: self.validation_end,
            TEST: self.test_end,
        }[split]
        return (
            F.col("order_date") <= end_date
            if end_date
            else F.col("order_date").isNotNull()
        )

    def split(self) -> Column:
        """Return a column with the name of each order's split."""
        split_cases = (F.when(self.through(split), split) for split in SPLITS)
        return F.coalesce(*split_cases, F.lit(self.rest)).alias("split")


def filter_splits(examples: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is one of ``splits``."""
    return examples.filter(F.col("split").isin(*splits))


def summarize_splits(
    orders: DataFrame, periods: SplitPeriods, is_usable: Column
) -> DataFrame:
    """Summarize each split's size, date range and class balance, with class weights for train."""
    split_stats = orders.groupBy(periods.split()).agg(
        *return_counts(),
        return_rate(),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_if(is_usable).alias("n_usable"),
        F.count_if(is_usable & (F.col("returned") == 1)).alias("usable_returns"),
    )
    n_usable = F.col("n_usable")
    n_returned = F.col("usable_returns")
    weights = {
        "weight_returned": F.try_divide(n_usable, 2 * n_returned),
        "weight_kept": F.try_divide(n_usable, 2 * (n_usable - n_returned)),
        "prior": F.try_divide(n_returned, n_usable),
        "positive_scale": F.coalesce(
            F.try_divide(n_usable - n_returned, n_returned), F.lit(1.0)
        ),
    }
    train_weights = {
        name: F.when(F.col("split") == TRAIN, value) for name, value in weights.items()
    }
    return split_stats.withColumns(train_weights).drop("usable_returns")


def with_folds(orders: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a chronological ``row_no`` and a ``test_fold`` for expanding-window cross-validation.

    The last ``n_folds`` equal-sized blocks of orders are the test folds; earlier orders have
    ``test_fold`` 0. Fold k trains on all rows with a lower ``test_fold``.
    """
    counts_df = running_totals(
        orders,
        [],
        order_sort_keys(),
        sums={"n_before": F.lit(1)},
        totals={"n_all": F.lit(1)},
    )
    row_no = F.col("n_before") + 1
    fold_size = F.floor(F.col("n_all") / (n_folds + 1))
    n_later_folds = F.floor(F.try_divide(F.col("n_all") - row_no, fold_size))
    test_fold = F.greatest(n_folds - n_later_folds, F.lit(0)).cast("int")
    return counts_df.select(
        *orders.columns, row_no.alias("row_no"), test_fold.alias("test_fold")
    )
