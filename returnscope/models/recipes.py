"""Training configurations for the two return models: features, splits and candidate learners."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.models.base import Baseline, Learner, Model
from returnscope.models.encoding import FeatureSet, summarize
from returnscope.models.logistic import Logistic
from returnscope.models.periods import N_FOLDS, TEST, TRAIN, SplitPeriods, filter_splits
from returnscope.models.trees import Boosting, Forest
from returnscope.orders.history import HISTORY_COLUMNS
from returnscope.orders.leakage import require_no_leakage

UNUSABLE = "unusable"


@dataclass(frozen=True)
class Recipe:
    """Configuration for training a model from a feature table.

    Ties go to the earlier entry in ``candidates``. The selected candidate is cross-validated on
    ``n_folds`` folds; 0 disables cross-validation.
    """

    name: str
    features: FeatureSet
    periods: SplitPeriods
    candidates: Mapping[str, Learner]
    n_folds: int = 0

    def __post_init__(self):
        require_no_leakage(self.features.names)

    def is_usable(self, orders: DataFrame) -> Column:
        """Return a predicate for orders within a split period and with no null numeric features."""
        return self.periods.through(TEST) & self.features.is_complete(orders)

    @property
    def example_columns(self) -> tuple[str, ...]:
        """The columns required for training."""
        return (
            "order_id",
            "customer_id",
            "order_date",
            "returned",
            *self.features.names,
            "split",
        )

    def with_split(self, feature_table: DataFrame) -> DataFrame:
        """Add a ``split`` column to ``feature_table``, set to ``UNUSABLE`` for unusable orders."""
        split = F.when(self.is_usable(feature_table), self.periods.split()).otherwise(
            UNUSABLE
        )
        return feature_table.withColumn("split", split)

    def examples(self, feature_table: DataFrame) -> DataFrame:
        """Select the training columns, including each order's ``split`` (or ``UNUSABLE``)."""
        return self.with_split(feature_table).select(*self.example_columns)

    def fit(self, candidate: str, examples: DataFrame) -> Model:
        """Fit one candidate on the train split of the materialized ``examples``."""
        train = filter_splits(examples, TRAIN)
        return self.candidates[candidate].fit(
            train, self.features, summarize(train, self.features)
        )


# Trained on the delivered labelled orders and per-customer history.
ORDER_MODEL = Recipe(
    name="order_model",
    features=FeatureSet(
        numerics=(
            "order_value",
            "quantity",
            "discount",
            "max_discount",
            "number_of_products",
            "number_of_categories",
            "is_weekend",
            *HISTORY_COLUMNS,
        ),
        categories=("region", "segment", "order_month", "order_day_of_week"),
    ),
    periods=SplitPeriods(),
    candidates={
        "baseline": Baseline(),
        "logistic": Logistic(),
        "forest": Forest(n_trees=200, min_leaf_rows=5),
        "boosted": Boosting(
            n_trees=200, depth=4, learning_rate=0.08, row_share=0.9, feature_share=0.9
        ),
    },
    n_folds=N_FOLDS,
)

# Trained directly on the order database, with smoothed customer and market return rates.
PLACEMENT_MODEL = Recipe(
    name="placement_model",
    features=FeatureSet(
        numerics=(
            "total_sales",
            "total_quantity",
            "average_discount",
            "max_discount",
            "number_of_products",
            "number_of_categories",
            "is_weekend",
            "days_since_previous_order",
            "historical_orders",
            "customer_historical_return_rate",
            "market_historical_orders",
            "market_historical_return_rate",
        ),
        categories=(
            "market",
            "region",
            "country",
            "segment",
            "order_priority",
            "order_month",
            "order_day_of_week",
        ),
        drop_first=True,
    ),
    periods=SplitPeriods(test_end=date(2021, 12, 31), rest="unused"),
    candidates={
        "baseline": Baseline(),
        "logistic": Logistic(),
        "forest": Forest(n_trees=100, standardize=True),
        "boosted": Boosting(n_trees=100, depth=6, learning_rate=0.3, standardize=True),
    },
)
