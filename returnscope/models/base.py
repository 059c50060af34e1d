"""Model and learner interfaces, and a constant baseline for model comparison."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.models.encoding import Encoder, FeatureSet, Summary


class Model(Protocol):
    """A fitted model together with its preprocessing."""

    encoder: Encoder

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted return ``probability``. ``df`` must contain the feature columns."""


class Learner(Protocol):
    """Interface for model training algorithms."""

    def fit(self, train: DataFrame, features: FeatureSet, summary: Summary) -> Model:
        """Fit a model on ``train``, given its ``summary`` statistics."""


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same probability for every order, ignoring the ``encoder`` inputs."""

    encoder: Encoder
    probability: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add the constant return ``probability`` to ``df``."""
        return df.withColumn("probability", F.lit(self.probability))


class Baseline:
    """Baseline learner that predicts the return rate of the training set."""

    def fit(
        self, train: DataFrame, features: FeatureSet, summary: Summary
    ) -> ConstantModel:
        """Fit a constant model from the ``summary`` statistics of ``train``."""
        summary.require_both_classes()
        encoder = Encoder.learn(
            summary, standardize=True, drop_first=features.drop_first
        )
        return ConstantModel(encoder, summary.n_returns / summary.n_rows)


def score_examples(model: Model, examples: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys, labels and model scores in the schema the evaluation functions expect."""
    return model.score(examples).select(
        *key_cols, "returned", F.col("probability").alias("score")
    )
