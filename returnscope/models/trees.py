"""Random forests and gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.models import tree_scores
from returnscope.models.boosting import EDGE_ROWS, Booster, bin_edges, fit_boosted_trees
from returnscope.models.encoding import Encoder, FeatureSet, Summary
from returnscope.models.ensembles import Ensemble, Trees
from returnscope.operators.reshape import union_all
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import get_shared_folder

SEED = 42

# Maximum tree depth that Spark ML supports.
MAX_SUPPORTED_DEPTH = 30

# Number of tasks per fit, one per core by default. Random sampling depends on the partitioning, so
# set this to get the same trees on any cluster.
FIT_TASKS_SETTING = "spark.returnscope.fitTasks"

# Up to this many training rows, a model is trained with a single Spark ML fit.
PLAIN_FIT_ROWS_SETTING = "spark.returnscope.plainFitRows"
PLAIN_FIT_ROWS = 100_000

# Above that limit, a forest is fitted as subforests, and the driver holds only those in progress.
TREES_PER_PART, PARTS_AT_ONCE = 5, 8


@dataclass(frozen=True)
class TreeModel:
    """A fitted forest or boosted ensemble with its feature encoder."""

    encoder: Encoder
    trees: Trees

    @property
    def is_boosted(self) -> bool:
        """True for boosted trees (summed log-odds), False for a forest (averaged probabilities)."""
        return self.trees.is_boosted

    @property
    def depth(self) -> int:
        """The maximum depth of any tree."""
        return max(depth for depth, *_ in self._packed.value[-1])

    @property
    def n_nodes(self) -> int:
        """The total number of split and leaf nodes across all trees."""
        return sum(len(outputs) for *_, outputs in self._packed.value[-1])

    @cached_property
    def ensemble(self) -> Ensemble:
        """The trees as a Spark ML model, for inspection. This loads them all on the driver."""
        return self.trees.load()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted return ``probability`` to ``df``."""
        probability = tree_scores.probability(
            self._packed, self.encoder, self.is_boosted
        )
        return df.withColumn("probability", probability)

    def swapped_scores(
        self, feature_names: Sequence[str], input_col: str, replacement_col: str
    ) -> Column:
        """Score ``input_col`` with each feature in turn read from ``replacement_col``.

        Both columns hold compact inputs. The probabilities are in ``feature_names`` order. An
        unknown feature name leaves the inputs unchanged.
        """
        terms = list(enumerate(self.encoder.terms))
        swaps = [
            [index for index, term in terms if term["feature"] == name]
            for name in feature_names
        ]
        return tree_scores.swapped_probabilities(
            self._packed, swaps, self.is_boosted, input_col, replacement_col
        )

    @cached_property
    def _packed(self) -> Broadcast:
        return tree_scores.broadcast_trees(self.trees)


@dataclass(frozen=True)
class Forest:
    """A bootstrapped, class-balanced random forest that considers sqrt(n) inputs at each split.

    Trees are fully grown, so their size scales with the row count, and a scoring task holds all of
    them in memory. ``max_rows`` bounds that size: larger training sets are downsampled to about
    that many rows by hashing the order ID.
    """

    n_trees: int
    min_leaf_rows: int = 1
    standardize: bool = False
    max_rows: int = 100_000

    def fit(
        self, train: DataFrame, features: FeatureSet, summary: Summary
    ) -> TreeModel:
        """Fit on ``train``, using its precomputed ``summary`` statistics."""
        summary.require_both_classes()
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            maxDepth=MAX_SUPPORTED_DEPTH,
            cacheNodeIds=True,
        )
        encoder = Encoder.learn(
            summary, standardize=self.standardize, drop_first=features.drop_first
        )
        sample_df = _sample_training_rows(train, summary, self.max_rows)
        design_df = _build_design_matrix(sample_df, encoder, summary.balanced_weights())
        if _is_large(train, summary):
            return TreeModel(
                encoder, _fit_subforests(estimator, design_df, len(encoder.input_names))
            )
        return TreeModel(encoder, _fit(estimator, design_df))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, weighting returned orders to balance the classes."""

    n_trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    standardize: bool = False

    def fit(
        self, train: DataFrame, features: FeatureSet, summary: Summary
    ) -> TreeModel:
        """Fit on ``train``, using its precomputed ``summary`` statistics."""
        summary.require_both_classes()
        estimator = GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.feature_share),
        )
        encoder = Encoder.learn(
            summary, standardize=self.standardize, drop_first=features.drop_first
        )
        class_weights = (1.0, (summary.n_rows - summary.n_returns) / summary.n_returns)
        if _is_large(train, summary):
            return TreeModel(
                encoder, self._fit_on_codes(train, summary, encoder, class_weights)
            )
        return TreeModel(
            encoder,
            _fit(estimator, _build_design_matrix(train, encoder, class_weights)),
        )

    def _fit_on_codes(
        self,
        train: DataFrame,
        summary: Summary,
        encoder: Encoder,
        class_weights: tuple[float, float],
    ) -> Trees:
        sample_df = _sample_training_rows(train, summary, EDGE_ROWS).select(
            "returned", *encoder.scaled().values()
        )
        # Sort by label so that the floating-point weight sums do not depend on row order.
        labels, *numerics = map(
            np.asarray, sample_df.toArrow().sort_by("returned").columns
        )
        booster = Booster(
            edges=[
                bin_edges(values, np.take(class_weights, labels)) for values in numerics
            ],
            n_values=[len(values) for values in encoder.values.values()],
            class_weights=class_weights,
            depth=self.depth,
            row_share=self.row_share,
            feature_share=self.feature_share,
            seed=SEED,
        )
        tree_weights = [1.0] + [self.learning_rate] * (self.n_trees - 1)
        return fit_boosted_trees(
            booster, _repartition_by_order_id(train), encoder, tree_weights
        )


def _is_large(train: DataFrame, summary: Summary) -> bool:
    limit = train.sparkSession.conf.get(PLAIN_FIT_ROWS_SETTING, str(PLAIN_FIT_ROWS))
    return summary.n_rows > int(limit)


def _sample_training_rows(
    train: DataFrame, summary: Summary, sample_size: int
) -> DataFrame:
    return train.filter(
        F.pmod(F.xxhash64("order_id", F.lit(SEED)), F.lit(summary.n_rows)) < sample_size
    )


def _repartition_by_order_id(train: DataFrame) -> DataFrame:
    spark = train.sparkSession
    # Checkpoints, both here and inside Spark ML's boosting, are written to the shared folder.
    get_shared_folder(spark)
    # Row sampling depends on partitioning and row order. Fixing both makes it depend only on the
    # seed, even when a partition is recomputed after an executor is lost.
    n_tasks = int(
        spark.conf.get(FIT_TASKS_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    return train.repartition(n_tasks, "order_id").sortWithinPartitions("order_id")


def _build_design_matrix(
    train: DataFrame, encoder: Encoder, class_weights: tuple[float, float]
) -> DataFrame:
    design_df = encoder.with_vectors(_repartition_by_order_id(train)).select(
        "features",
        F.col("returned").alias("label"),
        F.get(F.lit(list(class_weights)), "returned").alias("weight"),
    )
    # Checkpointing also truncates the lineage, keeping it out of the fit's many small tasks.
    return design_df.checkpoint()


def _fit(
    estimator: RandomForestClassifier | GBTClassifier,
    design_df: DataFrame,
    seed: int = SEED,
) -> Trees:
    ensemble = estimator.setWeightCol("weight").setSeed(seed).fit(design_df)
    return Trees.of_ensemble(design_df.sparkSession, ensemble)


def _fit_subforests(
    estimator: RandomForestClassifier, design_df: DataFrame, n_inputs: int
) -> Trees:
    """Fit subforests in parallel tasks, each of which reads all of the size-capped ``design_df``.

    Partitioning by row would make every task shuffle statistics for every node, which is far more
    data than the rows themselves.
    """
    spark = design_df.sparkSession
    n_trees = estimator.getNumTrees()
    params = {
        p.name: estimator.getOrDefault(p)
        for p in estimator.params
        if estimator.isSet(p)
    }

    def fit_subforest(
        sub_estimator: RandomForestClassifier, first_tree_id: int
    ) -> DataFrame:
        records = _fit(
            sub_estimator, design_df.coalesce(1), SEED + first_tree_id
        ).records()
        return records.withColumn("treeID", F.col("treeID") + first_tree_id)

    fit_jobs = [
        partial(
            fit_subforest,
            RandomForestClassifier(**params | {"numTrees": len(tree_ids)}),
            tree_ids[0],
        )
        for tree_ids in batched(range(n_trees), TREES_PER_PART)
    ]
    subforests = [
        df
        for batch in batched(fit_jobs, PARTS_AT_ONCE)
        for df in run_concurrently(spark, *batch)
    ]
    return Trees.of_records(
        union_all(subforests), [1.0] * n_trees, n_inputs, is_boosted=False
    )
