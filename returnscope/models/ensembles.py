"""Fitted tree ensembles stored as a node table, in a directory that Spark ML can load as a model.

A fully grown forest has millions of nodes, so jobs read them as a DataFrame instead of loading
them as objects on the driver.
"""

import json
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnscope.functions.literals import array_literal
from returnscope.operators.reshape import create_literal_dataframe
from returnscope.runtime import files
from returnscope.runtime.scratch import lasting_folder

Ensemble = RandomForestClassificationModel | GBTClassificationModel

_FOREST_TREE = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
_BOOSTED_TREE = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"


@dataclass(frozen=True)
class Trees:
    """An ensemble stored in ``folder``. Boosting sums log-odds; a forest averages probabilities."""

    spark: SparkSession
    folder: str
    is_boosted: bool

    @classmethod
    def of_ensemble(cls, spark: SparkSession, ensemble: Ensemble) -> "Trees":
        """Save the trees of a fitted Spark ML model."""
        with lasting_folder(spark, "trees") as folder:
            ensemble.save(folder)
        return cls(spark, folder, isinstance(ensemble, GBTClassificationModel))

    @classmethod
    def of_records(
        cls,
        records: DataFrame,
        weights: list[float],
        n_inputs: int,
        *,
        is_boosted: bool,
    ) -> "Trees":
        """Save node ``records`` and per-tree ``weights`` in Spark ML's model format."""
        spark = records.sparkSession
        base_metadata = {
            "class": f"org.apache.spark.ml.classification.{_model_type(is_boosted).__name__}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "trees",
            "paramMap": {"impurity": "variance" if is_boosted else "gini"},
            "defaultParamMap": {},
        }
        tree_metadata = {"class": _BOOSTED_TREE if is_boosted else _FOREST_TREE}
        sizes = {"numFeatures": n_inputs, "numClasses": 2, "numTrees": len(weights)}
        metadata_rows = [
            {
                "treeID": tree_id,
                "metadata": json.dumps(base_metadata | tree_metadata),
                "weights": weight,
            }
            for tree_id, weight in enumerate(weights)
        ]
        metadata_df = create_literal_dataframe(
            spark, metadata_rows, "treeID int, metadata string, weights double"
        )
        with lasting_folder(spark, "trees") as folder:
            records.write.parquet(f"{folder}/data")
            metadata_df.write.parquet(f"{folder}/treesMetadata")
            files.create_text(
                spark,
                f"{folder}/metadata/part-00000",
                json.dumps(base_metadata | sizes),
            )
        return cls(spark, folder, is_boosted)

    def copy_to(self, folder: str) -> "Trees":
        """Copy the trees to a new ``folder`` and return the copy."""
        files.copy_folder(self.spark, self.folder, folder)
        return replace(self, folder=folder)

    def load(self) -> Ensemble:
        """Load the trees as a Spark ML model, which holds every node in driver memory."""
        return _model_type(self.is_boosted).load(self.folder)

    @cached_property
    def weights(self) -> list[float]:
        """The weight of each tree."""
        metadata_df = self.spark.read.parquet(f"{self.folder}/treesMetadata")
        return [weight for _, _, weight in sorted(metadata_df.collect())]

    def records(self) -> DataFrame:
        """Read the node records in Spark ML's schema."""
        return self.spark.read.parquet(f"{self.folder}/data")

    def nodes(self) -> DataFrame:
        """Return each node with its split, ``cover`` (total training weight) and ``output``.

        An order's leaf outputs sum to its log-odds (boosting) or average to its probability
        (forest).
        """
        stats = F.col("nodeData.impurityStats")
        if self.is_boosted:
            # Spark ML's boosted trees sum to half the log-odds.
            weight = F.get(array_literal(self.weights, "array<double>"), "treeID")
            cover = stats[0]
            output = 2 * weight * F.col("nodeData.prediction")
        else:
            cover = stats[0] + stats[1]
            output = stats[1] / cover
        return self.records().select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("input"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("nodeData.gain").alias("gain"),
            cover.alias("cover"),
            F.when(cover > 0, output).otherwise(0.0).alias("output"),
        )

    def gain_shares(self) -> dict[int, float]:
        """Return each used input's share of the total impurity reduction, keyed by input index."""
        splits = self.nodes().filter(F.col("left") >= 0)
        gains = splits.groupBy("tree", "input").agg(F.expr("sum(gain * cover) AS gain"))
        if not self.is_boosted:
            # Normalize per tree so that every tree in a forest contributes equally.
            tree_gain = F.sum("gain").over(Window.partitionBy("tree"))
            gains = gains.withColumn("gain", F.col("gain") / tree_gain)
        gain_by_input = dict(gains.groupBy("input").sum("gain").collect())
        total_gain = sum(gain_by_input.values())
        return {index: gain / total_gain for index, gain in gain_by_input.items()}


def _model_type(is_boosted: bool) -> type[Ensemble]:
    return GBTClassificationModel if is_boosted else RandomForestClassificationModel
