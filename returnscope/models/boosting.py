"""Histogram-based gradient boosting for large tables, with Spark ML's loss, bins and split rule.

Spark ML scans every one-hot indicator of every row at each tree level. Here a row stores one small
bin index per feature, and only the smaller child of a split is aggregated; its sibling's histogram
is derived by subtraction from the parent. Each task sums residuals per bin, and Spark reduces the
partial histograms.
"""

import math
import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

from returnscope.models.encoding import Encoder
from returnscope.models.ensembles import Trees
from returnscope.operators.reshape import create_literal_dataframe

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins per numeric feature and approximate sample size for computing bin edges, as in Spark ML.
N_BINS, EDGE_ROWS = 32, 10_000

BATCHES_PER_BLOCK = 10

# Maximum number of bin combinations for features that share a joint histogram.
JOINT_CODES = 1024

# Above this fraction of active rows, filtering a block costs more than aggregating all of it.
DENSE_SHARE = 0.7

# Every level of every tree reads the blocks, so they are cached in memory without compression.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Margins are persisted every few trees and checkpointed less often.
TREES_PER_UPDATE, TREES_PER_CHECKPOINT = 5, 50

# Use a single reduce for up to this many partitions, and treeReduce for more.
SUMS_PER_STEP = 64

# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-20

_NODE_RECORD_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double,
    impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""

# A block of rows: sampling seed, bin indices per feature, labels, and margins (half the log-odds).
Block = tuple[tuple[int, ...], list[np.ndarray], np.ndarray, np.ndarray]


class Split(NamedTuple):
    """Routes rows at ``node`` to ``left + 1`` if their bin is in ``[low, high]``, else ``left``."""

    node: int
    left: int
    feature: int
    low: int
    high: int


@dataclass(frozen=True)
class Booster:
    """Grows trees on rows whose numeric features are binned at ``edges``.

    ``n_values`` is the indicator count per categorical feature. An extra bin holds unlisted values.
    """

    edges: list[np.ndarray]
    n_values: list[int]
    class_weights: tuple[float, float]
    depth: int
    row_share: float
    feature_share: float
    seed: int

    @property
    def _sizes(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges] + [n + 1 for n in self.n_values]

    def code(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin the compact inputs and serialise them with their labels into blocks."""
        offsets = len(self.edges) + np.cumsum([0, *self.n_values])
        for block_index, chunk in enumerate(batched(batches, BATCHES_PER_BLOCK)):
            *columns, labels = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            bins = [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, columns)
            ]
            for column, offset, n in zip(
                columns[len(self.edges) :], offsets, self.n_values
            ):
                bins.append(np.where(column < 0, n, column - offset))
            bins = [
                bin_ids.astype(np.min_scalar_type(n))
                for bin_ids, n in zip(bins, self._sizes)
            ]
            seed = (self.seed, TaskContext.get().partitionId(), block_index)
            yield pa.record_batch(
                {"block": [pickle.dumps((seed, bins, labels.astype(np.uint8)))]}
            )

    def grow(
        self, blocks: RDD, pending_trees: list, tree: int
    ) -> tuple[list[Split], list[dict]]:
        """Grow a tree with one pass over ``blocks`` per level, and return its splits and nodes."""
        rng = np.random.default_rng([self.seed, tree])
        splits, nodes, active_nodes, siblings = [], [], [0], []
        for _ in range(self.depth):
            partial_sums = blocks.mapPartitions(
                partial(self._sums, pending_trees, tree, splits, active_nodes)
            )
            use_reduce = partial_sums.getNumPartitions() <= SUMS_PER_STEP
            histograms = (
                partial_sums.reduce(np.add)
                if use_reduce
                else partial_sums.treeReduce(np.add)
            )
            node_sums = dict(zip(active_nodes, histograms))
            node_sums |= {
                node: parent - child
                for (node, parent), child in zip(siblings, histograms)
            }
            nodes = nodes or [
                self._leaf(histograms[0][:, : self._sizes[0]].sum(axis=1))
            ]
            active_nodes, siblings = [], []
            for node, sums in sorted(node_sums.items()):
                if best_split := self._best_split(sums, rng):
                    bounds, child_sums, fields = best_split
                    left = len(nodes)
                    smaller = int(child_sums[1][:2].sum() < child_sums[0][:2].sum())
                    splits.append(Split(node, left, *bounds))
                    nodes[node] |= fields | {"leftChild": left, "rightChild": left + 1}
                    nodes += map(self._leaf, child_sums)
                    active_nodes.append(left + smaller)
                    siblings.append((left + 1 - smaller, sums))
            if not active_nodes:
                break
        return splits, nodes

    def _sums(
        self,
        pending_trees: list,
        tree: int,
        splits: list[Split],
        active_nodes: list[int],
        blocks: Iterator,
    ) -> Iterator[np.ndarray]:
        """Yield the negative count, positive count and residual sum per active node and bin."""
        sizes, groups = self._sizes, [[]]
        for feature in np.argsort(sizes):
            if (
                groups[-1]
                and math.prod(sizes[f] for f in [*groups[-1], feature]) > JOINT_CODES
            ):
                groups.append([])
            groups[-1].append(feature)
        joint_sums = [
            np.zeros((2, len(active_nodes), 2, *(sizes[f] for f in group)))
            for group in groups
        ]

        for block in blocks:
            slots, bins, labels, margins = self._taking_part(
                block, tree, splits, active_nodes
            )
            residuals = np.take([-self.class_weights[0], self.class_weights[1]], labels)
            if tree:
                margins = _update_margins(
                    pending_trees, (block[0], bins, labels, margins)
                )[-1]
                residuals *= 4 / (1 + np.exp((4 * labels.view(np.int8) - 2) * margins))
            # Pack the count and residual into a complex number to accumulate both in one step.
            packed_stats = np.ones(len(labels), complex)
            packed_stats.imag = residuals
            slot_label_ids = 2 * slots + labels
            for group, sums in zip(groups, joint_sums):
                block_sums = np.zeros((1 + len(active_nodes), *sums.shape[2:]), complex)
                flat_indices = slot_label_ids.astype(
                    np.min_scalar_type(block_sums.size)
                )
                for feature in group:
                    flat_indices *= sizes[feature]
                    flat_indices += bins[feature]
                np.add.at(
                    block_sums.ravel(), flat_indices.astype(np.intp), packed_stats
                )
                sums[0] += block_sums[1:].real
                sums[1] += block_sums[1:].imag

        by_feature = {}
        for group, sums in zip(groups, joint_sums):
            for feature in group:
                other_axes = tuple(
                    3 + axis for axis, other in enumerate(group) if other != feature
                )
                by_feature[feature] = sums.sum(axis=other_axes)
        counts, residuals = np.concatenate(
            [by_feature[f] for f in range(len(sizes))], axis=3
        )
        yield np.concatenate([counts, residuals.sum(axis=1, keepdims=True)], axis=1)

    def _taking_part(
        self, block: Block, tree: int, splits: list[Split], active_nodes: list[int]
    ) -> tuple:
        """Return the slots, bins, labels and margins of the sampled rows at ``active_nodes``.

        Slots are 1-based indices into those nodes. If few rows are excluded, they stay with slot 0.
        """
        seed, bins, labels, margins = block
        node_to_slot = np.zeros(
            2 * len(splits) + 1, np.min_scalar_type(2 * len(active_nodes) + 1)
        )
        node_to_slot[active_nodes] = 1 + np.arange(len(active_nodes))
        slots = np.broadcast_to(
            _route_to_leaves(splits, bins, node_to_slot), len(labels)
        )
        if self.row_share < 1:
            random_values = np.random.default_rng([*seed, tree, 1]).random(
                len(labels), np.float32
            )
            slots = slots * (random_values < self.row_share).view(np.uint8)
        if np.count_nonzero(slots) > DENSE_SHARE * len(labels):
            return slots, bins, labels, margins
        rows = np.flatnonzero(slots > 0)
        slots, labels, margins, *bins = (
            x.take(rows) for x in (slots, labels, margins, *bins)
        )
        return slots, bins, labels, margins

    def _best_split(self, sums: np.ndarray, rng: np.random.Generator) -> tuple | None:
        """Return the split on a sampled input that most reduces residual variance, if any does."""
        sizes = np.array(self._sizes)
        n_numerics = len(self.edges)
        # Zero out empty bins, where histogram subtraction may have left rounding error.
        histograms = np.split(
            sums * (sums[:2].sum(axis=0) > 0), np.cumsum(sizes)[:-1], axis=1
        )
        totals = histograms[0].sum(axis=1, keepdims=True)
        left_by_feature = [hist.cumsum(axis=1) for hist in histograms[:n_numerics]]
        left_by_feature += [totals - hist for hist in histograms[n_numerics:]]
        left_sums = np.hstack([hist[:, :-1] for hist in left_by_feature])
        child_sums = np.array([left_sums, totals - left_sums])

        n_inputs = n_numerics + sum(self.n_values)
        n_edges = sum(map(len, self.edges))
        features = np.repeat(np.arange(len(sizes)), sizes - 1)
        inputs = np.append(features[:n_edges], np.arange(n_numerics, n_inputs))
        is_sampled = rng.permutation(n_inputs) < math.ceil(
            self.feature_share * n_inputs
        )
        child_weights = np.array(self.class_weights) @ child_sums[:, :2]
        candidates = np.flatnonzero(
            is_sampled[inputs] & (child_weights > 0).all(axis=0)
        )
        child_weights = child_weights[:, candidates]
        means = child_sums[:, 2, candidates] / child_weights
        gains = (
            child_weights.prod(axis=0)
            * ((means[0] - means[1]) / child_weights.sum(axis=0)) ** 2
        )
        if gains.max(initial=0) < MIN_GAIN:
            return None

        best = candidates[gains.argmax()]
        feature = int(features[best])
        bin_id = int(best - np.searchsorted(features, feature))
        if feature < n_numerics:
            bounds = (bin_id + 1, len(self.edges[feature]))
            threshold = self.edges[feature][bin_id]
        else:
            bounds, threshold = (bin_id, bin_id), 0.5
        fields = {
            "gain": float(gains.max()),
            "split": _split_record(int(inputs[best]), [float(threshold)]),
        }
        return (feature, *bounds), child_sums[..., best], fields

    def _leaf(self, sums: np.ndarray) -> dict:
        """Build a leaf in Spark ML's node schema. Squared residuals are not needed and stay 0."""
        weight_sum = float(sums[:2] @ self.class_weights)
        residual_sum = float(sums[2])
        return {
            "prediction": residual_sum / weight_sum if weight_sum else 0.0,
            "impurity": 0.0,
            "impurityStats": [weight_sum, residual_sum, 0.0],
            "rawCount": int(sums[:2].sum()),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": _split_record(-1, []),
        }


def fit_boosted_trees(
    booster: Booster, train: DataFrame, encoder: Encoder, weights: list[float]
) -> Trees:
    """Fit one tree per entry in ``weights`` on the full ``train`` dataset."""
    inputs_df = train.select(encoder.compact_inputs().alias("inputs"), "returned")
    binned_df = inputs_df.select("inputs.*", "returned").mapInArrow(
        booster.code, "block binary"
    )
    cached_rdds = [binned_df.rdd.map(_unpack_block).persist(STORAGE_LEVEL)]
    pending_trees, records = [], []
    try:
        for tree, weight in enumerate(weights):
            if len(pending_trees) == TREES_PER_UPDATE:
                updated_rdd, pending_trees = (
                    cached_rdds[-1].map(partial(_update_margins, pending_trees)),
                    [],
                )
                cached_rdds.append(updated_rdd.persist(STORAGE_LEVEL))
            if tree % TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            splits, nodes = booster.grow(cached_rdds[-1], pending_trees, tree)
            pending_trees.append(
                (splits, weight * np.array([node["prediction"] for node in nodes]))
            )
            records += [
                {"treeID": tree, "nodeData": n} for n in _preorder(nodes, 0, count())
            ]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    nodes_df = create_literal_dataframe(
        train.sparkSession, records, _NODE_RECORD_SCHEMA
    )
    return Trees.of_records(
        nodes_df, weights, len(encoder.input_names), is_boosted=True
    )


def bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between ``values`` that form bins of approximately equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > N_BINS:
        cum_weights = np.cumsum(np.bincount(inverse, weights))
        edge_indices = []
        for i in range(len(midpoints)):
            target = (len(edge_indices) + 1) * cum_weights[-1] / N_BINS
            if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
                edge_indices.append(i)
        midpoints = midpoints[edge_indices]
    return midpoints[np.isfinite(midpoints)]


def _split_record(index: int, thresholds: list[float]) -> dict:
    return {
        "featureIndex": index,
        "leftCategoriesOrThreshold": thresholds,
        "numCategories": -1,
    }


def _preorder(nodes: list[dict], node: int, ids: Iterator[int]) -> list[dict]:
    """Return the subtree rooted at ``node`` with ids assigned in preorder, as in Spark ML."""
    root = nodes[node] | {"id": next(ids)}
    descendants = []
    for child_key in ("leftChild", "rightChild"):
        if root[child_key] >= 0:
            subtree = _preorder(nodes, root[child_key], ids)
            root[child_key], descendants = subtree[0]["id"], descendants + subtree
    return [root, *descendants]


def _unpack_block(row: tuple[bytes]) -> Block:
    seed, bins, labels = pickle.loads(row[0])
    return seed, bins, labels, np.zeros(len(labels))


def _update_margins(trees: list[tuple[list[Split], np.ndarray]], block: Block) -> Block:
    seed, bins, labels, margins = block
    for splits, outputs in trees:
        node_ids = np.arange(len(outputs), dtype=np.min_scalar_type(len(outputs)))
        margins = margins + outputs.take(_route_to_leaves(splits, bins, node_ids))
    return seed, bins, labels, margins


def _route_to_leaves(
    splits: list[Split], bins: list[np.ndarray], node_values: np.ndarray
) -> np.ndarray:
    """Return the value of each row's leaf, or the root's scalar value if there are no splits."""
    subtree_values = dict(enumerate(node_values))
    for node, left, feature, low, high in reversed(splits):
        bin_ids = bins[feature]
        if_left = subtree_values.pop(left)
        if_right = subtree_values.pop(left + 1)
        # Bin indices are unsigned, so those below the lower bound wrap around and fail the check.
        goes_right = bin_ids == low if low == high else bin_ids - low <= high - low
        subtree_values[node] = goes_right.view(np.uint8) * (if_left ^ if_right)
        subtree_values[node] ^= if_left
    return subtree_values[0]
