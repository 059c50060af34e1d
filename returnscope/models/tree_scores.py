"""Score batches of orders one tree at a time.

Traversing a whole forest for a single row causes a CPU cache miss at nearly every node. One tree's
arrays fit in the cache and stay there while a batch is scored.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from returnscope.models.encoding import Encoder
from returnscope.models.ensembles import Trees

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of input values that a task expands to dense form at a time.
VALUES_PER_BLOCK = 2**21

# Rows that have reached a leaf are removed from the active set at this interval of tree levels.
LEVELS_PER_SWEEP = 6

# Up to this many nodes, evaluating every split on a whole batch is cheaper than per-row traversal.
SMALL_TREE_NODES = 127

_PACKED_TREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "depth": pa.int32(),
        "input": pa.list_(pa.int32()),
        "left": pa.list_(pa.int32()),
        "value": pa.list_(pa.float64()),
    }
)


def broadcast_trees(trees: Trees) -> Broadcast:
    """Broadcast the used inputs, their thresholds and the tree arrays (about 15 bytes per node)."""
    # Exclude trees that sampled no training rows, so they do not affect the prediction.
    nodes_by_tree = (
        trees.nodes().where("cover > 0").drop("gain", "cover").groupBy("tree")
    )
    packed = (
        nodes_by_tree.applyInArrow(_pack_tree, from_arrow_schema(_PACKED_TREE_SCHEMA))
        .toArrow()
        .sort_by("tree")
    )
    columns = [packed[name].combine_chunks() for name in ("input", "left", "value")]
    input_indices, left_children, values = (
        column.flatten().to_numpy() for column in columns
    )

    splits = np.flatnonzero(input_indices >= 0)
    splits = splits[np.argsort(input_indices[splits])]
    used_inputs, group_starts = np.unique(input_indices[splits], return_index=True)
    splits_by_input = np.split(splits, group_starts)[1:]
    thresholds = [np.unique(values[nodes]) for nodes in splits_by_input]
    # Leaves get a sentinel split bin that no value exceeds, so a row stays at its leaf.
    leaf_sentinel = max(map(len, thresholds), default=0)
    split_bins = np.full(
        len(input_indices), leaf_sentinel, np.min_scalar_type(leaf_sentinel)
    )
    slots = np.zeros(len(input_indices), np.min_scalar_type(len(used_inputs)))
    for slot, nodes in enumerate(splits_by_input):
        slots[nodes], split_bins[nodes] = slot, np.searchsorted(
            thresholds[slot], values[nodes]
        )
    end_offsets = np.cumsum(columns[0].value_lengths().to_numpy())
    arrays = (
        np.split(array, end_offsets)
        for array in (slots, split_bins, left_children, values)
    )
    tree_arrays = list(zip(packed["depth"].to_pylist(), *arrays))
    return trees.spark.sparkContext.broadcast((used_inputs, thresholds, tree_arrays))


def probability(packed: Broadcast, encoder: Encoder, is_boosted: bool) -> Column:
    """Build a column of predicted return probabilities using the trees from ``broadcast_trees``."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        used_inputs, thresholds, trees = packed.value
        sums = [
            _sum_tree_outputs(bins, trees)
            for bins in _bin_input_blocks(features, used_inputs, thresholds)
        ]
        return _sums_to_probabilities(sums, len(trees), is_boosted)

    return score(encoder.compact_inputs())


def swapped_probabilities(
    packed: Broadcast,
    swaps: list[list[int]],
    is_boosted: bool,
    input_col: str,
    replacement_col: str,
) -> Column:
    """Build an array column of probabilities for ``input_col``, one per entry of ``swaps``.

    Each entry lists the input indices to read from ``replacement_col`` instead. Both columns hold
    compact inputs.
    """

    @F.arrow_udf("array<double>")
    def score(features: pa.Array, replacements: pa.Array) -> pa.Array:
        used_inputs, thresholds, trees = packed.value
        masks = np.array([np.isin(used_inputs, indices) for indices in swaps])
        sums = []
        for bins, replacement_bins in zip(
            *(
                _bin_input_blocks(x, used_inputs, thresholds)
                for x in (features, replacements)
            )
        ):
            sums.append(
                _sum_swapped_outputs(bins, replacement_bins, masks, trees).T.ravel()
            )
        offsets = pa.array(np.arange(len(features) + 1) * len(masks), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, _sums_to_probabilities(sums, len(trees), is_boosted)
        )

    return score(input_col, replacement_col)


def input_blocks(
    features: pa.StructArray, used_inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Expand compact inputs into dense blocks of shape (used inputs, orders)."""
    columns = [column.to_numpy() for column in features.flatten()]
    numerics = [column for column in columns if column.dtype.kind == "f"]
    block_size = VALUES_PER_BLOCK // max(len(used_inputs), 1)
    for start in range(0, len(features), block_size):
        row_slice = slice(start, start + block_size)
        block = np.zeros((len(used_inputs), min(block_size, len(features) - start)))
        for slot, input_index in enumerate(used_inputs[used_inputs < len(numerics)]):
            block[slot] = numerics[input_index][row_slice]
        for active_indices in columns[len(numerics) :]:
            row_indices = np.flatnonzero(
                np.isin(active_indices[row_slice], used_inputs)
            )
            block[
                np.searchsorted(used_inputs, active_indices[row_slice][row_indices]),
                row_indices,
            ] = 1
        yield block


def _pack_tree(nodes: pa.Table) -> pa.Table:
    """Pack a tree into arrays in breadth-first order, so a right child follows its left sibling."""
    nodes = nodes.sort_by("node")
    children = np.stack([nodes["left"].to_numpy(), nodes["right"].to_numpy()], axis=1)
    levels = [np.zeros(1, np.int32)]
    while ((next_level := children[levels[-1]]) >= 0).any():
        levels.append(next_level[next_level >= 0])
    nodes = nodes.take(np.concatenate(levels))
    is_split = nodes["left"].to_numpy() >= 0
    tree = {
        "tree": nodes["tree"][0].as_py(),
        "depth": len(levels) - 1,
        "input": nodes["input"].to_numpy(),
        "left": np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(nodes))
        ).astype(np.int32),
        "value": np.where(
            is_split, nodes["threshold"].to_numpy(), nodes["output"].to_numpy()
        ),
    }
    return pa.Table.from_pylist([tree], _PACKED_TREE_SCHEMA)


def _bin_input_blocks(
    features: pa.StructArray, used_inputs: np.ndarray, thresholds: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield binned ``input_blocks``, where a value's bin is the number of thresholds it exceeds."""
    for block in input_blocks(features, used_inputs):
        bins = np.zeros(
            block.shape, np.min_scalar_type(max(map(len, thresholds), default=0))
        )
        for slot, edges in enumerate(thresholds):
            values = block[slot]
            bins[slot] = (
                ~(values <= edges)
                if len(edges) == 1
                else np.searchsorted(edges, values)
            )
        yield bins


def _sums_to_probabilities(
    sums: list[np.ndarray], n_trees: int, is_boosted: bool
) -> pa.Array:
    total = np.concatenate([[], *sums])
    return pa.array(1 / (1 + np.exp(-total)) if is_boosted else total / n_trees)


def _sum_swapped_outputs(
    bins: np.ndarray, replacement_bins: np.ndarray, masks: np.ndarray, trees: list
) -> np.ndarray:
    """Sum the tree outputs once per mask, reading the masked inputs from ``replacement_bins``."""
    if any(len(outputs) > SMALL_TREE_NODES for *_, outputs in trees):
        swapped_bins = (
            np.where(mask[:, np.newaxis], replacement_bins, bins) for mask in masks
        )
        return np.array([_sum_tree_outputs(variant, trees) for variant in swapped_bins])
    totals = np.zeros((len(masks), bins.shape[1]))
    variants_by_slot = [np.flatnonzero(column).tolist() for column in masks.T]
    for _, slots, split_bins, left_children, outputs in trees:
        leaves = _find_swapped_leaves(
            0,
            bins,
            replacement_bins,
            variants_by_slot,
            (slots, split_bins, left_children.tolist()),
        )
        baseline = outputs.take(leaves[None], mode="clip")
        for variant, total in enumerate(totals):
            total += (
                outputs.take(leaves[variant], mode="clip")
                if variant in leaves
                else baseline
            )
    return totals


def _find_swapped_leaves(
    node: int,
    bins: np.ndarray,
    replacement_bins: np.ndarray,
    variants_by_slot: list[list[int]],
    tree: tuple,
) -> dict[int | None, np.ndarray]:
    """Return the ``_find_leaves`` result for each variant that swaps an input in this subtree.

    The None key holds the result shared by all other variants.
    """
    slot, split_bin, left_child = (array[node] for array in tree)
    if left_child == node:
        return {None: np.uint8(node)}
    left, right = (
        _find_swapped_leaves(n, bins, replacement_bins, variants_by_slot, tree)
        for n in (left_child, left_child + 1)
    )
    goes_right, swapped_goes_right = (
        (values[slot] > split_bin).view(np.uint8) for values in (bins, replacement_bins)
    )
    leaves = {}
    for variant in {*left, *right, *variants_by_slot[slot]}:
        left_leaves = left.get(variant, left[None])
        right_leaves = right.get(variant, right[None])
        leaves[variant] = (
            swapped_goes_right if variant in variants_by_slot[slot] else goes_right
        ) * (left_leaves ^ right_leaves)
        leaves[variant] ^= left_leaves
    return leaves


def _sum_tree_outputs(bins: np.ndarray, trees: list) -> np.ndarray:
    n_rows = bins.shape[1]
    total = np.zeros(n_rows)
    all_rows = np.arange(n_rows)
    for depth, slots, split_bins, left_children, outputs in trees:
        if not depth:
            total += outputs[0]
            continue
        if len(outputs) <= SMALL_TREE_NODES:
            total += outputs.take(
                _find_leaves(0, bins, slots, split_bins, left_children.tolist()),
                mode="clip",
            )
            continue
        offsets = slots.astype(np.intp) * n_rows
        left_children = left_children.astype(np.intp)
        active_rows = all_rows
        nodes = left_children[0] + (bins[slots[0]] > split_bins[0])
        for level in range(1, depth):
            next_nodes = left_children.take(nodes)
            if level % LEVELS_PER_SWEEP == 0:
                at_leaf, at_split = map(
                    np.flatnonzero, (next_nodes == nodes, next_nodes != nodes)
                )
                total[active_rows[at_leaf]] += outputs.take(nodes[at_leaf])
                active_rows = active_rows[at_split]
                nodes = nodes[at_split]
                next_nodes = next_nodes[at_split]
            flat_indices = offsets.take(nodes)
            flat_indices += active_rows
            next_nodes += bins.take(flat_indices) > split_bins.take(nodes)
            nodes = next_nodes
        total[slice(None) if active_rows is all_rows else active_rows] += outputs.take(
            nodes
        )
    return total


def _find_leaves(
    node: int,
    bins: np.ndarray,
    slots: np.ndarray,
    split_bins: np.ndarray,
    left_children: list[int],
) -> np.ndarray:
    """Return the uint8 index of the leaf that each row reaches from ``node`` in a small tree."""
    if left_children[node] == node:
        return np.uint8(node)
    left = _find_leaves(left_children[node], bins, slots, split_bins, left_children)
    right = _find_leaves(
        left_children[node] + 1, bins, slots, split_bins, left_children
    )
    leaves = (bins[slots[node]] > split_bins[node]).view(np.uint8)
    leaves *= left ^ right
    leaves ^= left
    return leaves
