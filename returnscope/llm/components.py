"""Connected components of a graph whose nodes are integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.shuffles import join_totals, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node (root) of its component.

    Each input edge must point from a ``node`` to a smaller ``parent``. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until only stars remain; the number of iterations grows
    logarithmically with component size. No step adds edges or collects adjacency lists, and each
    is materialized, so losing an executor costs at most one step.
    """
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        reversed_edges = edges.select(
            F.col("parent").alias("node"), F.col("node").alias("parent")
        )
        edges = stored(_link_to_min_parent(reversed_edges, _min_parent_per_node(edges)))
        min_parents = _min_parent_per_node(edges)
        edges = stored(
            _link_to_min_parent(edges, min_parents).union(min_parents).distinct()
        )
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root node and its component's smallest node, for edges that fit in memory."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (
        endpoints := parents[endpoints][
            :, parents[endpoints[0]] != parents[endpoints[1]]
        ]
    ).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_min_parent(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Link each neighbour of a node to the minimum of that node and its parents."""
    relinked = join_totals(edges, min_parents, "node", "left").select(
        F.col("parent").alias("node"), F.coalesce("lowest", "node").alias("parent")
    )
    return relinked.filter("node != parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    is_inner = (F.count("*") > 1) & (F.min("is_parent") == 0)
    return (
        endpoints.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
