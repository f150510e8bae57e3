"""Distributed connected components for 64-bit node ids, without collecting any component."""

import numpy as np
from pyspark.sql import DataFrame

from creditloom.llm.rows import find_hot_keys, salted_left_join, materialise_to_parquet
from creditloom.operators.frames import aggregate_by


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the smallest id in its component.

    Roots have no row of their own. In each iteration, a node's parent is its smallest neighbour.
    The parent edge is redirected to the grandparent, and every other edge to the parents of its
    endpoints (Liu and Tarjan, 2019). Path lengths halve each iteration until only stars remain.

    To avoid skew, parents come from a pre-aggregated minimum and the joins on both endpoints are
    salted, so the edges of a high-degree node never all land in one task.
    """
    while True:
        edges = raw_edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS lower"
        )
        edges = materialise_to_parquet(edges.distinct(), "edges")
        endpoints = edges.selectExpr(
            "stack(2, node, lower, lower, NULL) AS (node, lower)"
        )
        nodes = aggregate_by(
            endpoints, ["node"], {"parent": "min(lower)", "count": "count(*)"}
        )
        nodes = materialise_to_parquet(nodes, "nodes")
        children = nodes.filter("parent IS NOT NULL")
        if children.filter("count > 1").isEmpty():
            return children.selectExpr("node", "parent AS root")
        hot_keys = find_hot_keys(nodes, "node")
        parents = children.select("node", "parent")
        joined_df = salted_left_join(edges, parents, "node", "lower", hot_keys)
        joined_df = salted_left_join(
            joined_df, parents.toDF("lower", "beyond"), "lower", "node", hot_keys
        )
        raw_edges = joined_df.selectExpr(
            "IF(lower = parent, node, parent) AS a", "coalesce(beyond, lower) AS b"
        )


def reduce_to_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node while preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]
