"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import materialize, materialize_with_metrics

# Once the graph has contracted to this many edges (a few megabytes), the rest is computed in a single task.
LINKS_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, label each node with its ``component``, the smallest reachable node id.

    The smallest node of each component is omitted. Every node is hooked to its smallest neighbour and the resulting
    trees are contracted, which at least halves the node count every two iterations, regardless of path length.
    """
    edges_df = edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges_df, metrics = materialize_with_metrics(
        edges_df, columnar=True, link_count="count(*)"
    )
    if metrics["link_count"] <= LINKS_PER_TASK:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _compute_local_components, "node bigint, component bigint"
            )
        )
    roots_df = _resolve_roots(aggregate(edges_df, ["node"], component="min(other)"))
    root_components_df = connected_components(
        relabel_nodes(
            relabel_nodes(edges_df, "node", roots_df), "other", roots_df
        ).distinct()
    )
    return materialize(
        relabel_nodes(roots_df, "component", root_components_df).unionByName(
            root_components_df
        ),
        columnar=True,
    )


def relabel_nodes(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    labels_df = components_df.selectExpr(f"node AS {column}", "component AS label")
    select_exprs = [
        f"coalesce(label, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return with_group_values(df, labels_df, [column], "left").selectExpr(*select_exprs)


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping: replace parents with grandparents until nothing changes."""
    parents = materialize(parents, columnar=True)
    while True:
        grandparents_df = relabel_nodes(
            parents.selectExpr("node", "component", "component AS former"),
            "component",
            parents,
        )
        parents, metrics = materialize_with_metrics(
            grandparents_df, columnar=True, moved="count_if(component != former)"
        )
        if not metrics["moved"]:
            return parents.drop("former")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components in memory, using hooking and pointer jumping on NumPy arrays."""
    edge_arrays = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    non_root_mask = nodes[parent] != nodes
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "component": nodes[parent[non_root_mask]]}
    )
