"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until each component is a
star rooted at its minimum node. The iteration count grows with the logarithm of component size rather
than with diameter. No step collects all of a node's neighbours in one task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from signalmill.operators.skew import join_totals
from signalmill.scratch import materialize, spool

# Maximum number of edges a task buffers during path compression.
EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Map each node to its component's minimum node, given edges from a ``node`` to a smaller ``parent``.

    Returns one ``(node, parent)`` row per node, excluding the minimum node of each component.
    """
    while True:
        edges = spool(
            _compress_paths(edges.filter("node != parent").distinct(), edges_in_memory)
        )
        adjacency = edges.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, neighbour)"
        )
        node_stats = adjacency.groupBy("node").agg(
            F.min("neighbour").alias("smallest"), count("*").alias("degree")
        )
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges

        # Large-star: link each node's larger neighbours to the minimum of the node and its neighbours.
        edges = materialize(
            join_totals(adjacency.filter("neighbour > node"), node_stats, "node")
            .selectExpr("neighbour AS node", "least(node, smallest) AS parent")
            .distinct()
        )
        # Small-star: link each node and its other parents to its minimum parent.
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        edges = join_totals(edges, min_parents, "node").selectExpr(
            "if(parent = smallest, node, parent) AS node", "smallest AS parent"
        )


def _compress_paths(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Link each node directly to the minimum node reachable within each bounded chunk of edges.

    This preserves components without a shuffle, and reduces both the number and size of later iterations.
    """

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("node", "parent")
                for batch in batches
            ]
        )
        node_ids, indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indices, 2)
        root = np.arange(len(node_ids))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = node_ids[root] != node_ids
        return pa.record_batch(
            {"node": node_ids[is_leaf], "parent": node_ids[root[is_leaf]]}
        )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_in_memory):
                chunk = batch.slice(start, edges_in_memory)
                if edge_count + len(chunk) > edges_in_memory:
                    yield build_star_edges(buffer)
                    buffer, edge_count = [], 0
                buffer.append(chunk)
                edge_count += len(chunk)
        if buffer:
            yield build_star_edges(buffer)

    return edges.mapInArrow(compress_partition, "node long, parent long")
