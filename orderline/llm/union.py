"""Union-find helpers for grouping linked nodes into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from orderline.functions.numbers import sum_or_zero
from orderline.llm.batches import to_list_array
from orderline.operators.components import connected_components

LINKS_SCHEMA = "nodes array<bigint>"
NODES_PER_TASK = 2_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `links` holds materialized lists of connected `nodes`. Each task first runs union-find in memory
    on a bounded subset of the lists. That compresses most paths, so few shuffle rounds are needed
    for the components that span several tasks.
    """
    num_partitions = (
        links.agg(sum_or_zero(size("nodes"))).first()[0] // NODES_PER_TASK + 1
    )
    coalesced_df = links.select("nodes").coalesce(num_partitions)
    return connected_components(
        coalesced_df.mapInArrow(_union_batches, "node bigint, peer bigint")
    )


def union_edges(nodes: np.ndarray, peers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct edge endpoints and the smallest node reachable from each."""
    node_ids, endpoint_indices = np.unique(
        np.concatenate([nodes, peers]), return_inverse=True
    )
    return (
        node_ids,
        node_ids[find_roots(len(node_ids), endpoint_indices.reshape(2, -1))],
    )


def find_roots(count: int, edges: np.ndarray) -> np.ndarray:
    """For each node in `range(count)`, return the smallest node in its connected component."""
    parents = np.arange(count)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def to_links_batch(ids: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Build one `nodes` list per component of two or more ids. `edges` indexes into `ids`."""
    roots = find_roots(len(ids), edges)
    linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
    linked = linked[np.argsort(roots[linked])]
    offsets = np.append(np.flatnonzero(np.diff(roots[linked], prepend=-1)), len(linked))
    return pa.record_batch([to_list_array(offsets, ids[linked])], ["nodes"])


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def union_buffered_edges(edge_buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(union_edges(*np.hstack(edge_buffer))), ["node", "peer"]
        )

    edge_buffer = []
    for (nodes,) in (batch.columns for batch in batches):
        first_nodes = pc.list_element(nodes, 0).take(nodes.value_parent_indices())
        edge_buffer.append(
            np.stack([nodes.flatten().to_numpy(), first_nodes.to_numpy()])
        )
        if sum(edges.shape[1] for edges in edge_buffer) >= NODES_PER_TASK:
            yield union_buffered_edges(edge_buffer)
            edge_buffer = []
    if edge_buffer:
        yield union_buffered_edges(edge_buffer)
