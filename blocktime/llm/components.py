"""Distributed connected components over a ``(doc_id, partner)`` edge list of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from blocktime.llm.arrays import Batches
from blocktime.llm.corpus import settle

EDGE_SCHEMA = "doc_id long, partner long"
# Approximate number of edges that a task holds in memory at a time.
LINKS_IN_MEMORY = 500_000


def build_spanning_forest(
    edges: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a spanning forest with Boruvka's algorithm from edges sorted best first.

    Returns the nodes, the smallest node in each node's component, and a mask of the forest's edges.
    """
    encoded = pa.concat_arrays([edges["doc_id"], edges["partner"]]).dictionary_encode()
    nodes = encoded.dictionary.to_numpy()
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    node_idx = root = np.arange(len(nodes))
    pending = np.arange(len(edges))
    in_forest = np.zeros(len(edges), bool)
    while (is_crossing := src != dst).any():
        pending = pending[is_crossing]
        src = src[is_crossing]
        dst = dst[is_crossing]
        min_edge = np.full(len(nodes), len(pending))
        for endpoint in (src, dst):
            np.minimum.at(min_edge, endpoint, np.arange(len(pending)))
        to_merge = np.flatnonzero(min_edge < len(pending))
        min_edge = min_edge[to_merge]
        in_forest[pending[min_edge]] = True
        parent = node_idx.copy()
        parent[to_merge] = np.where(
            src[min_edge] == to_merge, dst[min_edge], src[min_edge]
        )
        parent = np.where(
            (parent[parent] == node_idx) & (node_idx < parent), node_idx, parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
        src = parent[src]
        dst = parent[dst]
    min_node = nodes.copy()
    np.minimum.at(min_node, root, nodes)
    return nodes, min_node[root], in_forest


def rebatch_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Combine edges into large batches, keeping consecutive rows of one ``doc_id`` together."""
    buffered, count = [], 0
    for batch in batches:
        buffered.append(batch)
        count += len(batch)
        if count >= LINKS_IN_MEMORY:
            edges = pa.concat_batches(buffered)
            boundaries = np.flatnonzero(np.diff(edges["doc_id"].to_numpy()))
            split_idx = boundaries[-1] + 1 if len(boundaries) else count
            yield edges[:split_idx]
            buffered = [edges[split_idx:]]
            count = count - split_idx
    if count:
        yield pa.concat_batches(buffered)


def _build_local_stars(edges_df: DataFrame) -> DataFrame:
    """Within each partition, connect every node to the smallest node it can reach locally.

    The input is sorted so that a retried task produces the same output as the original attempt.
    """

    def contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_edges(batches):
            nodes, roots, _ = build_spanning_forest(batch)
            yield pa.record_batch({"doc_id": nodes, "partner": roots}).filter(
                nodes != roots
            )

    return edges_df.sortWithinPartitions("doc_id", "partner").mapInArrow(
        contract_edges, EDGE_SCHEMA
    )


def _find_unresolved_nodes(stars_df: DataFrame) -> DataFrame:
    """Return each ``partner`` with an edge to a smaller node, ``onward``, and degree above one."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, doc_id, partner, partner, NULL) AS (partner, onward)"
    )
    return (
        endpoints_df.groupBy("partner")
        .agg(F.min("onward").alias("onward"), F.count("*").alias("links"))
        .filter("onward IS NOT NULL AND links > 1")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every node to the smallest node in its component, which has no row of its own.

    Each iteration contracts every partition's edges into stars, shuffles each node's star edges
    into one partition, and applies pointer jumping, so even a long chain converges in a few
    iterations. A task emits one edge per node regardless of its degree, so high-degree nodes do
    not cause skew. The edges are counted first, so materialize them with ``settle`` beforehand.
    """
    # The more edges each partition holds, the fewer iterations are needed.
    num_partitions = max(1, math.ceil(edges_df.count() / LINKS_IN_MEMORY))
    stars_df = settle(_build_local_stars(edges_df.coalesce(num_partitions)))
    while not (unresolved_df := settle(_find_unresolved_nodes(stars_df))).isEmpty():
        edges_df = stars_df.join(unresolved_df, "partner", "left").select(
            "doc_id", coalesce("onward", "partner").alias("partner")
        )
        stars_df = settle(
            _build_local_stars(
                _build_local_stars(edges_df.coalesce(num_partitions)).repartition(
                    "doc_id"
                )
            )
        )
    return stars_df
