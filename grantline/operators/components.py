"""Connected components for graphs of any size and topology."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.sources.folders import ScratchSpace, materialise

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with a neighbour in the undirected edges ``(node, neighbour)``.

    ``component`` is a representative node. Each pass ranks the nodes randomly and relabels every node with
    the lowest-ranked node reachable within its task. That includes its neighbours, so the graph contracts
    by a constant factor on average: O(log n) passes over shrinking data (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). A hub's edges are split across many tasks.
    """
    # A node has one row per edge chunk that it appears in, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(F.desc("is_home"), "root")
    label_columns = {
        "component": F.first("root").over(node_window),
        "place": F.row_number().over(node_window),
    }
    mappings = []
    with ScratchSpace() as scratch:
        for seed in itertools.count():
            roots = scratch.store(
                _find_local_roots(edges, seed).withColumns(label_columns)
            )
            mappings.append(roots.filter("place = 1").select("node", "component"))
            cross_chunk_edges = roots.filter("root != component").selectExpr(
                "root AS node", "component AS neighbour"
            )
            if cross_chunk_edges.isEmpty():
                return materialise(compose_label_mappings(mappings))
            edges = cross_chunk_edges.distinct()


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Partition the edges by node and find each node's ``root``: the lowest-ranked node reachable in its chunk.

    ``is_home`` marks the chunk that holds the node's outgoing edges; in other chunks it is only a neighbour.
    """

    # A nested function is pickled by value, so the executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            # Assign ids in rank order so that every task prefers the same nodes as roots.
            endpoints = pa.concat_arrays(
                [
                    batch[endpoint]
                    for endpoint in ("node", "neighbour")
                    for batch in chunk
                ]
            )
            rank_order = np.argsort(endpoints.field("rank").to_numpy(), kind="stable")
            names = endpoints.field("name").take(rank_order).dictionary_encode()
            node_ids = np.empty(len(endpoints), np.int64)
            node_ids[rank_order] = names.indices.to_numpy()
            # Union-find: link each edge's higher root to its lower one and compress paths until no edge spans two roots.
            pairs = node_ids.reshape(2, -1)
            root = np.arange(len(names.dictionary))
            while not np.array_equal(*(edge_roots := root[pairs])):
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
            is_home = np.bincount(pairs[0], minlength=len(root)) > 0
            yield pa.record_batch(
                {
                    "node": names.dictionary,
                    "root": names.dictionary.take(root),
                    "is_home": is_home,
                }
            )

    src, dst = (
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'name', {endpoint})"
        for endpoint in ("node", "neighbour")
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.filter("node != neighbour")
        .selectExpr(f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)")
        .hint("rebalance", "node")
        # Sort for determinism, so that a retried task produces the same chunks and roots.
        .sortWithinPartitions("node", "neighbour")
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}, is_home boolean")
    )


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``component``, preserving the other columns."""
    for endpoint in ("node", "neighbour"):
        edges = (
            edges.join(mapping.toDF(endpoint, "component"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges


def compose_label_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return one mapping equivalent to applying these in order. Joins start from the last, which is the smallest."""
    *earlier_mappings, composed = mappings
    for mapping in reversed(earlier_mappings):
        joined = mapping.join(composed.toDF("component", "onward"), "component", "left")
        composed = joined.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return composed
