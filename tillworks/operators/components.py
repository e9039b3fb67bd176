"""Connected components of a graph given as a DataFrame of edges.

Each task contracts its local edges into clusters. Clusters that share a node form the edges of a
much smaller graph, which is contracted recursively until no edges remain. Edges are never grouped
by node, so even a node with a third of all edges causes no skew, and the recursion depth is
logarithmic in the length of the longest path.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from tillworks.operators.joins import lookup
from tillworks.session import materialize, rows_per_task, materialize_as_parquet

# Number of Arrow batches a task holds in memory at once: a million edges by default.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` has non-null columns ``a`` and ``b`` of the same type. Use a self-loop to include an
    isolated node.
    """
    # Larger partitions contract more edges locally, so avoid nearly empty ones.
    edges = materialize_as_parquet(edges.select("a", "b").distinct())
    num_partitions = edges.count() // rows_per_task(edges.sparkSession) + 1
    # A node belongs to at most one cluster per chunk, which bounds the collected set's size.
    memberships = materialize(
        find_local_components(edges.coalesce(num_partitions), seed=depth)
        .groupBy("node")
        .agg(collect_set("cluster").alias("clusters"))
        .withColumn("cluster", array_min("clusters"))
    )
    cluster_edges = memberships.select(
        col("cluster").alias("a"), explode("clusters").alias("b")
    )
    cluster_edges = cluster_edges.filter(col("a") != col("b"))
    if cluster_edges.isEmpty():
        return memberships.select("node", col("cluster").alias("component"))
    merged = materialize(
        connected_components(cluster_edges, depth + 1).toDF("cluster", "component")
    )
    labelled = lookup(memberships.select("node", "cluster"), merged, ["cluster"])
    return labelled.select("node", coalesce("component", "cluster").alias("component"))


def find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Find the components in each chunk of a partition, labelling each with a random member node.

    Edges are sorted first so that a task retried after an executor loss assigns the same labels as
    the first attempt. Other tasks may already have read some of those labels.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        )
        endpoints = endpoints.dictionary_encode()
        # Randomise priorities, or a path of ascending IDs would shrink by only one node per level.
        priority = np.random.default_rng(seed).permutation(len(endpoints.dictionary))
        left, right = np.split(priority[endpoints.indices.to_numpy()], 2)
        root = merge_roots(np.arange(len(priority)), left, right)
        clusters = endpoints.dictionary.take(np.argsort(priority)[root[priority]])
        return pa.record_batch(
            [endpoints.dictionary, clusters], names=["node", "cluster"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield contract_chunk(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    sorted_edges = edges.sortWithinPartitions("a", "b")
    return sorted_edges.mapInArrow(
        contract_partition, f"node {node_type}, cluster {node_type}"
    )


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``root`` maps each node to its tree's lowest node."""
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root
