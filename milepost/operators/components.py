"""Distributed connected components for graphs of any size and topology.

Each task first contracts the components within its own edges. The remaining graph is resolved with the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which never increase the edge count and shrink long chains geometrically.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# Number of Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row and materialize the result so that IDs are stable across retries."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node ID in it (the root).

    ``edges`` has two BIGINT columns. Edge direction, duplicates and self-loops are ignored. The algorithm
    converges faster when adjacent edges are in the same partition.
    """
    links = materialize(_contract_locally(edges))
    unconverged = materialize(_unconverged_nodes(links))
    if unconverged.isEmpty():
        return links.toDF("node", "component")

    # Most nodes are now leaves. Exclude them from the iteration and assign them their parent's component afterward.
    core = materialize(links.join(unconverged, "node", "left_semi"))
    while not _unconverged_nodes(core).isEmpty():
        core = materialize(
            _contract_locally(
                _small_star(_large_star(core)).hint("rebalance", "parent")
            )
        )
    leaves = links.join(unconverged, "node", "left_anti")
    return core.union(_reparent_links(leaves, core)).toDF("node", "component")


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows that have a ``node`` column. Each isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Replace each chunk of edges with links from its nodes to the smallest node reachable within the chunk."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, node_indices = np.unique(
                np.concatenate(columns), return_inverse=True
            )
            endpoints = node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            is_child = nodes[root] != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": nodes[root][is_child]}
            )

    return edges.mapInArrow(contract_partition, "node bigint, parent bigint")


def _reparent_links(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's unique parent in ``parents``, if it has one."""
    joined = join_lookup(
        links, parents.toDF("parent", "above"), ["parent"], "left", salt_by="node"
    )
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent."""
    return _reparent_links(links, links.groupBy("node").agg(F.min("parent")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and all of its other parents, to its smallest parent.

    The join is not skewed: after local contraction, even a high-degree node has at most one parent per chunk.
    """
    links = links.distinct()
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return links.join(min_parents, "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with a parent and another link. If there are none, each component is a star around its root."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n_links"), F.bool_or("is_child").alias("is_child")
    )
    return degrees.filter("is_child AND n_links > 1").select("node")
