"""Compute connected components by recursively contracting bounded-size graph partitions."""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.operators.materialize import checkpoint

EDGES_PER_TASK = 1_000_000

# Contraction shrinks the graph, so each recursion level divides the core count by this factor.
_TASK_REDUCTION_FACTOR = 16

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column that labels the connected component of each ``node``.

    ``edges`` is an undirected edge list with integer columns ``src`` and ``dst``. The label is the
    ID of one node in the component.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    labels = _label_nodes(edges, edges_per_task, num_cores, seed=0)
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def min_connected_node_ids(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node ID in the component of each node from 0 to ``num_nodes - 1``."""
    # Union-find: hook each edge's higher endpoint to the lower one, compress paths, and repeat.
    parent = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _label_nodes(
    edges: DataFrame, edges_per_task: int, num_cores: int, seed: int
) -> DataFrame:
    """Return a (node, component) row for every node that has an edge to another node.

    Edges are split into partitions of similar size. Each task contracts each of its local
    components to a random representative. A node in several partitions links its representatives,
    and these links form a much smaller graph that is solved recursively until no edges remain.
    """
    edges = checkpoint(
        edges.where("src <> dst").selectExpr("BIGINT(src) AS src", "BIGINT(dst) AS dst")
    )
    num_edges = edges.count()
    if num_edges == 0:
        return edges.toDF("node", "component").limit(0)

    num_tasks = max(num_cores, math.ceil(2 * num_edges / edges_per_task))
    partitioned_edges = _partition_edges(
        edges, num_tasks, hub_degree=edges_per_task // 4, seed=seed
    )
    local_labels = checkpoint(
        partitioned_edges.mapInArrow(
            partial(_contract_local_components, seed=seed),
            "node bigint, component bigint",
        )
    )
    if num_tasks == 1:
        return local_labels
    parents = local_labels.groupBy("node").agg(F.min("component").alias("parent"))
    contracted_edges = (
        local_labels.join(parents, "node")
        .selectExpr("component AS src", "parent AS dst")
        .distinct()
    )
    parent_labels = _label_nodes(
        contracted_edges, edges_per_task, num_cores // _TASK_REDUCTION_FACTOR, seed + 1
    )
    return checkpoint(
        parents.join(
            parent_labels.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", F.coalesce("component", "parent").alias("component"))
    )


def _partition_edges(
    edges: DataFrame, num_tasks: int, hub_degree: int, seed: int
) -> DataFrame:
    """Partition symmetrized edges by source, or by destination for hub nodes to avoid skew."""
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    hubs = symmetric_edges.groupBy("src").count().where(F.col("count") > hub_degree)
    partition_key = F.when(F.isnull("count"), F.col("src")).otherwise(F.col("dst"))
    return (
        # Safe to broadcast: at most four hubs per task.
        symmetric_edges.join(F.broadcast(hubs), "src", "left")
        .repartitionById(
            num_tasks,
            F.pmod(F.xxhash64(partition_key, F.lit(seed)), num_tasks).cast("int"),
        )
        .select("src", "dst")
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with a random representative of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    # All tasks use the same seeded hash, so those with the same nodes pick the same representative.
    order = np.argsort(pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)))
    nodes = nodes[order]
    src, dst = np.argsort(order)[node_indices].reshape(2, -1)
    labels = nodes[min_connected_node_ids(src, dst, len(nodes))]
    yield pa.record_batch({"node": nodes, "component": labels})
