"""Connected components for graphs with too many edges to fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import repartition_evenly, ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    scratch: Scratch, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest connected node.

    Each task contracts its partition of the edges into stars rooted at their smallest nodes. Every
    node then moves to its grandparent (pointer jumping) and the edges are repartitioned by child
    node, until all stars are disjoint. Edges are never grouped by root, so a component can be
    arbitrarily large.
    """
    ship_package(scratch.spark)
    links = scratch.store(links.toDF("node", "component"))
    num_tasks = max(1, math.ceil(links.count() / links_per_task))
    star_edges = scratch.store(
        _contract_edges(links, F.xxhash64("node", "component"), num_tasks)
    )
    while num_tasks > 1:
        min_max_aggs = F.min("component").alias("least"), F.max("component").alias(
            "greatest"
        )
        parents = scratch.store(star_edges.groupBy("node").agg(*min_max_aggs))
        grandparents = parents.withColumnRenamed("node", "component")
        jumps = scratch.store(star_edges.join(grandparents, "component"))
        all_have_one_parent = parents.where("least < greatest").isEmpty()
        if all_have_one_parent and jumps.where("least < component").isEmpty():
            return parents.select("node", F.col("least").alias("component"))
        next_edges = jumps.select("node", F.col("least").alias("component"))
        star_edges = scratch.store(
            _contract_edges(next_edges, F.xxhash64("node"), num_tasks)
        )
    return star_edges


def _contract_edges(
    links: DataFrame, partition_hash: Column, num_tasks: int
) -> DataFrame:
    partitions = repartition_evenly(links, partition_hash, num_tasks).groupBy("_share")
    return partitions.applyInArrow(_build_star_edges, "node BIGINT, component BIGINT")


def _build_star_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["component"].to_numpy()]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[roots]})
