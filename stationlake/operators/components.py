"""Connected components of a graph with integer node IDs.

The number of partitions scales with the edge count, and each task first runs union-find on its partition
in memory. Components that span partitions are then merged by alternating large-star and small-star steps,
following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, and the edge count never increases. Each step is a
per-node minimum and a join, so no node's adjacency list is collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return ``roots`` updated with ``edges``, where ``roots[i]`` is the smallest node connected to node ``i``."""
    while len(edges := roots[edges][roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_partition_edges(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = union_components(np.arange(len(nodes)), node_indices.reshape(edges.shape))
    yield pd.DataFrame({"high": nodes, "low": nodes[roots]})[nodes != nodes[roots]]


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return edges_df.join(
        _find_min_neighbours(edges_df).withColumnRenamed("high", "low"), "low", "left"
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_min = F.col("low") == F.col("least")
    return (
        edges_df.join(_find_min_neighbours(edges_df), "high")
        .groupBy(
            F.when(is_min, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.max(F.col("moved") | ~is_min).alias("moved"))
    )


def with_component(
    nodes_df: DataFrame,
    node_col: str,
    links_df: DataFrame,
    output_col: str = "component",
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``output_col``: the smallest node ID in the row's connected component, including its own ``node_col``.

    ``links_df`` is an edge list with two node ID columns.
    """
    src, dst = (F.col(name).cast("long") for name in links_df.columns)
    oriented_df = links_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = materialize(oriented_df.where("high <> low").distinct(), "edges")
    num_partitions = max(math.ceil(edges_df.count() / edges_per_task), 1)
    partitioned_df = (
        edges_df.repartition(num_partitions, "high", "low")
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    contracted_df = partitioned_df.mapInPandas(
        _contract_partition_edges, "high long, low long"
    )
    edges_df = materialize(
        contracted_df.withColumn("moved", F.lit(num_partitions > 1)), "edges"
    )
    while not edges_df.where("moved").isEmpty():
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    components_df = edges_df.select(
        F.col("high").alias(node_col), F.col("low").alias(output_col)
    )
    return nodes_df.join(components_df, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
