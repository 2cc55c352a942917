"""Distributed connected components over an edge list of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefuse.llm.tables import summary, with_group_aggregates
from featurefuse.runtime.scratch import Materializer


def connected_components(edge_list: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edge_list`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. The edge count never increases, and the number of
    iterations is logarithmic in the component size, even for long chains.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = edges.filter("node != root")
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def merge_groups(groups: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the task-local groups of ``row`` and ``neighbours`` in place, using the lowest label."""
    if (groups[neighbours] != groups[row]).any():
        merge_mask = np.isin(groups, np.append(groups[neighbours], groups[row]))
        groups[merge_mask] = groups[merge_mask].min()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the smallest id among it and its neighbours."""
    min_neighbours = summary(edges, "node", F.min("root")).toDF("root", "smallest")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(
        edges, "node", F.min("root").alias("smallest")
    )
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return not degrees.filter("is_upper = 1 AND n > 1").count()
