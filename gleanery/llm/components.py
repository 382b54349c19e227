"""Connected components for edge DataFrames and small in-memory graphs."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from gleanery.llm.tasks import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two id columns. The large-star and small-star steps of Kiveris et al. (2014)
    alternate until each component is a star, which takes roughly logarithmically many steps in the
    component size. Each step is an aggregation and a join, so high-degree nodes can be split
    across tasks.
    """
    node = greatest(*edge_list.columns).alias("node")
    root = least(*edge_list.columns).alias("root")
    edges = store(
        _small_star(edge_list.select(node, root).filter(col("node") != col("root")))
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = store(next(steps)(edges))
    return edges


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for node ids below ``num_nodes``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its smallest neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.withColumnRenamed("root", "via").join(
        min_neighbours.hint("rebalance"), "via", "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = edges.join(min_neighbours.hint("rebalance"), "node").select(
        explode(array("node", "root")).alias("node"), col("lowest").alias("root")
    )
    return new_edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
