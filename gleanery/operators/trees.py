"""Tree traversal by pointer jumping, using a number of joins logarithmic in the path length."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from gleanery.session import run_concurrently
from gleanery.sources.scratch import materialize

# With at most this many unresolved nodes, broadcast their pointers to prefilter the ancestors.
_MAX_BROADCAST_NODES = 200_000
_PATH_COLUMNS = ("top_id", "top_parent", "depth")


def find_roots(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Find each node's root by following ``parent_col`` until it matches no node.

    Expects one row per ``key_col``. Adds the root as ``top_id``, the root's parent value as
    ``top_parent`` and the number of nodes on the path as ``depth``. All three are null if the
    path leads into a cycle.

    Each iteration extends an unresolved node's path by its next ancestor's entire known path, so
    a depth of d takes about log2(d) joins. Resolved nodes are written once and leave the working
    set. Adaptive query execution splits skewed joins where one ancestor has many descendants.
    """
    initial_cols = dict(
        zip(_PATH_COLUMNS, (col(key_col), col(parent_col), lit(1))), _done=lit(False)
    )
    unresolved_df = ancestors_df = materialize(nodes_df.withColumns(initial_cols))
    resolved_dfs: list[DataFrame] = []
    while True:
        observation = Observation()
        metrics = (
            count_if("_done").alias("done"),
            count_if(~col("_done")).alias("left"),
        )
        updated_df = materialize(
            _jump_pointers(unresolved_df, ancestors_df, key_col).observe(
                observation, *metrics
            )
        )
        resolved_dfs.append(updated_df.filter("_done"))
        unresolved_df = updated_df.filter(~col("_done"))
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if not observation.get["done"] or not observation.get["left"]:
            break
        ancestors_df = reduce(DataFrame.union, resolved_dfs, unresolved_df)
        if observation.get["left"] <= _MAX_BROADCAST_NODES:
            parent_keys_df = broadcast(
                unresolved_df.select(col("top_parent").alias(key_col))
            )
            ancestors_df = ancestors_df.join(parent_keys_df, key_col, "left_semi")
    cyclic_df = unresolved_df.withColumns(dict.fromkeys(_PATH_COLUMNS, lit(None)))
    return reduce(DataFrame.union, [*resolved_dfs, cyclic_df]).drop("_done")


def find_reachable_nodes(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the start nodes, including the start nodes themselves.

    ``edges_df`` must be acyclic, with at most one ``next`` per ``node``. Each iteration doubles
    both the visited length of every path and the number of hops per edge, and reads only the
    previous iteration's materialized output.
    """
    visited_df = start_nodes_df
    while True:
        observation = Observation()
        new_nodes_df = visited_df.join(edges_df, "node").select(
            col("next").alias("node")
        )
        next_visited_df = visited_df.union(
            new_nodes_df.observe(observation, count("*").alias("further"))
        )
        next_hop_df = edges_df.select(col("node").alias("via"), "next")
        two_hop_df = (
            edges_df.withColumnRenamed("next", "via")
            .join(next_hop_df, "via")
            .drop("via")
        )
        actions = (partial(materialize, df) for df in (next_visited_df, two_hop_df))
        visited_df, edges_df = run_concurrently(edges_df.sparkSession, *actions)
        if not observation.get["further"]:
            return visited_df


def _jump_pointers(
    unresolved_df: DataFrame, ancestors_df: DataFrame, key_col: str
) -> DataFrame:
    paths_df = ancestors_df.select(
        col(key_col).alias("_next"), struct(*_PATH_COLUMNS, "_done").alias("_above")
    )
    ancestor = col("_above")
    pointer = col("top_parent")
    updated_cols = {
        "top_id": coalesce(ancestor["top_id"], "top_id"),
        "top_parent": when(ancestor.isNull(), pointer).otherwise(
            ancestor["top_parent"]
        ),
        "depth": col("depth") + zeroifnull(ancestor["depth"]),
        "_done": ancestor.isNull() | ancestor["_done"],
    }
    joined_df = unresolved_df.join(paths_df, pointer == col("_next"), "left")
    return joined_df.withColumns(updated_cols).drop("_next", "_above")
