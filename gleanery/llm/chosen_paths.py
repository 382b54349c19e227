"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018) for set similarity joins.

Each node samples 1 / threshold of the MinHash tokens on average, and routes each document to one
child per sampled token, keyed by the document's value for that token. A pair at the threshold
therefore shares one node per level in expectation, while less similar pairs soon separate.

Small nodes are compared pairwise by signature. Large nodes are pruned once (see ``crowds``) and
then split further. The exception is a cluster of near duplicates, which no token would split: it
is extracted together with every document that could be linked to it.

Each level adds a chance of separating a similar pair. Documents that exceed the planned depth of
their trees are therefore reprocessed in a new, larger forest that is sized for more levels.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gleanery.llm.arrays import combine, splitmix64, concat_ranges
from gleanery.llm.components import find_component_roots
from gleanery.llm.shingles import SIGNATURE_TOKENS, signatures_to_matrix
from gleanery.llm.sieve import split_by_bloom_filter
from gleanery.llm.tasks import store, rebatch_by_key
from gleanery.operators.ordered import get_min_slice_rows
from gleanery.session import get_shuffle_partitions

# Number of levels that a document descends within a task before node sizes are recounted.
_LEVELS_PER_PASS = 4
# The first forest is sized for this many passes, and each later forest for this many more.
_PLANNED_PASSES = 2
_MAX_TREES = 1000
# Limit on salted hot nodes per task. Any smaller node holds only a fraction of one task's paths.
_CROWDS_PER_TASK = 4
_MEMBER = ["doc_id", "n_shingles"]
# ``node`` is the node reached if ``descends`` is true, otherwise the group id of the cluster.
_SPLIT_SCHEMA = """
    doc_id long, n_shingles long, signature binary, descends boolean, node long, oddness long
"""


class ChosenPaths:
    """A forest with enough independent trees to find pairs at ``threshold`` with ``recall``."""

    def __init__(self, threshold: float, recall: float, node_size: int):
        if not (0 < threshold <= 1 and 0 < recall < 1 and node_size > 1):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and node_size > 1"
            )
        self.node_size = node_size
        self._tokens = int(1 / threshold)
        self._chance_of_more = 1 / threshold % 1
        # Binomial distribution of the Hamming distance for a pair at the threshold.
        n = SIGNATURE_TOKENS
        distances = np.arange(SIGNATURE_TOKENS + 1)
        coefficients = np.array(
            [math.comb(n, distance) for distance in distances], float
        )
        pmf = coefficients * (1 - threshold) ** distances * threshold ** (n - distances)
        self._recall, self._chances = recall, pmf
        self._max_distance = int(
            np.searchsorted(np.cumsum(pmf), 1 - (1 - recall) / 100)
        )
        self.trees = self.trees_for(_PLANNED_PASSES)
        if self.trees >= _MAX_TREES:
            raise ValueError(
                "signatures are too short for this recall at this threshold"
            )

    def trees_for(self, num_passes: int) -> int:
        """Return how many trees meet the recall target if nodes are small after ``num_passes``."""
        miss_probs = self._chance_of_parting(num_passes)

        def meets_recall(num_trees: int) -> bool:
            return self._chances @ miss_probs**num_trees <= 1 - self._recall

        return bisect_left(range(sys.maxsize), True, lo=1, key=meets_recall)

    def descend(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        """Advance ``rows`` of ``tokens`` one pass from ``nodes``; return the new rows and nodes."""
        for _ in range(_LEVELS_PER_PASS):
            node_hashes = splitmix64(nodes)
            fanout = self._tokens + ((node_hashes >> 32) < self._chance_of_more * 2**32)
            parent = np.repeat(np.arange(len(rows)), fanout)
            start, stride = (
                (node_hashes[parent] >> shift).astype(np.uint16) for shift in (0, 16)
            )
            token_idx = (
                start + concat_ranges(0, fanout) * (stride | 1)
            ) % SIGNATURE_TOKENS
            rows, nodes = rows[parent], combine(
                nodes[parent], token_idx, tokens[rows[parent], token_idx]
            )
        return [rows, nodes.view(np.int64)]

    def from_roots(
        self, numbers: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = signatures_to_matrix(batch["signature"])
            all_rows = np.arange(len(batch))
            for root in splitmix64(np.array(numbers)):
                rows, nodes = self.descend(tokens, all_rows, np.full(len(batch), root))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(rows), "node": nodes}
                )

    def compare_small(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            batch = batch.sort_by([("node", "ascending"), ("doc_id", "ascending")])
            nodes = batch["node"].to_numpy()
            tokens = signatures_to_matrix(batch["signature"])
            left = np.arange(len(batch))
            offset = 1
            pairs = [np.empty((2, 0), np.int64)]
            while len(left := left[left + offset < len(batch)]):
                left = left[nodes[left] == nodes[left + offset]]
                matches = left[
                    _hamming_distance(tokens[left], tokens[left + offset])
                    <= self._max_distance
                ]
                pairs.append(np.array([matches, matches + offset]))
                offset += 1
            roots = find_component_roots(len(batch), *np.hstack(pairs))
            grouped = batch.select(_MEMBER).append_column(
                "group", batch["doc_id"].take(roots)
            )
            yield grouped.filter(np.bincount(roots)[roots] > 1)

    def split_large(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract near-duplicate clusters from large nodes and advance the remaining members.

        A node has a cluster if its two sampled members are within the maximum distance of each
        other. The cluster is every member within that distance of the pivot. By the triangle
        inequality, any match of a cluster member lies within twice that distance of the pivot,
        so everything in that radius joins the cluster's group.
        """
        for batch in batches:
            tokens, pivots, probes = (
                signatures_to_matrix(batch[c]) for c in ("signature", "pivot", "probe")
            )
            has_cluster = _hamming_distance(pivots, probes) <= self._max_distance
            distance = np.where(has_cluster, _hamming_distance(tokens, pivots), np.inf)
            outlier_scores = np.count_nonzero(
                (pivots == probes) & (tokens != pivots), axis=1
            )
            # Avoid scoring the sampled members against themselves.
            outlier_scores[
                (distance == 0) | (_hamming_distance(tokens, probes) == 0)
            ] = self._max_distance
            grouped_rows = np.flatnonzero(distance <= 2 * self._max_distance)
            remaining_rows = np.flatnonzero(distance > self._max_distance)
            for descends, rows, nodes in (
                (False, grouped_rows, batch["first_id"].take(grouped_rows)),
                (
                    True,
                    *self.descend(
                        tokens, remaining_rows, batch["node"].to_numpy()[remaining_rows]
                    ),
                ),
            ):
                columns = {
                    name: batch[name].take(rows) for name in (*_MEMBER, "signature")
                }
                columns["descends"] = np.full(len(rows), descends)
                yield pa.record_batch(
                    columns | {"node": nodes, "oddness": outlier_scores[rows]}
                )

    def _chance_of_parting(self, num_passes: int) -> np.ndarray:
        """Return, per Hamming distance, the probability that a tree misses a pair in ``num_passes``."""
        distances = np.arange(SIGNATURE_TOKENS + 1)
        agreement = 1 - distances / SIGNATURE_TOKENS
        miss_probs = np.zeros(len(distances))
        for _ in range(num_passes * _LEVELS_PER_PASS):
            token_miss_probs = 1 - agreement * (1 - miss_probs)
            miss_probs = token_miss_probs**self._tokens * (
                1 - self._chance_of_more * (1 - token_miss_probs)
            )
        return np.where(distances > self._max_distance, 1, miss_probs)


def find_candidate_groups(
    sketches: DataFrame,
    forest: ChosenPaths,
    prune_nodes: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``group`` such that similar documents share a group.

    A group is keyed by the smallest id found with it, so results from different trees coincide.
    Within a near-duplicate cluster, ``oddness`` is an outlier score: the number of tokens in which
    a document differs from the cluster's consensus.
    """
    sketches = sketches.select(*_MEMBER, "signature")
    small_nodes = []
    clusters = []
    pending = sketches
    tree_ids = range(0)
    for num_passes in count(_PLANNED_PASSES, _PLANNED_PASSES):
        tree_ids = range(tree_ids.stop, tree_ids.stop + forest.trees_for(num_passes))
        new_small_nodes, large_nodes = _build_initial_nodes(pending, forest, tree_ids)
        small_nodes.append(new_small_nodes)
        if large_nodes.count() == 0:
            break
        if pending is sketches:
            new_small_nodes, large_nodes = prune_nodes(large_nodes)
            small_nodes.append(new_small_nodes)
        small_descendants, splits = _split_large_nodes(
            store(large_nodes.join(pending, "doc_id")), forest
        )
        small_nodes += small_descendants
        clusters += [
            s.filter("NOT descends").select(*_MEMBER, "node", "oddness") for s in splits
        ]
        if len(splits) < num_passes:
            break
        # A pair only needs another forest if both of its documents exceeded the planned depth.
        pending = store(
            splits[num_passes - 1]
            .filter("descends")
            .select(*sketches.columns)
            .distinct()
        )

    # Most nodes recur with the same members in many trees, so deduplicate them before comparing.
    ids = sort_array(collect_set("doc_id")).alias("ids")
    node_members = reduce(DataFrame.union, small_nodes).groupBy("node").agg(ids)
    member_sets = node_members.select("ids").filter(size("ids") > 1).distinct()
    leaves = member_sets.select(
        xxhash64("ids").alias("node"), explode("ids").alias("doc_id")
    )
    leaves = store(leaves)
    leaf_sketches, _ = split_by_bloom_filter(
        sketches, leaves.select("doc_id").distinct()
    )
    sorted_leaves = (
        leaves.join(leaf_sketches, "doc_id")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    matches = sorted_leaves.mapInArrow(
        forest.compare_small, "doc_id long, n_shingles long, group long"
    )
    grouped = matches.withColumn("oddness", lit(None).cast("long"))
    if clusters:
        grouped = grouped.union(
            _merge_overlapping_clusters(reduce(DataFrame.union, clusters))
        )
    return grouped.groupBy(*_MEMBER, "group").agg(F.max("oddness").alias("oddness"))


def _build_initial_nodes(
    sketches: DataFrame, forest: ChosenPaths, numbers: range
) -> list[DataFrame]:
    """Return ``node`` and ``doc_id`` for the small nodes and the large nodes of the given trees.

    Paths are shuffled once and counted by node. A node that is already large in a random sample
    needs no count, so it is salted to keep its members spread across tasks. The sample does not
    affect results.
    """
    spark = sketches.sparkSession
    sample = sketches.sample(
        min(forest.node_size / get_min_slice_rows(spark), 1.0), seed=0
    )
    paths, sample_paths = (
        rows.mapInArrow(partial(forest.from_roots, numbers), "doc_id long, node long")
        for rows in (sketches, sample)
    )
    is_oversized = col("count") > forest.node_size
    hot_nodes = (
        sample_paths.groupBy("node").count().filter(is_oversized).orderBy(desc("count"))
    )
    hot_nodes = broadcast(
        hot_nodes.limit(_CROWDS_PER_TASK * get_shuffle_partitions(spark))
    )
    salted = paths.join(hot_nodes, "node", "left").select(
        "node", "doc_id", when(is_oversized, col("doc_id")).alias("salt")
    )
    members = store(
        salted.withColumn(
            "count", F.count("*").over(Window.partitionBy("node", "salt"))
        )
        .withColumn("is_large", is_oversized | col("salt").isNotNull())
        .filter("is_large OR count > 1")
        .select("node", "doc_id", "is_large")
    )
    return [
        members.filter(condition).drop("is_large")
        for condition in ("NOT is_large", "is_large")
    ]


def _split_large_nodes(
    members: DataFrame, forest: ChosenPaths
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split nodes until all are small; return the small nodes' members and each pass's output."""
    small_nodes, splits = [], []
    while (
        large_nodes := store(_summarize_large_nodes(members, forest.node_size))
    ).count():
        small_nodes.append(
            members.join(large_nodes, "node", "left_anti").select("node", "doc_id")
        )
        split = store(
            members.join(large_nodes, "node").mapInArrow(
                forest.split_large, _SPLIT_SCHEMA
            )
        )
        splits.append(split)
        members = split.filter("descends")
    return [*small_nodes, members.select("node", "doc_id")], splits


def _merge_overlapping_clusters(clusters: DataFrame) -> DataFrame:
    """Merge each group into the lowest-id group that contains the document it is keyed by.

    Each tree finds a slightly different part of a cluster, so merging avoids processing the same
    cluster repeatedly.
    """
    min_groups = clusters.groupBy(col("doc_id").alias("node")).agg(
        F.min("node").alias("group")
    )
    joined = clusters.join(min_groups.hint("rebalance"), "node", "left")
    return joined.select(*_MEMBER, coalesce("group", "node"), "oddness")


def _summarize_large_nodes(members: DataFrame, node_size: int) -> DataFrame:
    """Return each large node's smallest id and the signatures of two members sampled by hash."""
    sample_key = struct(xxhash64("node", "doc_id", "signature"), "signature")
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
        F.min(sample_key)["signature"].alias("pivot"),
        F.max(sample_key)["signature"].alias("probe"),
    )
    return nodes.filter(col("size") > node_size)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a != b, axis=1)
