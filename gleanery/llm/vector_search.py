"""Exact top-k inner product search over an M-tree whose subtrees are stored as DataFrame rows.

Inputs have the columns ``vec_id`` and ``vector``, an array of integers. Each vector is assigned to
its nearest routing vector (router), and each router's vectors form one or more shards. A shard's
tree is built once and stored with its centroid and covering radius. Queries are broadcast in blocks.
Each query first searches a home shard from its highest-scoring router, then prunes any other shard
whose radius bounds its scores below the current top k.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    format_string,
    monotonically_increasing_id,
    pmod,
    raise_error,
    size,
    when,
    xxhash64,
)

from gleanery.llm.arrays import NO_SCORE, TopKAccumulator, lengths_to_offsets
from gleanery.llm.expressions import large_literal
from gleanery.llm.m_tree import OVERFLOW, MTree
from gleanery.llm.tasks import store
from gleanery.llm.vectors import as_matrix, is_whole
from gleanery.operators.ranking import top_n_per_group
from gleanery.sources.tables import create_empty_df

_QUERY_BATCH_SIZE = 256
_MAX_ROUTERS = 1024
_SHARD_SCHEMA = (
    "shard long, centre array<double>, radius double, ids array<long>, tree binary"
)
_MATCH_SCHEMA = "number long, query_id long, vec_id long, score long"


class _QueryBlock(NamedTuple):
    """Queries with their home shards and, after the first pass, their ``k``-th best scores."""

    numbers: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    homes: np.ndarray
    floors: np.ndarray | None = None


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_size: int = 4096,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ID, and rows with the query's own ID are excluded. Rows with a
    null ID, a null vector or a null component are ignored. Shorter vectors are zero-padded.
    Duplicate rows are treated as separate candidates and separate queries. Raises an error if a
    score in the result overflows a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    queries = _with_stable_row_ids(queries)
    vectors = _with_stable_row_ids(vectors)
    num_vectors, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    match_dfs = [create_empty_df(spark, _MATCH_SCHEMA)]
    sort_keys = [desc("score"), "vec_id"]

    def search_block(block: _QueryBlock) -> DataFrame:
        broadcast_block = spark.sparkContext.broadcast(tuple(block))
        match_dfs.append(
            store(
                shards_df.mapInArrow(
                    partial(_search_shards, broadcast_block, k), _MATCH_SCHEMA
                )
            )
        )
        broadcast_block.unpersist()
        return match_dfs[-1]

    if num_vectors:
        routers = _sample_routing_vectors(
            vectors, min(4 * num_vectors // shard_size + 1, _MAX_ROUTERS), dim
        )
        shards_df, shard_offsets = _shards(vectors, routers, shard_size)
        for rows in batched(queries.toLocalIterator(), block_size):
            row_ids, query_ids, query_vectors = zip(*sorted(rows))
            query_vectors = as_matrix(
                pa.array(query_vectors, pa.list_(pa.int64())), dim
            )
            row_ids = np.array(row_ids)
            block = _QueryBlock(
                row_ids,
                np.array(query_ids),
                query_vectors,
                shard_offsets[(query_vectors @ routers.T).argmax(axis=1)],
            )
            first_pass_df = (
                search_block(block)
                .groupBy("number")
                .agg(F.min("score"), count("*").alias("found"))
            )
            filled_row_ids, kth_scores, _ = (
                first_pass_df.filter(col("found") == k).toArrow().columns
            )
            thresholds = np.full(len(row_ids), NO_SCORE)
            thresholds[row_ids.searchsorted(filled_row_ids.to_numpy())] = (
                kth_scores.to_numpy()
            )
            search_block(block._replace(floors=thresholds))
    ranked_df = top_n_per_group(
        reduce(DataFrame.union, match_dfs), ["number"], k, sort_keys, name="rank"
    )
    overflow_error = raise_error(
        format_string("a score of query %d exceeds a long", "query_id")
    )
    score = when(F.abs("score") == OVERFLOW, overflow_error).otherwise(col("score"))
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _with_stable_row_ids(df: DataFrame) -> DataFrame:
    """Filter to valid rows and assign each a row ID that is stable across task retries."""
    valid_df = df.filter(col("vec_id").isNotNull() & is_whole())
    typed_columns = col("vec_id").cast("long"), col("vector").cast("array<long>")
    return store(
        valid_df.select(monotonically_increasing_id().alias("number"), *typed_columns)
    )


def _sample_routing_vectors(
    vectors: DataFrame, sample_size: int, dim: int
) -> np.ndarray:
    sample = vectors.orderBy(xxhash64("number")).limit(sample_size).toArrow()["vector"]
    return np.unique(as_matrix(sample.combine_chunks(), dim), axis=0).astype(float)


def _shards(
    vectors: DataFrame, routers: np.ndarray, shard_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the shards and return them with each router's first shard ID.

    A router with more than ``shard_size`` vectors is hash-partitioned into several shards.
    """

    def find_nearest_router(array: pa.Array) -> pa.Array:
        products = as_matrix(array, routers.shape[1]) @ routers.T
        return pa.array((2 * products - (routers**2).sum(axis=1)).argmax(axis=1))

    def build_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = as_matrix(group["vector"].combine_chunks(), routers.shape[1])
        centroid = matrix.mean(axis=0)
        bounds = {
            "centre": [centroid],
            "radius": [np.linalg.norm(matrix - centroid, axis=1).max()],
        }
        payload = {
            "ids": [group["vec_id"].to_numpy()],
            "tree": [MTree(matrix).to_bytes()],
        }
        return pa.table({"shard": group["shard"][:1], **bounds, **payload})

    routed_df = store(
        vectors.withColumn("router", arrow_udf(find_nearest_router, "long")("vector"))
    )
    router_counts = dict(routed_df.groupBy("router").count().collect())
    shard_offsets = lengths_to_offsets(
        np.array(
            [-(-router_counts.get(i, 0) // shard_size) for i in range(len(routers))]
        )
    )
    start, end = (
        large_literal(shard_offsets.tolist(), "array<long>")[col("router") + i]
        for i in (0, 1)
    )
    sharded_df = routed_df.withColumn(
        "shard", start + pmod(xxhash64("number"), end - start)
    )
    grouped = sharded_df.repartition(int(shard_offsets[-1]), "shard").groupBy("shard")
    return store(grouped.applyInArrow(build_shard, _SHARD_SCHEMA)), shard_offsets


def _search_shards(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` matches for each query in the broadcast block.

    The first pass searches only each query's home shard; the second searches the remaining shards.
    """
    block = _QueryBlock(*shared.value)
    top_matches = TopKAccumulator(len(block.ids), k)
    query_norms = np.linalg.norm(block.vectors, axis=1)
    shards = (row for batch in batches for row in zip(*batch.columns))
    for shard_id, centroid, radius, vec_ids, tree_bytes in shards:
        should_search = block.homes == shard_id.as_py()
        thresholds = top_matches.scores[:, -1]
        if block.floors is not None:
            centroid = centroid.values.to_numpy()
            thresholds = np.maximum(thresholds, block.floors)
            padded_radius = radius.as_py() + 1e-9 * (
                radius.as_py() + np.linalg.norm(centroid)
            )
            should_search = ~should_search & (
                block.vectors @ centroid + query_norms * padded_radius >= thresholds
            )
        if not should_search.any():
            continue
        tree, vec_ids = MTree.from_bytes(tree_bytes.as_py()), vec_ids.values.to_numpy()
        for query_batch in map(
            np.array, batched(np.flatnonzero(should_search), _QUERY_BATCH_SIZE)
        ):
            excluded_ranges = np.column_stack(
                [
                    vec_ids.searchsorted(block.ids[query_batch], side)
                    for side in ("left", "right")
                ]
            )
            query_idx, vec_idx, scores = tree.search(
                block.vectors[query_batch], k, excluded_ranges, thresholds[query_batch]
            ).listed()
            top_matches.offer(query_batch[query_idx], vec_ids[vec_idx], scores)
    query_idx, vec_ids, scores = top_matches.listed()
    columns = [block.numbers[query_idx], block.ids[query_idx], vec_ids, scores]
    yield pa.record_batch(columns, ["number", "query_id", "vec_id", "score"])
