"""Prune the large nodes of chosen-path trees using exact bounds on the full shingle sets.

Boilerplate and heavily edited copies keep documents in the same node even when they are below the
similarity threshold. A similar pair either shares a rare shingle or meets the threshold on common
shingles alone. In the first case it also shares one of each document's rarest shingles (prefix
filtering), and is compared in a small node keyed by that shingle. Only members with enough common
shingles for the second case need further splitting.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gleanery.llm import shingles
from gleanery.llm.arrays import Ragged, make_struct_array
from gleanery.llm.sieve import lookup_texts
from gleanery.llm.tasks import store, make_text_udf

# Hot shingles, those frequent in a sample of the texts, are counted within each task instead of
# being shuffled. The choice of hot shingles does not affect which documents are linked.
_PROBE_TEXTS = 256
_PROBE_HITS = 16
_MAX_HOT_SHINGLES = 1 << 18


def reduce_dense_nodes(
    members: DataFrame,
    docs: DataFrame,
    threshold: Fraction,
    shingle_width: int,
    node_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``node`` and ``doc_id`` for new nodes up to ``node_size`` and for remaining members."""
    profiles = _build_shingle_profiles(
        lookup_texts(docs, members), shingle_width, node_size
    )
    size, num_common = col("size"), col("common")
    numerator = threshold.numerator
    denominator = threshold.denominator

    prefix_length = floor(size * (denominator - numerator) / denominator) + 1
    prefix = F.slice(
        "rare", 1, greatest(prefix_length - col("unique"), lit(0)).cast("int")
    )
    small_nodes = profiles.select(explode(prefix).alias("node"), "doc_id")

    candidates = profiles.filter(num_common * denominator >= size * numerator).select(
        "doc_id", "size", "common"
    )
    candidates = store(members.select("node", "doc_id").join(candidates, "doc_id"))
    min_sizes = candidates.groupBy("node").agg(F.min(size).alias("smallest"))
    meets_overlap_bound = (
        num_common * (numerator + denominator) >= (size + col("smallest")) * numerator
    )
    remaining = candidates.join(min_sizes.hint("rebalance"), "node").filter(
        meets_overlap_bound
    )
    return small_nodes, remaining.select("node", "doc_id")


def _build_shingle_profiles(
    texts: DataFrame, shingle_width: int, node_size: int
) -> DataFrame:
    """Return each text's shingle set ``size`` and its ``unique`` and ``common`` shingle counts.

    The remaining shingles are listed in ``rare``, in ascending order of document frequency.
    """
    hot_shingles = _find_hot_shingles(texts, shingle_width)

    def drop_hot_shingles(array: pa.Array) -> pa.Array:
        shingle_sets = shingles.hash_shingle_sets(array, shingle_width)
        is_cold = ~np.isin(shingle_sets.values, hot_shingles)
        cold_sets = Ragged.of_rows(
            shingle_sets.values[is_cold],
            shingle_sets.rows()[is_cold],
            len(shingle_sets),
        )
        return make_struct_array(size=shingle_sets.lengths, cool=cold_sets.to_lists())

    shingle_struct = make_text_udf(
        drop_hot_shingles, "struct<size: long, cool: array<long>>"
    )("text")
    shingle_sets = texts.select(
        "doc_id", xxhash64("doc_id", "text").alias("text"), shingle_struct.alias("set")
    )
    shingle_sets = store(shingle_sets.select("doc_id", "text", "set.*"))
    postings = shingle_sets.select("text", explode("cool").alias("shingle"))
    doc_freqs = store(postings.groupBy("shingle").count().filter("count > 1"))
    rare_shingles = collect_list(
        when(col("count") <= node_size, struct("count", "shingle"))
    )
    aggregates = count("*").alias("shared"), sort_array(rare_shingles)["shingle"].alias(
        "rare"
    )
    shared_stats = postings.join(doc_freqs, "shingle").groupBy("text").agg(*aggregates)
    num_unique = F.size("cool") - zeroifnull("shared")
    num_common = col("size") - num_unique - zeroifnull(array_size("rare"))
    columns = (
        "doc_id",
        "size",
        num_unique.alias("unique"),
        num_common.alias("common"),
        "rare",
    )
    return store(shingle_sets.join(shared_stats, "text", "left").select(*columns))


def _find_hot_shingles(texts: DataFrame, shingle_width: int) -> np.ndarray:
    shingle_udf = make_text_udf(
        lambda array: shingles.hash_shingle_sets(array, shingle_width).to_lists(),
        "array<long>",
    )
    sample = texts.sample(min(_PROBE_TEXTS / texts.count(), 1.0), seed=0)
    doc_freqs = (
        sample.select(explode(shingle_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = doc_freqs.filter(col("count") >= _PROBE_HITS).orderBy(desc("count"))
    return hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy()
