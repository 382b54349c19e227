"""Word count and term frequency operators.

Tokens are partially aggregated in each task before the shuffle, and word lists are joined to the
counts rather than the text. This avoids skew: a word shuffles one row per task, however frequent.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    spark_partition_id,
)

from gleanery.functions.text import tokenize_hangul
from gleanery.operators.ranking import top_n, top_n_per_group

# The error of a frequent-items sketch tracking m items is less than this factor times total / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def count_words(
    df: DataFrame, tokens: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the token arrays, per group."""
    words_df = df.select(*group_cols, explode(tokens).alias("word"))
    return words_df.groupBy(*group_cols, "word").agg(count("*").alias("occurrences"))


def most_frequent(
    counts_df: DataFrame, k: int, group_cols: Sequence[str] = (), term_col: str = "word"
) -> DataFrame:
    """Return each group's top ``k`` terms by frequency with ``pos``, breaking ties by code point."""
    order_by = [desc("occurrences"), term_col]
    return (
        top_n_per_group(counts_df, group_cols, k, order_by)
        if group_cols
        else top_n(counts_df, k, order_by)
    )


def explode_word_lists(word_lists_df: DataFrame, kind: str) -> DataFrame:
    """Explode the word lists of the given ``kind`` into ``list_name`` and ``word`` rows."""
    filtered_df = word_lists_df.filter(col("kind") == kind)
    return filtered_df.select("list_name", explode("words").alias("word"))


def get_stopwords(word_lists_df: DataFrame, list_name: str) -> DataFrame:
    """Return the named stopword list as a single ``word`` column."""
    return (
        explode_word_lists(word_lists_df, "stop")
        .filter(col("list_name") == list_name)
        .select("word")
    )


def get_base_forms(word_lists_df: DataFrame, kind: str) -> DataFrame:
    """Map each ``word`` to its ``base`` form: its list name, or the minimum if it has several."""
    return (
        explode_word_lists(word_lists_df, kind)
        .groupBy("word")
        .agg(F.min("list_name").alias("base"))
    )


def top_nouns(
    df: DataFrame, group_col: str, text: Column, word_lists_df: DataFrame, k: int
) -> DataFrame:
    """Return each group's ``k`` most frequent Korean nouns, matched by their listed word forms."""
    noun_counts_df = (
        count_words(df, tokenize_hangul(text), [group_col])
        .join(get_base_forms(word_lists_df, "noun"), "word")
        .groupBy(group_col, col("base").alias("noun"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return most_frequent(noun_counts_df, k, [group_col], "noun")


def estimate_frequent_words(df: DataFrame, tokens: Column, share: float) -> DataFrame:
    """Estimate the words that make up at least ``share`` of all tokens, in bounded memory.

    Every such word is returned, and no word below ``share / 2`` is. The error of each ``estimate``
    is at most ``share / 4 * total_words``, where ``total_words`` is exact. These bounds are
    guaranteed, not probabilistic. Each task builds one sketch, and they are merged in two levels.
    """
    max_items_tracked = lit(ceil(_SKETCH_ERROR_FACTOR / (share / 4)))
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
    sketches_df = (
        df.select(explode(tokens).alias("word"))
        .groupBy(merge_group)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
            count("word").alias("words"),
        )
    )
    merged_df = sketches_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / share))
    )
    candidates_df = merged_df.select(
        inline(estimates).alias("word", "estimate"), "total_words"
    )
    return candidates_df.filter(col("estimate") >= col("total_words") * (0.75 * share))
