"""Word frequencies for a corpus stored in a ``text`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit, substring_index

from gleanery.functions.text import (
    CONTROL_SEPARATORS,
    tokenize_on_whitespace,
    tokenize_words,
)
from gleanery.operators.relational import tag_rows
from gleanery.operators.terms import count_words, most_frequent
from gleanery.sources.files import read_text, write_text


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str, *, whole_files: bool = False
) -> DataFrame:
    """Count words in UTF-8 files, write them to the new directory ``output_path`` and read it back.

    Case and punctuation are preserved. Each output line holds a tab-separated word and count. The
    output is globally sorted by word when the files are read in filename order.
    """
    texts = read_text(spark, input_path, whole=whole_files)
    counts = count_words(texts, tokenize_on_whitespace(col("text"), CONTROL_SEPARATORS))
    write_text(
        counts.orderBy("word"), concat_ws("\t", "word", "occurrences"), output_path
    )
    return read_text(spark, output_path).select(
        substring_index("text", "\t", 1).alias("word"),
        substring_index("text", "\t", -1).cast("bigint").alias("occurrences"),
    )


def get_top_words(texts: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words for each variant, ``all`` and ``no_stopwords``."""
    stopword_flags = stopwords.distinct().withColumn("listed", lit(True))
    counts = count_words(texts, tokenize_words(col("text"))).join(
        stopword_flags, "word", "left"
    )
    variants = {"all": lit(True), "no_stopwords": col("listed").isNull()}
    return most_frequent(
        tag_rows(counts, "variant", variants).drop("listed"), k, ["variant"]
    )


def get_distinctive_words(
    texts: DataFrame, reference_texts: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent words absent from the whitespace-split reference corpus."""
    vocabulary = reference_texts.select(
        explode(tokenize_on_whitespace(col("text"))).alias("word")
    ).distinct()
    # Avoid an anti join: Catalyst may push it below the aggregation, shuffling every token by word.
    known_words = vocabulary.withColumn("known", lit(True))
    counts = count_words(texts, tokenize_words(col("text"))).join(
        known_words, "word", "left"
    )
    return most_frequent(counts.filter(col("known").isNull()).drop("known"), k)
