"""Word counts by sentiment polarity for comic episodes, from files of scored reader comments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    regexp_extract,
    replace,
    struct,
    transform,
    try_variant_get,
    unix_millis,
    url_decode,
    when,
)

from gleanery.functions.documents import parse_json_number, json_string, parse_document
from gleanery.functions.text import tokenize_on_whitespace
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.terms import count_words, explode_word_lists
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import publish_snapshot

# Korean filler words, treated as stopwords for every title.
FILLER_WORDS = (
    "너무 진짜 그냥 좀 더 이건 이게 ㅋㅋ 근데 아니 왜 이거 걍 이제 한 것".split()
)

# Identifies placeholder comments, which are posted only to reserve a spot in the thread.
PLACEHOLDER_MARK = "찜"

# Leaf fields are variants so that a type mismatch in one comment does not invalidate the file.
_FILE_SCHEMA = (
    "struct<comments: array<struct<text: variant, sentiment_score: variant>>>"
)
_EPISODE_KEY = ["title", "episode"]


class PolarityWordCounts(NamedTuple):
    """Word counts, along with the files that were skipped as invalid JSON."""

    words: DataFrame
    invalid_files: DataFrame


def read_episode_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<title>_<episode>.json`` files. Modification time is the ``file_id``; latest wins."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    title, episode = (
        regexp_extract(file_name, r"\A(.+)_([0-9]+)\.json\z", group) for group in (1, 2)
    )
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        unix_millis("_metadata.file_modification_time").alias("file_id"),
        title.alias("title"),
        episode.try_cast("int").alias("episode"),
        col("value").alias("body"),
    )
    return files.filter(col("episode").isNotNull())


def count_polarity_words(
    files: DataFrame,
    word_lists: DataFrame,
    output_path: str,
    positive_threshold: float = 0.4,
    negative_threshold: float = -0.6,
    filler_words: Sequence[str] = FILLER_WORDS,
) -> PolarityWordCounts:
    """Count the words in each episode's strongly positive and strongly negative comments.

    Only the latest file per episode is used; if it is invalid JSON, it is recorded in
    ``<output_path>/invalid_files``. Title-specific stopwords and filler words are removed.
    """
    parsed_files = materialize(
        _parse_files(latest_per_key(files, _EPISODE_KEY, ["file_id"]))
    )
    invalid_files = parsed_files.filter(~col("is_valid")).select(
        "file_id", *_EPISODE_KEY
    )
    score, text = col("score"), col("text")
    polarity = when(score >= positive_threshold, "positive").when(
        score <= negative_threshold, "negative"
    )
    comments = parsed_files.select(*_EPISODE_KEY, inline("comments")).withColumn(
        "side", polarity
    )
    polar_comments = comments.filter(
        col("side").isNotNull() & ~text.contains(PLACEHOLDER_MARK)
    )
    title_stopwords = explode_word_lists(word_lists, "title_stop").toDF("title", "word")
    word_counts = (
        count_words(
            polar_comments, tokenize_on_whitespace(text), [*_EPISODE_KEY, "side"]
        )
        .filter(~col("word").isin(*filler_words))
        .join(title_stopwords, ["title", "word"], "left_anti")
        .select(*_EPISODE_KEY, "side", "word", "occurrences")
    )
    return PolarityWordCounts(
        word_counts,
        publish_snapshot(invalid_files, f"{output_path}/invalid_files", "json"),
    )


def _parse_files(files: DataFrame) -> DataFrame:
    def parse_comment(comment: Column) -> Column:
        score = parse_json_number(comment["sentiment_score"])
        return struct(json_string(comment["text"]).alias("text"), score.alias("score"))

    raw_comments = try_variant_get("document", "$", _FILE_SCHEMA)["comments"]
    return files.withColumn("document", parse_document(col("body"))).select(
        "file_id",
        *_EPISODE_KEY,
        col("document").isNotNull().alias("is_valid"),
        transform(raw_comments, parse_comment).alias("comments"),
    )
