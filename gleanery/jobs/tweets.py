"""Term counts, tag extraction and sentiment classification for labelled tweets."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lower,
    posexplode_outer,
    size,
    when,
)

from gleanery.functions.text import WHITESPACE, extract_all_matches, tokenize_prose
from gleanery.operators.apply import apply_to_batches, apply_to_chunks
from gleanery.operators.classifier import TrainingResult, train_and_predict
from gleanery.operators.terms import (
    get_base_forms,
    count_words,
    most_frequent,
    get_stopwords,
)
from gleanery.sources.files import read_csv, write_csv
from gleanery.sources.tables import conform_to_schema

ENCODING = "ISO-8859-1"
TWEET_SCHEMA = "tweet_id bigint, polarity int, posted string, flag string, user_name string, text string"
NEGATIVE, POSITIVE = 0, 4
MAX_TWEET_LENGTH = 280
CHUNK_ROWS = 200_000

# Extra stopwords that are frequent under both labels and carry no sentiment.
FILLER_TERMS = ("get", "day", "http")

_TAG_PATTERN = re.compile(f"(?<![^{WHITESPACE}])[@#][^{WHITESPACE}]*")
_LONG_TOKEN_PATTERN = re.compile(f"[^{WHITESPACE}]{{3,}}")


def read_tweets(
    spark: SparkSession,
    path: str,
    *,
    line_breaks: bool = True,
    split: bool | None = None,
) -> DataFrame:
    """Read headerless ISO-8859-1 CSV files; see ``read_csv`` for the options."""
    options = {"encoding": ENCODING, "line_breaks": line_breaks, "split": split}
    return read_csv(spark, path, TWEET_SCHEMA, header=False, **options)


def write_tweets(tweets: DataFrame, path: str) -> None:
    """Write tweets in the format that ``read_tweets`` expects."""
    write_csv(
        conform_to_schema(tweets, TWEET_SCHEMA), path, header=False, encoding=ENCODING
    )


def get_top_terms(
    tweets: DataFrame,
    word_lists: DataFrame,
    k: int = 200,
    filler_terms: Sequence[str] = FILLER_TERMS,
) -> DataFrame:
    """Return the ``k`` most frequent terms per label, for use in word clouds.

    Tokens of three or more characters are lowercased and reduced to their root form. Stopwords
    are removed after that, followed by contractions and host names.
    """
    word = col("word")
    terms = (
        count_words(
            _get_labelled_tweets(tweets), tokenize_prose(col("text")), ["label"]
        )
        .where(length(word) >= 3)
        .withColumn("word", lower(word))
        .join(get_base_forms(word_lists, "root"), "word", "left")
        .groupBy("label", coalesce("base", "word").alias("term"))
        .agg(F.sum("occurrences").alias("occurrences"))
        .join(get_stopwords(word_lists, "english").toDF("term"), "term", "left_anti")
        .where(~col("term").isin(*filler_terms) & ~col("term").rlike("['.]"))
    )
    return most_frequent(
        terms.select("label", "term", "occurrences"), k, ["label"], "term"
    )


def count_pieces(chunk: pd.DataFrame) -> pd.DataFrame:
    """Compute term and document frequency for each token of three or more characters."""
    occurrences, tweet_counts = Counter(), Counter()
    for tokens in map(_LONG_TOKEN_PATTERN.findall, chunk["text"].dropna()):
        occurrences.update(tokens)
        tweet_counts.update(set(tokens))
    counts = [
        (token, count, tweet_counts[token]) for token, count in occurrences.items()
    ]
    return pd.DataFrame(counts, columns=["token", "occurrences", "tweet_count"])


def build_vocabularies(
    tweets: DataFrame,
    count_func: Callable[[pd.DataFrame], pd.DataFrame] = count_pieces,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Build each label's vocabulary by applying ``count_func`` per chunk and summing the counts."""
    schema = "token string, occurrences bigint, tweet_count bigint"
    texts = _get_labelled_tweets(tweets).select("label", "text")
    sums = (F.sum(name).alias(name) for name in ("occurrences", "tweet_count"))
    chunk_counts = apply_to_chunks(texts, "label", count_func, schema, max_rows)
    return chunk_counts.groupBy("label", "token").agg(
        *sums, F.count("*").alias("chunk_count")
    )


def mentions_and_hashtags(texts: list[str | None]) -> list[list[str]]:
    """Extract each tweet's ``@`` and ``#`` tokens. Raise if any text is null or too long."""
    if None in texts:
        raise ValueError("a message has no text")
    if max(map(len, texts)) > MAX_TWEET_LENGTH:
        raise ValueError(f"a message is longer than {MAX_TWEET_LENGTH} characters")
    return list(map(_TAG_PATTERN.findall, texts))


def tokenize(
    df: DataFrame,
    column: str,
    tokenizer: Callable[[list[str | None]], Iterable[list[str]]],
) -> DataFrame:
    """Tokenize ``column`` in batches, returning one row per ``token`` with the other columns.

    A text that fails to tokenize produces one row with ``failed`` and ``error`` set.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    results = apply_to_batches(df, column, tokenizer, "array<string>")
    failed = col("error").isNotNull()
    return (
        results.where(failed | (size("result") > 0))
        .select(
            *passthrough_cols, "error", posexplode_outer("result").alias("pos", "token")
        )
        .select(
            *passthrough_cols,
            (col("pos") + 1).alias("pos"),
            "token",
            failed.alias("failed"),
            "error",
        )
    )


def train_polarity_model(
    tweets: DataFrame, output: str, hold_out_every: int = 5
) -> TrainingResult:
    """Train a classifier on unambiguously labelled tweets and predict every tweet's polarity.

    Tweets whose id is a multiple of ``hold_out_every`` are held out for evaluation.
    """
    polarity = when(col("polarity").isin(NEGATIVE, POSITIVE), col("polarity"))
    deduplicated = tweets.groupBy("tweet_id").agg(
        when(F.min(polarity) == F.max(polarity), F.min(polarity)).alias("known"),
        F.min("text").alias("text"),
    )
    # Runs of punctuation are terms too, because emoticons carry much of the sentiment.
    terms = extract_all_matches(lower("text"), r"[\p{L}\p{N}_']+|[\p{P}\p{S}]{2,}")
    held_out = col("tweet_id") % hold_out_every == 0
    examples = deduplicated.withColumns({"terms": terms, "held_out": held_out}).drop(
        "text"
    )
    training_result = train_and_predict(examples, [NEGATIVE, POSITIVE], output)
    p_positive = col("probabilities")[1]
    predictions = training_result.predictions.select(
        "tweet_id",
        col("known").alias("known_polarity"),
        "held_out",
        p_positive.alias("p_positive"),
        when(p_positive >= 0.5, POSITIVE).otherwise(NEGATIVE).alias("predicted"),
    )
    return training_result._replace(predictions=predictions)


def _get_labelled_tweets(tweets: DataFrame) -> DataFrame:
    polarity = col("polarity")
    label = when(polarity == NEGATIVE, "negative").otherwise("positive")
    return tweets.where(polarity.isin(NEGATIVE, POSITIVE)).withColumn("label", label)
