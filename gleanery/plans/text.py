"""Word counts, word clouds and sentiment of documents, tweets, reader comments and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.functions.text import tokenize_words
from gleanery.jobs import corpus, episodes, reviews, tweets
from gleanery.operators.terms import estimate_frequent_words, get_stopwords
from gleanery.plans.sql_parts import SPACE_SQL, word_list_sql, regex_tokens_sql
from gleanery.session import configure_session
from gleanery.sources.files import write_text
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table

_WORD_COUNTS_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT {regex_tokens_sql("text", r"[\pL\pN_]+")} AS word FROM documents) GROUP BY word
)
"""
_STOPWORDS_SQL = (
    f"(SELECT word FROM {word_list_sql('stop')} WHERE list_name = 'english')"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace-delimited words in the documents' text files and write sorted output."""
    base_dir = create_scratch_dir(spark, "words")
    write_text(
        read_table(spark, data_dir, "documents", spread=True),
        col("text"),
        f"{base_dir}/in",
    )
    return corpus.count_words_in_files(spark, f"{base_dir}/in", f"{base_dir}/out")


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT {regex_tokens_sql("text", rf"[^{SPACE_SQL}\x1c-\x1f]+")} AS word FROM documents)
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the documents, with and without English stopwords."""
    stopwords = get_stopwords(read_table(spark, data_dir, "word_lists"), "english")
    return corpus.get_top_words(
        read_table(spark, data_dir, "documents", spread=True), stopwords
    )


TOP_WORDS_SQL = f"""{_WORD_COUNTS_SQL}
SELECT *, (row_number() OVER (PARTITION BY variant ORDER BY occurrences DESC, word))::INT AS pos
FROM (
    SELECT 'all' AS variant, * FROM counts
    UNION ALL SELECT 'no_stopwords', * FROM counts ANTI JOIN {_STOPWORDS_SQL} USING (word)
) QUALIFY pos <= 10
"""


def top_words_vs_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent document words that do not appear in the benchmark corpus."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return corpus.get_distinctive_words(
        documents, read_table(spark, data_dir, "benchmark")
    )


TOP_WORDS_VS_CORPUS_SQL = f"""{_WORD_COUNTS_SQL}
SELECT *, (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS pos
FROM counts ANTI JOIN (SELECT {regex_tokens_sql("text")} AS word FROM benchmark) USING (word)
QUALIFY pos <= 100
"""


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of document tokens, without a full word count."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return estimate_frequent_words(documents, tokenize_words(col("text")), share=0.001)


def tweet_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tweets from ISO-8859-1 CSV and return the 200 most frequent terms per sentiment."""
    path = f"{create_scratch_dir(spark, 'tweets')}/csv"
    tweets.write_tweets(read_table(spark, data_dir, "tweets", spread=True), path)
    word_lists = read_table(spark, data_dir, "word_lists")
    return tweets.get_top_terms(tweets.read_tweets(spark, path), word_lists)


TWEET_TOP_TERMS_SQL = rf"""
WITH tokens AS (
    SELECT if(polarity = 0, 'negative', 'positive') AS label,
           rtrim({regex_tokens_sql("latin", r"[\pL\p{Nd}''.]+")}, '.') AS token
    FROM (SELECT polarity, regexp_replace(text, '[^\x00-\xff]', '?', 'g') AS latin FROM tweets)
    WHERE polarity IN (0, 4)
),
roots AS (SELECT word, min(list_name) AS root FROM {word_list_sql("root")} GROUP BY word),
terms AS (
    SELECT label, coalesce(root, lower(token)) AS term
    FROM tokens LEFT JOIN roots ON word = lower(token) WHERE length(token) >= 3
)
SELECT label, term, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term))::INT AS pos
FROM terms ANTI JOIN {_STOPWORDS_SQL} ON word = term
WHERE term NOT IN ('get', 'day', 'http') AND NOT regexp_matches(term, '[''.]')
GROUP BY label, term QUALIFY pos <= 200
"""


def text_batch_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tweet mentions and hashtags with a Python tokenizer that rejects invalid tweets."""
    tweets_df = read_table(spark, data_dir, "tweets", spread=True).select(
        "tweet_id", "text"
    )
    return tweets.tokenize(tweets_df, "text", tweets.mentions_and_hashtags)


def tweet_chunk_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary per sentiment by counting tokens in batches with a Python function."""
    tweets_df = read_table(spark, data_dir, "tweets", spread=True)
    return tweets.build_vocabularies(tweets_df, tweets.count_pieces, max_rows=200_000)


TWEET_VOCABULARIES_SQL = f"""
SELECT if(polarity = 0, 'negative', 'positive') AS label, token, count(*) AS occurrences,
       count(DISTINCT line) AS tweet_count
FROM (
    SELECT polarity, line, {regex_tokens_sql("text")} AS token
    FROM (SELECT *, row_number() OVER () AS line FROM tweets WHERE polarity IN (0, 4))
) WHERE length(token) >= 3 GROUP BY ALL
"""


def tweet_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tweets as typed rows, splitting CSV files across tasks despite quoted line breaks."""
    path = f"{create_scratch_dir(spark, 'tweets')}/csv"
    tweets.write_tweets(read_table(spark, data_dir, "tweets"), path)
    return tweets.read_tweets(spark, path, split=True)


TWEET_CSV_INGEST_SQL = r"""
SELECT tweet_id, polarity,
       regexp_replace(COLUMNS('^(posted|flag|user_name|text)$'), '[^\x00-\xff]', '?', 'g') AS '\1'
FROM tweets
"""


def tweet_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the polarity of every tweet with a model trained on 80% of the tweets."""
    tweets_df = read_table(spark, data_dir, "tweets")
    return tweets.train_polarity_model(
        tweets_df, create_scratch_dir(spark, "polarity")
    ).predictions


def episode_polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in strongly positive and strongly negative comments for each comic episode."""
    configure_session(spark)
    files, word_lists = (
        read_table(spark, data_dir, name) for name in ("episode_files", "word_lists")
    )
    return episodes.count_polarity_words(
        files, word_lists, create_scratch_dir(spark, "episodes")
    ).words


EPISODE_POLARITY_WORDS_SQL = f"""
WITH entries AS (
    SELECT title, episode, unnest(json_extract(body, '$.comments[*]')) AS entry
    FROM (FROM episode_files QUALIFY file_id = max(file_id) OVER (PARTITION BY title, episode))
    WHERE json_valid(body)
),
scored AS (
    SELECT title, episode, entry ->> 'text' AS text,
           TRY_CAST((entry -> 'sentiment_score')::VARCHAR AS DOUBLE) AS score
    FROM entries WHERE json_type(entry, 'text') = 'VARCHAR'
),
tokens AS (
    SELECT title, episode, if(score > 0, 'positive', 'negative') AS side,
           {regex_tokens_sql("text")} AS word
    FROM scored WHERE (score >= 0.4 OR score <= -0.6) AND NOT contains(text, '찜')
)
SELECT title, episode, side, word, count(*) AS occurrences
FROM tokens ANTI JOIN {word_list_sql("title_stop")} AS own (title, word) USING (title, word)
WHERE word NOT IN {tuple(episodes.FILLER_WORDS)} GROUP BY ALL
"""


def review_scrape_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated course reviews from the scraped pages to CSV, with teacher names."""
    return _export_reviews(spark, data_dir).reviews()


def review_top_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported reviews from CSV and return the 200 most frequent nouns per teacher."""
    reviews_df = _export_reviews(spark, data_dir).read_csv()
    return reviews.get_top_nouns_by_teacher(
        reviews_df, read_table(spark, data_dir, "word_lists")
    )


def _export_reviews(spark: SparkSession, data_dir: str) -> reviews.ReviewExport:
    export = reviews.ReviewExport(spark, create_scratch_dir(spark, "reviews"))
    export.add_pages(read_table(spark, data_dir, "site_pages", spread=True))
    return export
