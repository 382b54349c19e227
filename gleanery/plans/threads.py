"""Query plans for forum thread records: sentiment labelling, reporting and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from gleanery.jobs.forum import classify, opinion
from gleanery.jobs.forum.archive import (
    DAILY_PARTITION_COLUMNS,
    DATE_PARTITION_COLUMNS,
    MANIFEST_KEY,
    Archive,
)
from gleanery.jobs.forum.consolidate import ConsolidatedTables
from gleanery.jobs.forum.threads import (
    LABELS,
    deduplicate_records,
    explode_labelled_texts,
)
from gleanery.plans.sql_parts import (
    integer_sql,
    word_list_sql,
    regex_tokens_sql,
    trim_sql,
)
from gleanery.session import configure_session
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table
from gleanery.streaming.aggregates import read_dashboard, start_dashboard
from gleanery.streaming.files import replay_table
from gleanery.streaming.forum import start_archiving

_TEXTS_SQL = rf"""
WITH unfenced AS (
    SELECT DISTINCT *,
           regexp_replace({trim_sql("classifier_reply")}, '(?s)^```json(.*)```$', '\1') AS bare
    FROM forum_threads
),
records AS (
    SELECT *, coalesce(len(comments), 0) AS held,
           CASE WHEN json_valid(bare) THEN if(len(json_keys(bare)) > 0, bare, NULL) END AS reply,
           row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, record_id DESC) = 1
               AS is_latest
    FROM unfenced
),
places AS (SELECT *, unnest(range(held + 1))::INT AS pos FROM records),
texts AS (
    SELECT *,
           if(pos = 0, content, comments[pos].content) AS own_content,
           if(pos = 0, created_at, comments[pos].created_at) AS own_created_at,
           if(pos = 0, '$."게시글 감정"', '$.comment_sentiments[' || (pos - 1) || ']."감정"') AS path,
           CASE WHEN json_type(reply, path) = 'VARCHAR' THEN json_extract_string(reply, path)
                WHEN pos = 0 AND NOT json_exists(reply, path) THEN 'neutral' END AS sentiment
    FROM places
)
"""
_LABEL_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (sentiment = '{label}') AS {label}" for label in LABELS
)


def thread_classifier_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's classifier input from its title, body and bulleted comments."""
    return classify.build_classifier_inputs(_read_threads(spark, data_dir))


THREAD_CLASSIFIER_INPUTS_SQL = """
SELECT DISTINCT record_id,
       concat_ws(
           chr(10),
           '제목: ' || coalesce(title, '제목 없음'),
           '본문: ' || coalesce(content, '본문 없음'),
           '댓글:',
           coalesce(array_to_string([concat('- ', c.content) FOR c IN comments], e'\\n'), '')
       ) AS document,
       coalesce(len(comments), 0) AS comments_listed
FROM forum_threads
"""


def thread_attach_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post and comment with the sentiment from the stored classifier response."""
    return explode_labelled_texts(deduplicate_records(_read_threads(spark, data_dir)))


THREAD_ATTACH_SENTIMENT_SQL = f"""{_TEXTS_SQL}
SELECT record_id, pos, post_id, own_content AS content, own_created_at AS created_at, sentiment
FROM texts
"""


def thread_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored classifier responses and predict a label for every post and comment."""
    threads_df = _read_threads(spark, data_dir)
    return classify.train_sentiment_model(
        threads_df, create_scratch_dir(spark, "sentiment")
    ).predictions


def sentiment_rollup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five-minute rollup of views, activity and sentiment as Parquet and CSV."""
    threads_df = _read_threads(spark, data_dir, spread=True)
    return opinion.export_dashboard(threads_df, create_scratch_dir(spark, "dashboard"))


SENTIMENT_ROLLUP_EXPORT_SQL = f"""{_TEXTS_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, checked_at) - INTERVAL 9 HOUR AS window_utc,
       coalesce(sum({integer_sql("view_count")}) FILTER (pos = 0), 0)::BIGINT AS total_views,
       count(*) AS total_posts_comments, {_LABEL_COUNTS_SQL}
FROM texts GROUP BY window_utc
"""


def stream_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute rollup incrementally from a stream of thread records."""
    scratch_dir = create_scratch_dir(spark, "dashboard")
    threads_df = _read_threads(spark, data_dir, spread=True)
    start_dashboard(
        spark, replay_table(threads_df, f"{scratch_dir}/landing"), scratch_dir
    ).awaitTermination()
    return read_dashboard(spark, scratch_dir)


STREAM_SENTIMENT_ROLLUP_SQL = SENTIMENT_ROLLUP_EXPORT_SQL


def keyword_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by search keyword and day, using the latest record for each post."""
    return opinion.count_sentiment_by_keyword(_read_threads(spark, data_dir))


KEYWORD_SENTIMENT_DAILY_SQL = f"""{_TEXTS_SQL}
SELECT keyword, created_at::DATE AS post_date, count(*) FILTER (pos = 0) AS post_count,
       count(*) FILTER (pos > 0) AS comment_total, {_LABEL_COUNTS_SQL},
       negative / nullif(positive + negative + neutral, 0) AS negative_share
FROM (SELECT *, unnest(list_distinct(keywords)) AS keyword FROM texts WHERE is_latest)
WHERE keyword <> '' GROUP BY keyword, post_date
"""


def sentiment_top_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent nouns in posts and comments for each sentiment label."""
    threads_df = _read_threads(spark, data_dir)
    word_lists_df = read_table(spark, data_dir, "word_lists")
    return opinion.get_top_nouns_by_sentiment(threads_df, word_lists_df)


SENTIMENT_TOP_NOUNS_SQL = f"""{_TEXTS_SQL},
tokens AS (
    SELECT sentiment, {regex_tokens_sql("own_content", "[가-힣A-Za-z0-9]+")} AS word
    FROM texts WHERE is_latest AND sentiment IN {LABELS}
),
nouns AS (SELECT word, min(list_name) AS noun FROM {word_list_sql("noun")} GROUP BY word)
SELECT sentiment, noun, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, noun))::INT AS pos
FROM tokens JOIN nouns USING (word) GROUP BY sentiment, noun QUALIFY pos <= 200
"""


def thread_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records as posts and comments in daily partitions, and read the posts back."""
    return _export_archive(spark, data_dir).posts_with_comment_counts()


THREAD_ARCHIVE_EXPORT_SQL = f"""{_TEXTS_SQL},
posts AS (SELECT *, coalesce(keywords, ['no_keyword']) AS phrases FROM texts WHERE pos = 0)
SELECT record_id, platform, url, post_id, title, content,
       {integer_sql("view_count")} AS view_count,
       {integer_sql("like_count")} AS like_count,
       {integer_sql("dislike_count")} AS dislike_count,
       {integer_sql("comment_count")} AS comment_count,
       created_at, checked_at,
       replace(coalesce(array_to_string(phrases, '|'), ''), ' ', '_') AS keyword_label,
       coalesce(array_to_string(phrases, '-'), '') AS keyword_key,
       sentiment, held AS comments_saved
FROM posts
"""


def thread_archive_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records and read the comments back with their typed counts and labels."""
    return _export_archive(spark, data_dir).comments().drop(*MANIFEST_KEY)


THREAD_ARCHIVE_COMMENTS_SQL = f"""{_TEXTS_SQL}
SELECT record_id, post_id, pos, own_content AS content, own_created_at AS created_at,
       {integer_sql("comments[pos].like_count")} AS like_count,
       {integer_sql("comments[pos].dislike_count")} AS dislike_count, sentiment
FROM texts WHERE pos > 0
"""


def thread_archive_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived posts and comments, with the latest label and first/last seen times."""
    consolidated_tables = ConsolidatedTables(
        spark, create_scratch_dir(spark, "consolidated")
    )
    consolidated_tables.take_in(_export_archive(spark, data_dir))
    return consolidated_tables.items()


THREAD_ARCHIVE_CONSOLIDATE_SQL = f"""{_TEXTS_SQL},
placed AS (SELECT *, (checked_at, record_id, pos) AS place FROM texts)
SELECT url, if(pos = 0, 'post', 'comment') AS kind,
       last(own_created_at ORDER BY place) AS created_at,
       last(own_content ORDER BY place) AS content, arg_max(sentiment, place) AS sentiment,
       count(DISTINCT record_id) AS readings, min(checked_at) AS first_checked_at,
       max(checked_at) AS last_checked_at, bool_or(is_latest) AS still_shown
FROM placed GROUP BY url, kind, if(pos = 0, NULL, own_created_at), if(pos = 0, NULL, own_content)
"""


def thread_archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append five batches to an archive, compact it, and return daily row and file counts."""
    archive = Archive(
        spark, create_scratch_dir(spark, "archive"), DATE_PARTITION_COLUMNS
    )
    num_batches = 5
    threads_df = _read_threads(spark, data_dir)
    for batch_index in range(num_batches):
        archive.append(
            threads_df.filter(pmod("record_id", lit(num_batches)) == batch_index)
        )
    join_keys = ["dataset", "check_date"]
    before_df = archive.files().toDF(*join_keys, "files_before", "bytes_before")
    archive.compact()
    after_df = archive.files().select(*join_keys, col("files").alias("files_after"))
    return archive.contents().join(before_df, join_keys).join(after_df, join_keys)


ARCHIVE_CONTENTS_SQL = f"""{_TEXTS_SQL}
SELECT if(pos = 0, 'posts', 'comments') AS dataset, checked_at::DATE AS check_date,
       count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       sum(length(coalesce(own_content, '')))::BIGINT AS content_chars
FROM texts GROUP BY ALL
"""


def stream_thread_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each streamed record exactly once and return the manifest of storage locations."""
    scratch_dir = create_scratch_dir(spark, "archive")
    archive = Archive(spark, scratch_dir, DAILY_PARTITION_COLUMNS)
    threads_df = _read_threads(spark, data_dir)
    landing = replay_table(threads_df, f"{scratch_dir}/landing", "record_id")
    start_archiving(
        spark, landing, archive, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return archive.manifest().drop("comments_location")


def _read_threads(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(
        configure_session(spark), data_dir, "forum_threads", spread=spread
    )


def _export_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(
        spark, create_scratch_dir(spark, "archive"), DAILY_PARTITION_COLUMNS
    )
    archive.replace(_read_threads(spark, data_dir))
    return archive
