"""Label threads with the caller's hosted classifier, or with a model trained on its replies."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from gleanery.functions.text import tokenize_words
from gleanery.jobs.forum.threads import (
    LABELS,
    count_record_comments,
    deduplicate_records,
    explode_labelled_texts,
    with_sentiment_labels,
)
from gleanery.operators.apply import apply_to_column
from gleanery.operators.classifier import TrainingResult, train_and_predict
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize, create_scratch_dir
from gleanery.sources.stores import AppendOnlyTable

MAX_CONCURRENT_CALLS = 20

# Classifier input template, with Korean headings for title, body and comments, and placeholders
# for a missing title or body.
_DOCUMENT_FORMAT = "제목: %s\n본문: %s\n댓글:\n%s"
_NO_TITLE = "제목 없음"
_NO_CONTENT = "본문 없음"

_CALL_RESULT_SCHEMA = "record_id bigint, classifier_reply string, error string"


def build_classifier_inputs(threads: DataFrame) -> DataFrame:
    """Build one ``document`` per record from its title, body and a bulleted list of comments."""

    def format_bullet(comment: Column) -> Column:
        return concat(lit("- "), coalesce(comment["content"], lit("")))

    document = format_string(
        _DOCUMENT_FORMAT,
        coalesce("title", lit(_NO_TITLE)),
        coalesce("content", lit(_NO_CONTENT)),
        concat_ws("\n", transform("comments", format_bullet)),
    )
    return deduplicate_records(threads).select(
        "record_id",
        document.alias("document"),
        count_record_comments().alias("comments_listed"),
    )


def classify_threads(
    threads: DataFrame,
    classifier: Callable[[str], str],
    store_path: str,
    max_calls: int = MAX_CONCURRENT_CALLS,
    commit_every: int = 100_000,
) -> DataFrame:
    """Call ``classifier`` for each record without a stored reply and return all records labelled.

    At most ``max_calls`` calls run concurrently across the cluster. Replies are committed to
    ``store_path`` about every ``commit_every`` calls, so a lost executor or an interrupted run
    repeats few of them. A failed call leaves its record with an ``error`` and no labels; the next
    run retries it.
    """
    spark = threads.sparkSession
    call_results = AppendOnlyTable(spark, store_path, _CALL_RESULT_SCHEMA)
    successful_calls = call_results.read().dropna(subset=["classifier_reply"])
    inputs = build_classifier_inputs(threads).select("record_id", "document")
    num_tasks, calls_per_task = _plan_concurrency(spark, max_calls)
    for batch in _split_into_batches(
        inputs.join(successful_calls, "record_id", "left_anti"), commit_every
    ):
        replies = apply_to_column(
            batch.repartition(num_tasks, "record_id"),
            "document",
            classifier,
            "string",
            name="classifier_reply",
            threads=calls_per_task,
        )
        call_results.append(replies)
    reply = F.max("classifier_reply")
    outcomes = (
        call_results.read()
        .groupBy("record_id")
        .agg(
            reply.alias("classifier_reply"),
            when(reply.isNull(), F.max("error")).alias("error"),
        )
    )
    records = deduplicate_records(threads).drop("classifier_reply")
    return with_sentiment_labels(records.join(outcomes, "record_id", "left"))


def train_sentiment_model(
    threads: DataFrame, output_path: str, hold_out_every: int = 5
) -> TrainingResult:
    """Train a model on classifier-labelled texts and predict a label for every post and comment.

    Records whose ID is a multiple of ``hold_out_every`` are held out for evaluation.
    """
    examples = explode_labelled_texts(deduplicate_records(threads)).select(
        "record_id",
        "pos",
        tokenize_words(col("content")).alias("terms"),
        when(col("sentiment").isin(*LABELS), col("sentiment")).alias("known"),
        (col("record_id") % hold_out_every == 0).alias("held_out"),
    )
    result = train_and_predict(examples, LABELS, output_path)
    predictions = result.predictions.select(
        "record_id", "pos", col("known").alias("known_label"), "held_out", "predicted"
    )
    return result._replace(predictions=predictions)


def _plan_concurrency(spark: SparkSession, max_calls: int) -> tuple[int, int]:
    """Split ``max_calls`` into (tasks, threads per task), with as many tasks as cores allow."""
    if spark.conf.get("spark.speculation", "false") == "true":
        # Speculative execution can run two attempts of any task at once.
        max_calls //= 2
    if max_calls < 1:
        raise ValueError(
            "max_calls must be at least 1, and at least 2 under speculative execution"
        )
    max_tasks = min(max_calls, spark.sparkContext.defaultParallelism)
    num_tasks = max(n for n in range(1, max_tasks + 1) if max_calls % n == 0)
    return num_tasks, max_calls // num_tasks


def _split_into_batches(df: DataFrame, batch_size: int) -> list[DataFrame]:
    """Hash-partition ``df`` into scratch tables of about ``batch_size`` rows each."""
    spark, pending = df.sparkSession, materialize(df)
    num_batches = ceil(pending.count() / batch_size)
    if num_batches <= 1:
        return [pending] * num_batches
    folder = Folder(spark, create_scratch_dir(spark, "portions")) / "rows"
    batched = pending.withColumn("portion", pmod(xxhash64("record_id"), num_batches))
    batched.repartition("portion").write.partitionBy("portion").parquet(folder.path)
    reader = spark.read.schema(pending.schema)
    return [reader.parquet((folder / name).path) for name in folder.names()]
