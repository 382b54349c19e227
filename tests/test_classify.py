"""Tests for the hosted classifier job and model training. Texts and responses are synthetic."""

import time
from itertools import accumulate
from random import Random

from pyspark.sql.functions import col, when

from gleanery.jobs.forum.classify import classify_threads, train_sentiment_model
from gleanery.jobs.forum.threads import LABELS, THREAD_SCHEMA
from gleanery.jobs.tweets import TWEET_SCHEMA, train_polarity_model
from tests.samples import make_classifier_reply, thread
from tests.support import create_df, collect_sorted_tuples


def test_classifier_calls_respect_concurrency_limit_across_tasks(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"

    def classifier(document):
        start_time = time.time()
        time.sleep(0.2)
        with open(call_log_path, "a") as file:
            file.write(f"{start_time} 1\n{time.time()} -1\n")
        return "{}"

    threads_df = create_df(spark, THREAD_SCHEMA, map(thread, range(200))).repartition(
        16
    )
    classify_threads(threads_df, classifier, str(tmp_path / "store"))
    call_events = sorted(
        tuple(map(float, line.split()))
        for line in call_log_path.read_text().splitlines()
    )
    assert len(call_events) == 400
    assert 1 < max(accumulate(delta for _, delta in call_events)) <= 20


def test_failed_call_leaves_thread_unlabelled_and_is_retried_on_next_run(
    spark, tmp_path
):
    positive_reply = make_classifier_reply("positive", "neutral")
    negative_reply = make_classifier_reply("negative")

    def flaky_classifier(document):
        if "awkward" in document:
            raise TimeoutError("no answer")
        return positive_reply

    rows = [thread(1), thread(1), thread(2, title="awkward"), thread(3)]
    threads_df = create_df(spark, THREAD_SCHEMA, rows)
    columns = ("record_id", "sentiment", "comment_labels", "error")
    assert collect_sorted_tuples(
        classify_threads(threads_df, flaky_classifier, str(tmp_path), commit_every=1),
        *columns,
    ) == [
        (1, "positive", ["neutral"], None),
        (2, None, [], "TimeoutError: no answer"),
        (3, "positive", ["neutral"], None),
    ]
    rerun_df = classify_threads(threads_df, lambda _: negative_reply, str(tmp_path))
    assert collect_sorted_tuples(rerun_df, "record_id", "sentiment", "error") == [
        (1, "positive", None),
        (2, "negative", None),
        (3, "positive", None),
    ]


def test_polarity_model_is_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    rng = Random(6)
    words_by_polarity = {
        0: ["sad", "awful", ":(", "the", "day"],
        4: ["glad", "great", ":)", "the", "day"],
    }
    polarities = rng.choices([0, 0, 4], k=300)
    rows = [
        {
            "tweet_id": n,
            "polarity": p,
            "text": " ".join(rng.choices(words_by_polarity[p], k=6)),
        }
        for n, p in enumerate(polarities)
    ]
    tweets_df = create_df(spark, TWEET_SCHEMA, rows)
    flipped_polarity = when(col("tweet_id") % 5 == 0, 4 - col("polarity")).otherwise(
        col("polarity")
    )
    baseline_result = train_polarity_model(tweets_df, str(tmp_path / "true"))
    flipped_result = train_polarity_model(
        tweets_df.withColumn("polarity", flipped_polarity).repartition(3), str(tmp_path)
    )
    columns = ("tweet_id", "p_positive")
    assert collect_sorted_tuples(
        baseline_result.predictions, *columns
    ) == collect_sorted_tuples(flipped_result.predictions, *columns)
    assert collect_sorted_tuples(baseline_result.accuracy)[0] == (None, 60, 1.0)
    assert collect_sorted_tuples(flipped_result.accuracy)[0] == (None, 60, 0.0)


def test_sentiment_model_learns_minority_class_and_predicts_unlabelled_threads(
    spark, tmp_path
):
    word_by_label = dict(zip(LABELS, ["좋다", "싫다", "그냥"]))
    labels = ["negative"] * 6 + ["neutral"] * 10 + ["positive"] * 200
    rows = [
        thread(
            n,
            (),
            content=f"오늘 {word_by_label[label]}",
            classifier_reply=make_classifier_reply(label),
        )
        for n, label in enumerate(labels)
    ]
    unlabelled_row = thread(999, (), content="싫다", classifier_reply=None)
    result = train_sentiment_model(
        create_df(spark, THREAD_SCHEMA, [*rows, unlabelled_row]), str(tmp_path)
    )
    assert {
        accuracy for (accuracy,) in collect_sorted_tuples(result.accuracy, "accuracy")
    } == {1.0}
    assert collect_sorted_tuples(result.predictions)[-1] == (
        999,
        0,
        None,
        False,
        "negative",
    )
