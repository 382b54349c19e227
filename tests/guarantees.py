"""Invariant checks for queries without a single exact result, each named after its query."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, isfinite
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq

from gleanery.plans.text import TWEET_VOCABULARIES_SQL
from gleanery.plans.threads import (
    ARCHIVE_CONTENTS_SQL,
    THREAD_ARCHIVE_EXPORT_SQL,
    THREAD_ATTACH_SENTIMENT_SQL,
)
from tests.support import assert_same_rows, run_sql, read_table_rows

LABELS = ("positive", "negative", "neutral")


def frequent_words_approx(rows, data_dir):
    texts = (row["text"] or "" for row in read_table_rows(data_dir, "documents"))
    counts = Counter(word for text in texts for word in re.findall(r"\w+", text))
    total = counts.total()
    reported_words = [row["word"] for row in rows]
    assert len(reported_words) == len(set(reported_words))
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= set(
        reported_words
    )
    for row in rows:
        assert row["total_words"] == total
        assert counts[row["word"]] >= 0.0005 * total
        assert abs(row["estimate"] - counts[row["word"]]) <= 0.00025 * total


def keyword_reach_approx(rows, data_dir):
    distinct_urls = defaultdict(set)
    for row in read_table_rows(data_dir, "post_observations"):
        if row["keyword"] and row["url"] is not None and row["checked_at"]:
            for period in (str(row["checked_at"].date()), "total"):
                distinct_urls[row["keyword"], period].add(row["url"])
    assert sorted((row["keyword"], row["period"]) for row in rows) == sorted(
        distinct_urls
    )
    for row in rows:
        exact_count = len(distinct_urls[row["keyword"], row["period"]])
        assert row["distinct_posts"] >= 1
        assert abs(row["distinct_posts"] - exact_count) <= max(0.05 * exact_count, 2)


def trip_quartiles_approx(rows, data_dir):
    trips = pq.read_table(f"{data_dir}/taxi_trips.parquet").to_pydict()
    assert (
        len({(row["column_name"], row["percent"]) for row in rows}) == len(rows) == 27
    )
    for row in rows:
        values = sorted(
            v for v in trips[row["column_name"]] if v is not None and isfinite(v)
        )
        count = len(values)
        quantile = row["percent"] / 100
        assert row["value_count"] == count
        assert (row["estimate"] is None) == (count == 0)
        assert bisect_left(values, row["estimate"]) <= (quantile + 0.001) * count + 1
        assert bisect_right(values, row["estimate"]) >= (quantile - 0.001) * count - 1


def trip_table_profile(rows, data_dir):
    trips = pq.read_table(f"{data_dir}/taxi_trips.parquet").to_pydict()
    types = {row["column_name"]: row.pop("type_name") for row in rows}
    expected = []
    for pos, (name, values) in enumerate(trips.items(), 1):
        missing_count = sum(value in (None, "") or value != value for value in values)
        counts = {
            "filled_count": len(values) - missing_count,
            "missing_count": missing_count,
        }
        expected.append(
            {"column_name": name, "pos": pos, "row_count": len(values), **counts}
        )
    assert_same_rows(rows, expected)
    assert all(types.values())
    if trips["vendor_code"]:
        assert (types["vendor_code"], types["trip_distance"]) == ("int", "double")
        assert types["pickup_ts"].startswith("timestamp")


def text_batch_tokenize(rows, data_dir):
    expected = []
    for tweet in read_table_rows(data_dir, "tweets"):
        failed = tweet["text"] is None or len(tweet["text"]) > 280
        tags = (
            []
            if failed
            else [word for word in tweet["text"].split() if word[0] in "@#"]
        )
        for pos, token in [(None, None)] if failed else enumerate(tags, 1):
            expected.append(
                {
                    "tweet_id": tweet["tweet_id"],
                    "pos": pos,
                    "token": token,
                    "failed": failed,
                }
            )
    assert all(bool(row.pop("error")) == row["failed"] for row in rows)
    assert_same_rows(rows, expected)


def tweet_chunk_apply(rows, data_dir):
    assert all(1 <= row.pop("chunk_count") <= row["tweet_count"] for row in rows)
    assert_same_rows(rows, run_sql(data_dir, TWEET_VOCABULARIES_SQL).to_pylist())


def thread_archive_compact(rows, data_dir):
    for row in rows:
        max_files = min(row.pop("files_before"), ceil(row.pop("bytes_before") / 2**27))
        assert 1 <= row.pop("files_after") <= max_files
    assert_same_rows(rows, run_sql(data_dir, ARCHIVE_CONTENTS_SQL).to_pylist())


def tweet_sentiment_model(rows, data_dir):
    polarities = defaultdict(set)
    for tweet in read_table_rows(data_dir, "tweets"):
        polarities[tweet["tweet_id"]] |= {tweet["polarity"]} & {0, 4}
    assert sorted(row["tweet_id"] for row in rows) == sorted(polarities)
    for row in rows:
        labels = polarities[row["tweet_id"]]
        assert row["known_polarity"] == (min(labels) if len(labels) == 1 else None)
        assert row["held_out"] == (row["tweet_id"] % 5 == 0)
        assert 0 <= row["p_positive"] <= 1
        assert row["predicted"] == (4 if row["p_positive"] >= 0.5 else 0)
    labeled_rows = [row for row in rows if row["known_polarity"] is not None]
    if sum(not row["held_out"] for row in labeled_rows) >= 1000:
        is_correct = [
            row["predicted"] == row["known_polarity"]
            for row in labeled_rows
            if row["held_out"]
        ]
        assert mean(is_correct) >= 0.65


def thread_sentiment_model(rows, data_dir):
    sentiment_rows = run_sql(data_dir, THREAD_ATTACH_SENTIMENT_SQL).to_pylist()
    texts = {(text["record_id"], text["pos"]): text for text in sentiment_rows}
    assert sorted((row["record_id"], row["pos"]) for row in rows) == sorted(texts)
    prediction_by_content = {}
    is_correct_by_label = defaultdict(list)
    for row in rows:
        text = texts[row["record_id"], row["pos"]]
        assert row["known_label"] == (
            text["sentiment"] if text["sentiment"] in LABELS else None
        )
        assert row["held_out"] == (row["record_id"] % 5 == 0)
        assert row["predicted"] in LABELS
        assert (
            prediction_by_content.setdefault(text["content"] or "", row["predicted"])
            == row["predicted"]
        )
        if row["held_out"] and row["known_label"]:
            is_correct_by_label[row["known_label"]].append(
                row["predicted"] == row["known_label"]
            )
    if sum(bool(row["known_label"]) and not row["held_out"] for row in rows) >= 1000:
        assert mean(map(mean, is_correct_by_label.values())) >= 0.55


def stream_thread_archive(rows, data_dir):
    key_cols = ["checked_at", "keyword_key", "platform"]
    post_counts = Counter()
    for location in {row["location"] for row in rows}:
        for path in Path(location).glob("*.parquet"):
            posts = pq.ParquetFile(path).read(key_cols).to_pylist()
            post_counts.update(
                (location, *(post[name] for name in key_cols)) for post in posts
            )
    for row in rows:
        assert (
            post_counts[row.pop("location"), *(row[name] for name in key_cols)]
            == row["posts_saved"]
        )
    expected_sql = f"""
        SELECT {", ".join(key_cols)}, count(*) AS posts_saved, sum(comments_saved) AS comments_saved
        FROM ({THREAD_ARCHIVE_EXPORT_SQL}) GROUP BY ALL
    """
    assert_same_rows(rows, run_sql(data_dir, expected_sql).to_pylist())
