"""Test the output files, sort order, totals and parameters of the report jobs."""

import pytest

from gleanery.jobs import community, corpus, episodes, reviews, taxi, transit, tweets
from gleanery.jobs.forum.opinion import export_dashboard
from gleanery.jobs.forum.pages import PAGE_SCHEMA
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from tests.samples import (
    WORD_LIST_SCHEMA,
    make_feed_item,
    make_review_page,
    thread,
    make_trip,
)
from tests.support import fail_once, read_output_lines, create_df, collect_sorted_tuples


def test_taxi_report_sorts_days_and_computes_totals(spark, tmp_path):
    rows = [
        make_trip(4.0, minutes=3000),
        make_trip(10.0),
        make_trip(0.0),
        make_trip(-5.0),
        make_trip(None),
    ]
    path = str(tmp_path / "trips")
    create_df(spark, taxi.TRIP_SCHEMA, rows).write.parquet(path)
    report = taxi.TaxiReport(spark, path)
    paid_report = taxi.TaxiReport(spark, path, taxi.is_paid)
    assert [row[1:3] for row in report.days().collect()] == [(3, 5.0), (1, 4.0)]
    assert collect_sorted_tuples(report.totals()) == [(4, 9.0, 2.0, 2.0, 4.5, 2)]
    assert collect_sorted_tuples(paid_report.totals(days=4)) == [
        (2, 14.0, 2.0, 0.5, 3.5, 2)
    ]


def test_flows_to_selected_destination_are_not_aggregated(spark, tmp_path):
    flows = [("가", "역", 10), ("가", "역", 30), ("가", "집", 60), ("나", "집", 5)]
    path = tmp_path / "csv"
    flows_df = create_df(
        spark, "origin string, destination string, passengers int", flows
    )
    transit.write_flows(flows_df, str(path))
    assert read_output_lines(path, "euc-kr")[0] == ",".join(transit.KOREAN_HEADER)
    shares_df = transit.get_top_destination_shares(
        transit.read_flows(spark, str(path)), "역"
    )
    assert collect_sorted_tuples(shares_df) == [
        (1, "가", 30, 100, 0.3),
        (2, "가", 10, 100, 0.1),
    ]


def test_months_sort_descending_and_activity_ratio_requires_three_posts(spark):
    post_times = {"a": [0, 1e7, 3e7, 4e7], "b": [0, 5], "c": [0, 0, 9]}
    pairs = [
        (name, float(time)) for name, times in post_times.items() for time in times
    ]
    rows = [
        make_feed_item(n, str(n), community=c, created_utc=t)
        for n, (c, t) in enumerate(pairs)
    ]
    feed_df = create_df(spark, community.FEED_SCHEMA, rows)
    months = [
        row.month for row in community.compute_monthly_engagement(feed_df).collect()
    ]
    assert months[:5] == ["total", "1971-04", "1970-12", "1970-04", "1970-01"]
    ratios = collect_sorted_tuples(
        community.compute_activity_ratios(feed_df), "community", "activity_ratio"
    )
    assert ratios == [("a", 1 / 3), ("b", None), ("c", None)]


@pytest.mark.parametrize("whole_files", [False, True])
def test_word_counts_are_written_sorted_and_unquoted(spark, tmp_path, whole_files):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "1.txt").write_text('the "the,"\nThe\xa0été', encoding="utf-8")
    (input_dir / "2.txt").write_text("\nthe\r\n", encoding="utf-8")
    corpus.count_words_in_files(
        spark, str(input_dir), str(output_dir), whole_files=whole_files
    )
    assert read_output_lines(output_dir) == ['"the,"\t1', "The\t1", "the\t2", "été\t1"]


def test_tokenizer_error_or_invalid_output_flags_only_affected_row(spark):
    def tokenizer(texts):
        return (
            {"good": ["a", "b"], "nothing": [], "numbers": [1]}[text] for text in texts
        )

    df = create_df(
        spark,
        "n int, text string",
        enumerate(["good", "nothing", "numbers", "unknown"]),
    )
    assert collect_sorted_tuples(
        tweets.tokenize(df.coalesce(1), "text", tokenizer).drop("error")
    ) == [
        (0, 1, "a", False),
        (0, 2, "b", False),
        (2, None, None, True),
        (3, None, None, True),
    ]


def test_episode_files_are_read_whole_and_invalid_json_is_reported(spark, tmp_path):
    valid_json = '{"comments": [\n{"text": "good", "sentiment_score": 1}\n]}'
    (tmp_path / "in").mkdir()
    for episode, content in enumerate([valid_json, valid_json[:-2], "{}", " "]):
        (tmp_path / "in" / f"A_1+ 100%_{episode}.json").write_text(content)
    files_df = episodes.read_episode_files(spark, str(tmp_path / "in"))
    result = episodes.count_polarity_words(
        files_df, create_df(spark, WORD_LIST_SCHEMA, []), str(tmp_path)
    )
    assert collect_sorted_tuples(result.words) == [
        ("A_1+ 100%", 0, "positive", "good", 1)
    ]
    assert collect_sorted_tuples(result.invalid_files, "episode") == [(1,), (3,)]


def test_new_pages_extend_review_csv_after_write_failure(spark, tmp_path, monkeypatch):
    export = reviews.ReviewExport(spark, str(tmp_path))
    first_page = make_review_page(1, "t", 1, "Kim", (3, 'a "b",\nc\\'), (2, ""))
    with fail_once(monkeypatch, reviews, "write_csv"):
        export.add_pages(create_df(spark, PAGE_SCHEMA, [first_page]))
    second_page = make_review_page(2, "t", 2, "Home", (2, "shown again"), (1, "old"))
    export.add_pages(create_df(spark, PAGE_SCHEMA, [second_page]))
    assert read_output_lines(tmp_path / "csv")[0] == "teacher_name,no,text,date"
    assert collect_sorted_tuples(export.read_csv().drop("date")) == [
        ("Kim", "1", "old"),
        ("Kim", "2", ""),
        ("Kim", "3", 'a "b",\nc\\'),
    ]


def test_late_first_page_backfills_teacher_name(spark, tmp_path, monkeypatch):
    export = reviews.ReviewExport(spark, str(tmp_path))
    export.add_pages(
        create_df(spark, PAGE_SCHEMA, [make_review_page(1, "t", 2, "Home", (1, "old"))])
    )
    first_page_df = create_df(
        spark, PAGE_SCHEMA, [make_review_page(2, "t", 1, "Kim", (2, "new"))]
    )
    with fail_once(monkeypatch, reviews, "write_csv"):
        export.add_pages(first_page_df)
    export.add_pages(first_page_df)
    expected = [("Kim", "1"), ("Kim", "2")]
    assert collect_sorted_tuples(export.read_csv(), "teacher_name", "no") == expected
    assert (
        collect_sorted_tuples(export.reviews(), "teacher_name", "review_no") == expected
    )


def test_dashboard_csv_matches_parquet_output(spark, tmp_path):
    threads_df = create_df(spark, THREAD_SCHEMA, [thread(1), thread(560)])
    exported_df = export_dashboard(threads_df, str(tmp_path))
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "series" / "version=1"))
    )
    assert read_output_lines(tmp_path / "series_csv")[0] == ",".join(
        exported_df.columns
    )
