from datetime import timedelta

import pytest

from gleanery.jobs.forum.archive import Archive
from gleanery.jobs.forum.crawl import crawl_keywords
from gleanery.jobs.forum.monitor import ForumMonitor
from gleanery.jobs.forum.pages import PAGE_SCHEMA, ForumSite, extract_articles
from gleanery.jobs.forum.tracker import Tracker
from gleanery.jobs.reviews import ReviewExport
from gleanery.operators import scrape
from tests.samples import (
    SITE,
    at,
    item,
    make_post_page,
    make_review_page,
    make_search_page,
)
from tests.support import fail_once, create_df, collect_sorted_tuples


@pytest.fixture
def pages(spark):
    search_items = [
        item(1),
        item(2),
        item(3),
        item(4),
        item(5, views="many"),
        item(6, created=at(-90)),
    ]
    rows = [
        make_search_page(1, *search_items),
        make_search_page(2, item(1, views="103")),
        make_post_page(3, 1, views="1,234"),
        make_post_page(4, 2, http_status=403),
        make_post_page(5, 3, html="<p>Gone"),
    ]
    return create_df(spark, PAGE_SCHEMA, rows)


@pytest.fixture
def monitor(spark, tmp_path):
    return ForumMonitor(spark, str(tmp_path), max_age=timedelta(hours=1))


def test_search_respects_parameters_and_is_idempotent(monitor, pages):
    for _ in range(2):
        monitor.search(pages, view_threshold=2)
        views = collect_sorted_tuples(monitor.tracker.posts(), "post_id", "view_count")
        assert views == [("1", 103), ("2", 100), ("3", 100), ("4", 100)]
        assert collect_sorted_tuples(
            monitor.quarantine.read(), "post_id", "view_count"
        ) == [("5", None)]


def test_late_pages_are_processed_and_streaming_can_resume_after_search(spark, monitor):
    def create_pages_df(*rows):
        return create_df(spark, PAGE_SCHEMA, rows)

    monitor.search(
        create_pages_df(make_search_page(1, item(1, "5"), fetched_at=at(10))), 10
    )
    monitor.search(
        create_pages_df(
            make_search_page(2, item(1, "5"), keyword="b", fetched_at=at(5))
        ),
        10,
    )
    monitor.follow(create_pages_df(make_search_page(3, item(1, "500"))), 10)
    assert collect_sorted_tuples(monitor.tracker.posts(), "view_count", "keywords") == [
        (500, ["a", "b"])
    ]


def test_detail_recovers_from_failures_without_data_loss_or_duplicates(
    monitor, pages, monkeypatch
):
    monitor.search(pages, view_threshold=2)
    for target_class, method_name in ((Archive, "append"), (Tracker, "acknowledge")):
        with fail_once(monkeypatch, target_class, method_name):
            monitor.detail(pages)
        assert set(collect_sorted_tuples(monitor.tracker.posts(), "status")) == {
            ("CHANGED",)
        }
    monitor.detail(pages)
    assert collect_sorted_tuples(
        monitor.posts_with_latest_save(), "post_id", "status", "saves"
    ) == [
        ("1", "UNCHANGED", 1),
        ("2", "BANNED", 0),
        ("3", "FAILED", 0),
        ("4", "CHANGED", 0),
    ]
    archive = monitor.archive
    assert collect_sorted_tuples(archive.posts(), "content", "view_count") == [
        ("first\nsecond", 103)
    ]
    assert collect_sorted_tuples(archive.comments(), "content", "sentiment") == [
        ("hello", "positive")
    ]
    manifest_df = archive.manifest().drop("location", "comments_location")
    assert collect_sorted_tuples(manifest_df) == [(at(3), "a", "forum", 1, 1)]


def test_crawl_overwrites_output_and_reports_failed_links(pages, tmp_path):
    crawl_keywords(pages, str(tmp_path))
    crawl = crawl_keywords(pages, str(tmp_path))
    assert collect_sorted_tuples(crawl.posts, "post_id", "comments_saved") == [
        (None, 0),
        ("1", 1),
    ]
    assert collect_sorted_tuples(crawl.comments, "post_id", "pos", "content") == [
        ("1", 1, "hello")
    ]
    problems = {2: "refused", 4: "missing", 5: "missing", 6: "missing"}
    assert collect_sorted_tuples(crawl.failed_links) == [
        ("a", f"{SITE}/p/{n}", p) for n, p in problems.items()
    ]


def test_pages_with_parse_errors_are_reported(spark, monitor, tmp_path, monkeypatch):
    monkeypatch.setattr(scrape, "parse", int)
    rows = [
        make_search_page(1, item(1)),
        make_post_page(2, 1),
        make_review_page(3, "t", 1, "Kim"),
    ]
    pages = create_df(spark, PAGE_SCHEMA, rows)
    monitor.follow(pages, 10)
    assert collect_sorted_tuples(
        monitor.quarantine.read().dropna(subset="error"), "page_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(monitor.tracker.receipts()) == [
        ("post_pages", 1, 3),
        ("search_pages", 2, 3),
    ]
    assert collect_sorted_tuples(
        extract_articles(pages, ForumSite()), "like_count"
    ) == [(None,)]
    crawl = crawl_keywords(pages, str(tmp_path / "crawl"))
    assert collect_sorted_tuples(crawl.failed_links) == [
        ("a", f"{SITE}/search", "broken")
    ]
    export = ReviewExport(spark, str(tmp_path / "reviews"))
    export.add_pages(pages)
    assert collect_sorted_tuples(export.broken_pages.read(), "page_id") == [(3,)]
