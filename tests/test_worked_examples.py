"""Check queries against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime
from math import nan

import pyarrow.parquet as pq
import pytest

from gleanery.jobs.community import FEED_SCHEMA
from gleanery.jobs.forum.pages import PAGE_SCHEMA
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.jobs.transit import FLOW_SCHEMA
from gleanery.jobs.tweets import TWEET_SCHEMA
from gleanery.plans.registry import all_queries
from tests.samples import (
    SITE,
    WORD_LIST_SCHEMA,
    at,
    make_feed_item,
    item,
    make_classifier_reply,
    make_search_page,
    thread,
)
from tests.support import create_arrow_table, collect_sorted_tuples

JULY = datetime(1996, 7, 31, 23, 59)
AIRPORT = "하늘공항"


def make_result_page(page_id, keyword, page_no, *items, **overrides):
    overrides = {
        "keyword": keyword,
        "page_no": page_no,
        "fetched_at": at(0),
    } | overrides
    return make_search_page(page_id, *items, **overrides)


INPUT_TABLES = {
    "customer": (
        "c_custkey bigint, c_name string, c_mktsegment string",
        [(1, "Ann", "BUILDING"), (2, "Bo", "BUILDING"), (3, "Cy", "building")],
    ),
    "orders": (
        """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
           o_orderdate timestamp_ntz, o_orderpriority string""",
        [
            (10, 1, "O", 20_000.0, JULY, "1-URGENT"),
            (11, None, None, 490_000.0, datetime(1996, 8, 1), "1-URGENT"),
            (12, 3, "F", nan, datetime(1996, 6, 30), "3-MEDIUM"),
            (13, 3, "P", 3_000.0, datetime(1996, 6, 1), "2-HIGH"),
        ],
    ),
    "part": (
        "p_partkey bigint, p_brand string, p_retailprice double",
        [(1, "A", 2.0), (2, "B", 5.0)],
    ),
    "lineitem": (
        "l_partkey bigint, l_quantity double, l_extendedprice double, l_discount double",
        [(1, 10.0, 100.0, 0.5)] * 4
        + [(1, 30.0, 60.0, None), (1, None, None, 0.0), (2, 40.0, nan, 0.0)],
    ),
    "community_feed": (
        FEED_SCHEMA,
        [
            make_feed_item(seq, item_id, parent_id)
            for seq, (item_id, parent_id) in enumerate(
                [
                    ("p1", None),
                    ("a", "p1"),
                    ("b", "a"),
                    ("b", "p1"),
                    ("c", "gone"),
                    "xy",
                    "yx",
                ]
            )
        ],
    ),
    "forum_threads": (
        THREAD_SCHEMA,
        [
            thread(1, url="u", classifier_reply=make_classifier_reply("negative")),
            thread(2, url="u", keywords=["a", "a", "", "B"]),
            thread(3, ("one",), classifier_reply='{"other": 1}'),
        ],
    ),
    "tweets": (
        TWEET_SCHEMA,
        [
            {
                "tweet_id": 1,
                "polarity": 4,
                "text": "Cats... THE cat's cat ran, a.b.c day ok",
            },
            {"tweet_id": 2, "polarity": 0, "text": 'rain "rain"\ncafé'},
            {"tweet_id": 3, "polarity": 2, "text": "ignored"},
        ],
    ),
    "word_lists": (
        WORD_LIST_SCHEMA,
        [("root", "cat", ["cats"]), ("stop", "english", ["the"])],
    ),
    "transit_flows": (
        FLOW_SCHEMA,
        [
            ("1", district, origin, None, destination, riders)
            for district, origin, destination, riders in [
                *[("d", "b", AIRPORT, 5)] * 2,
                (None, "a", AIRPORT, 5),
                ("e", "a", AIRPORT, None),
                ("d", None, AIRPORT, -1),
                ("d", "a", f"{AIRPORT}2", 99),
            ]
        ],
    ),
    "site_pages": (
        PAGE_SCHEMA,
        [
            make_result_page(1, "gap", 0, item(1), item(2)),
            make_result_page(2, "gap", 0, http_status=403),
            make_result_page(3, "gap", 2, item(3)),
            make_result_page(4, "a b", 0, http_status=None),
            make_result_page(
                5, "old", 0, item(1), item(2, created=at(-20_161)), item(3)
            ),
            make_result_page(6, "all", 0, item(1, created=at(-20_160))),
            make_result_page(7, "all", 1, item(2), pager=False),
        ],
    ),
}

EXPECTED_RESULTS = {
    "order_filter_report": [
        ("incomplete", 11, None),
        ("incomplete", 12, 3),
        ("july", 10, 1),
        ("large", 11, None),
        ("listed", 10, 1),
        ("small_mid", 13, 3),
        ("urgent_open", 10, 1),
    ],
    "orders_above_average": [(11, 490_000.0, 171_000.0)],
    "same_customer_order_groups": [
        (12, 3, "1996-06", 12, 1),
        (13, 3, "1996-06", 12, 1),
    ],
    "customer_order_membership": [
        ("in", 1, "Ann"),
        ("not_exists", 2, "Bo"),
        ("not_exists", 3, "Cy"),
    ],
    "customer_order_joins": [
        ("full", None, 11, None, datetime(1996, 8, 1)),
        ("full", 1, 10, "Ann", JULY),
        ("full", 2, None, "Bo", None),
        ("inner", 1, 10, "Ann", JULY),
        ("left", 1, 10, "Ann", JULY),
        ("left", 2, None, "Bo", None),
        ("right", None, 11, None, datetime(1996, 8, 1)),
        ("right", 1, 10, "Ann", JULY),
    ],
    "quantity_band_totals": [
        ("all", 7, 50.0, 60.0, 260.0, 52.0, 110.0, 260 / 110),
        ("exactly_30", 1, 60.0, 60.0, 60.0, 60.0, 30.0, 2.0),
        ("over_30", 1, None, None, None, None, 40.0, None),
        ("under_30", 5, 50.0, 50.0, 200.0, 50.0, 40.0, 5.0),
    ],
    "brand_revenue_report": [("A", 6, 140.0, 1)],
    "part_any_all": [
        ("over_1000", 1, False, True),
        ("over_1000", 2, False, True),
        ("quantity_10", 1, True, True),
        ("quantity_10", 2, False, False),
    ],
    "community_reply_trees": [
        ("a", "p1", "a", 1, True),
        ("b", "p1", "a", 2, True),
        ("c", "p1", "c", 1, False),
        ("x", "p1", None, None, False),
        ("y", "p1", None, None, False),
    ],
    "keyword_sentiment_daily": [
        ("B", date(2025, 3, 9), 1, 2, 1, 1, 1, 1 / 3),
        ("a", date(2025, 3, 9), 2, 3, 1, 1, 2, 1 / 4),
    ],
    "tweet_top_terms": [
        ("negative", "café", 1, 2),
        ("negative", "rain", 2, 1),
        ("positive", "cat", 2, 1),
        ("positive", "ran", 1, 2),
    ],
    "transit_destination_flows": [
        (1, "1", None, "a", 5, None),
        (2, "1", "d", "b", 5, 9),
        (3, "1", "d", "b", 5, 9),
        (4, "1", "d", None, -1, 9),
        (5, "1", "e", "a", None, 0),
    ],
    "search_crawl_frontier": [
        ("a b", at(0), 0, "refused", 0, f"{SITE}/search?q=a%20b&sort=recency&p=0"),
        ("all", at(0), 1, "end", 1, None),
        ("gap", at(0), 1, "missing", 2, f"{SITE}/search?q=gap&sort=recency&p=1"),
        ("old", at(0), 0, "too_old", 1, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for table_name, (schema, rows) in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows), input_dir / f"{table_name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert (
        collect_sorted_tuples(all_queries()[name].run(spark, data_dir))
        == EXPECTED_RESULTS[name]
    )
