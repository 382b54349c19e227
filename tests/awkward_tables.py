"""Small edge-case versions of all tables: nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately malformed JSON and log lines.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

import pyarrow.parquet as pq

from gleanery.jobs.community import FEED_SCHEMA
from gleanery.jobs.forum.pages import PAGE_SCHEMA
from gleanery.jobs.forum.sightings import SIGHTING_SCHEMA
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.jobs.indicators import COUNTRY_SCHEMA
from gleanery.jobs.taxi import TRIP_SCHEMA
from gleanery.jobs.transit import FLOW_SCHEMA
from gleanery.jobs.tweets import TWEET_SCHEMA
from tests import samples as s
from tests.support import create_arrow_table

TEXTS = [
    None,
    "",
    " \t\n",
    "The the the, end. été 가나 a_b",
    "one\xa0two\x1cthree\N{LINE SEPARATOR}four\r\nfive\rsix",
    'say "hi", back\\slash\\" and\nnew line',
    "Running RUNS ran don't www.site.example day... get http ÉTÉ ab😀cd",
    "@you #tag x@y @ #",
    "@long " + "é" * 275,
    "@fits " + "😀" * 274,
]

REPLIES = [
    None,
    "",
    "{}",
    "[]",
    "No rating given.",
    '{"게시글 감정": "po',
    '{"게시글 감정": "positive"} and some prose',
    '{"게시글 감정": null, "comment_sentiments": "none"}',
    '{"게시글 감정": 5, "comment_sentiments": [7, null, {"감정": "negative"}]}',
    '{"comment_sentiments": [{"감정": ["positive"]}, {"감정": "Positive"}]}',
    f"\xa0```json\n{s.make_classifier_reply('negative', 'positive')}\n```\n",
    s.make_classifier_reply("neutral", *["negative"] * 6),
]


def write_tables(output_dir, empty=False):
    """Write every table to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    rng = Random(7)
    tables = (
        _build_sales_tables(rng)
        | _build_forum_tables(rng)
        | _build_fetch_tables(rng)
        | _build_activity_tables(rng)
        | _texts()
    )
    for name, (schema, rows) in tables.items():
        pq.write_table(
            create_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_rows(rng, num_rows, *choices):
    """Generate rows with a sequential ID and one value sampled from each list of choices."""
    return [(row_id, *map(rng.choice, choices)) for row_id in range(1, num_rows + 1)]


def _build_sales_tables(rng):
    amounts = [
        None,
        nan,
        -501.0,
        -500.0,
        -0.01,
        0.0,
        999.99,
        1e3,
        5e3,
        1e4,
        2e4,
        490_000.0,
    ]
    dates = [
        None,
        datetime(1996, 7, 1),
        datetime(1996, 7, 31, 23, 59),
        datetime(1997, 1, 1),
    ]
    keys = [None, 1, 1, 1, 2, 3, 4, 5, 99]
    names = [None, "", "Zed", "ann", "Émile", "😀", "\uffee"]
    segments = [
        None,
        "BUILDING",
        "BUILDING",
        "building",
        "MACHINERY",
        "AUTOMOBILE",
        "x' OR '1'='1",
    ]
    nations = {3: "x' OR '1'='1", 11: "NATION_11", 19: "NATION_19"}
    priorities = [
        None,
        "1-URGENT",
        "1-URGENT",
        "é-Urg",
        "11-URGENT",
        "2-HIGH",
        "3-MEDIUM",
        "3-N",
    ]
    quantities = [None, nan, 0.0, 10.0, 30.0, 31.0]
    line_items = _random_rows(
        rng,
        150,
        keys[1:],
        keys,
        keys,
        keys[:5],
        quantities,
        amounts,
        amounts[:2],
        dates,
    )
    return {
        "nation": ("n_nationkey int, n_name string", nations.items()),
        "customer": (
            """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
               c_mktsegment string""",
            _random_rows(rng, 90, names, [None, 7, *nations], amounts, segments),
        ),
        "supplier": (
            "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
            _random_rows(rng, 20, names, [None, 3], amounts)[::-1],
        ),
        "part": (
            "p_partkey bigint, p_brand string, p_retailprice double",
            _random_rows(rng, 8, [None, "A", "a", "B"], amounts),
        ),
        "orders": (
            """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
               o_orderdate timestamp_ntz, o_orderpriority string""",
            _random_rows(
                rng, 120, keys, [None, *"FOP"], [*amounts, inf], dates, priorities
            ),
        ),
        "lineitem": (
            """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
               l_quantity double, l_extendedprice double, l_discount double,
               l_shipdate timestamp_ntz""",
            [item[1:] for item in line_items + line_items[:9]]
            + [(2, 6, 2, 1, 2e3, 1.0, 0.5, None)],
        ),
    }


def _build_forum_tables(rng):
    choice, max_age = rng.choice, timedelta(days=14)
    observations = []
    for seq in range(400):
        url = choice([None, "hot", "hot", "hot", "hot", *(f"u{n}" for n in range(7))])
        failure_statuses = ["FAILED", "BANNED"] if url != "hot" or seq > 380 else []
        checked_at = s.at(seq // 3 - choice([0, 0, 0, 40]))
        row = s.make_observation(
            seq, seq + choice([0, 0, -30]), seq // 90 - 1, choice(["", "a", "A", "b"])
        )
        row.update(
            url=url,
            status=choice(
                ["CHANGED"] * 20 + ["UNCHANGED", "changed", *failure_statuses]
            ),
        )
        row.update(
            checked_at=checked_at,
            created_at=checked_at - max_age * choice([0.5, 1, 1, 1.001, -1]),
        )
        observations.append(
            row | ({choice(list(row)[1:]): None} if seq % 9 == 0 else {})
        )

    raw_counts = [
        None,
        "",
        " 8 ",
        "\xa07\n",
        "+3",
        "-2",
        "1,004",
        "1.5",
        "٣",
        "9" * 19,
        "12",
        "0",
    ]
    keywords = [
        None,
        [],
        [None],
        [""],
        ["a b", None, "A/S 100%"],
        ["a", "a", "A"],
        ["긴" * 300],
    ]
    threads = [
        s.thread(
            record_id,
            choice([(), (None,), ("강의가 좋다", "", "책은 x\ny")]),
            url=f"u{record_id % 9}",
            platform=choice(["north", "", "a/b=c"]),
            title=choice([None, "", "100%s"]),
            content=choice([None, "강의 책ㅋ책 é강의"]),
            created_at=choice([None, s.START_TIME, s.START_TIME]),
            checked_at=s.at(choice([0, 4.99, 5, 20, 1500])),
            keywords=keywords[record_id % len(keywords)],
            classifier_reply=REPLIES[record_id % len(REPLIES)],
            **{
                f"{name}_count": choice(raw_counts)
                for name in ("view", "like", "dislike", "comment")
            },
        )
        for record_id in range(48)
    ]
    threads += [
        s.thread(50, comments=None),
        s.thread(51, comments=[None]),
        s.thread(52, url="hot"),
    ]

    pages = []
    for page_id in range(0, 160, 2):
        views = choice(["32.3 k", "1.2345 k", "3 x", "1,204", " 7\n", ""])
        created_at = choice(
            [
                s.at(page_id) - max_age,
                s.at(page_id - 1) - max_age,
                "2025-02-30 00:00:00",
            ]
        )
        pinned_item = s.item(1, 100 + 2 * page_id, choice([None, "1"]))
        regular_item = s.item(
            page_id % 14 + 2, views, choice([None, "3", "9+"]), created_at
        )
        overrides = {
            "keyword": choice(["a", "a", "b", "", None]),
            "pager": page_id % 10 != 4,
        }
        pages.append(
            s.make_search_page(page_id, pinned_item, regular_item, **overrides)
        )
        error_fields = choice(
            [{}] * 6 + [{"html": None}, {"http_status": 403}, {"http_status": None}]
        )
        post_page = s.make_post_page(
            page_id + 1,
            choice([1, 1, 2, 4, 6, 77]),
            choice(["1,234", "5", page_id + 99]),
        )
        pages.append(post_page | error_fields | {"classifier_reply": choice(REPLIES)})
    pages += [
        s.make_review_page(
            200, "t1", 1, "Kim", ("BEST", "강의"), (2, "<span>NEW</span> 강의가  책")
        ),
        s.make_review_page(
            201, "t1", 2, "Home", (2, '책은 "좋다",\n강의\\'), (2, "twice"), (1, "")
        ),
        s.make_review_page(202, "t2", 1, " Kim ", (1, "책 책ㅋ책")),
        s.make_review_page(203, "t3", 2, "Home", (1, "강의")),
        s.make_review_page(204, "t4", 1, "", ("", "강의")),
        s.make_review_page(205, None, 1, "Nobody", (1, "강의")),
    ]
    return {
        "post_observations": (
            SIGHTING_SCHEMA,
            observations + observations[::5] + observations[50:51] * 30,
        ),
        "forum_threads": (THREAD_SCHEMA, threads + threads[::4]),
        "site_pages": (PAGE_SCHEMA, pages),
    }


def _build_fetch_tables(rng):
    codes = [f"C{n:02}" for n in range(14)]
    values = [10, 9, 8, 7, 6, 6, 1, 100, 99.999, 1.005, -1.005, 0, "12", True]
    areas = {code: {"2023": 1.5, "2024": value} for code, value in zip(codes, values)}
    edge_case_areas = {
        "c00": {"2019": 1e3, "24": 1, "2024": None},
        "BLOC": [],
        "C01": {"2024": 3},
    }
    series_json = json.dumps(
        {"values": {"OUT": areas, "ODD": edge_case_areas, "NONE": None}, "api": {}}
    )
    countries = [s.country(code) for code in codes[:7]]
    countries += [
        s.country(c, "Quill", None, country_name='Côte, "d\'Or"') for c in codes[7:9]
    ]
    countries += [s.country(codes[9], "", "South"), s.country(codes[10], "Tav", "")]
    countries += [s.country(code, None, None) for code in codes[12:]]
    gdp_html = s.make_html_table(
        ["World", "1"],
        ["&nbsp;Alba [old]", "1,234,567", "[n 2]2021", "—", "c. 2020", "1015", "2,020"],
        ["Brig", "99,995", "2021"],
        *(["Cale", 1000 * n] for n in range(6)),
        ["alba"],
    )
    regions_html = s.make_html_table(
        ["Alba", "N"], ["Alba", "N"], ["Alba", "S"], ["Cale", ""], ["Dun", "S"]
    )
    fetches = [
        s.make_fetch(1, "series", series_json),
        s.make_fetch(2, "series", None, status=304),
        s.make_fetch(3, "series", series_json, "cut"),
        s.make_fetch(4, "series", series_json[:-9], "cut"),
        s.make_fetch(5, "series", series_json + " trailing", "junk"),
        s.make_fetch(6, "series", '{"values": {"OLD": {"C00": {"2001": 5}}}}', "old"),
        s.make_fetch(7, "gdp", gdp_html),
        s.make_fetch(8, "gdp", "<p>No table", "bare"),
        s.make_fetch(9, "regions", s.make_html_table(["Brig", "stale"]), "mirror"),
        s.make_fetch(10, "regions", regions_html),
        s.make_fetch(
            11, "addresses", "192.0.2.1:80 1192.0.2.1:80 192.0.2.2 <a>999.0.2.3:8:9</a>"
        ),
        s.make_fetch(12, "addresses", None),
    ]
    for fetch_id in range(20, 80):
        status = rng.choice([200, 304, 304, 304, 500, None])
        body = rng.choice(TEXTS)
        overrides = {"fetched_at": s.at(rng.randrange(20))}
        fetches.append(
            s.make_fetch(fetch_id, "other", body, rng.choice("aaab"), status)
            | overrides
        )

    timestamps = [
        "2025-March-09-02-30-00",
        "2025-March-09-11-30-00",
        "2024-February-29-00-00-00",
    ] * 3
    timestamps += [
        "2025-February-29-00-00-00",
        "2025-Mar-09-02-30-00",
        "2025-march-09-02-30-00",
    ]
    suffixes = ["start"] * 3 + [
        "end",
        "end,0:00:02",
        "end,1:02:03.250000,u,v",
        "en",
        " end",
    ]
    suffixes += ["end,soon,w", "end,0:00:00.5,", "start,,w"]
    log_entries = _random_rows(
        rng, 150, "aab", timestamps, ["load", "load", "fetch", ""], suffixes
    )
    log_rows = [
        (line_id, log_name, ",".join(fields))
        for line_id, log_name, *fields in log_entries
    ]
    return {
        "source_fetches": (s.FETCH_SCHEMA, fetches),
        "countries": (COUNTRY_SCHEMA, countries),
        "stage_log": (
            "line_id bigint, log_name string, line string",
            [
                *log_rows,
                (200, "a", None),
                (201, "a", ""),
                (202, "c", f'{timestamps[0]},"odd,start'),
            ],
        ),
        "pages": (
            "page_id bigint, url string, html string",
            [
                (1, None, None),
                (2, "u", '<a href=" /a&amp;b "> x <b>y</b></a><a href=""></a>'),
            ],
        ),
    }


def _build_activity_tables(rng):
    choice = rng.choice
    trips = []
    for i in range(160):
        row = s.make_trip(
            choice([10.0, 0.0, -5.0, 33.3, nan]), choice([0, 15, 1330, 10**6])
        )
        row.update(
            trip_distance=choice([nan, 0.0, 1.5, 9e4]), fare_amount=float(i % 11)
        )
        row.update(
            passenger_count=choice([0, 1, 10, 2]), payment_type=choice([0, 1, 1, 2, 4])
        )
        row.update(
            tip_amount=choice([0.0, 0.1, 7.0]),
            store_and_fwd_flag=choice(["N", "Y", ""]),
        )
        row.update(
            pickup_zone=row["passenger_count"] % 3, dropoff_zone=choice([1, 2, 3])
        )
        trips.append(row | ({choice(list(row)): None} if i % 3 == 0 else {}))
    trips += [{}, {"tolls_amount": inf}, {"tolls_amount": 4.0}]

    origins = [None, "", "가동", "가동", "나,동", " 다동", '"라"동']
    destinations = ["하늘공항", "하늘공항", "하늘공항2", None]
    sampled_rows = _random_rows(
        rng,
        70,
        ["20240506"],
        ["구"],
        origins,
        [None],
        destinations,
        [None, 0, 10, 10, 30],
    )
    flows = [row[1:] for row in sampled_rows] + [
        (None, None, "영동", None, "하늘공항", 0)
    ]

    year_10000 = 253_402_300_800.0
    epoch_seconds = [
        None,
        nan,
        -1.0,
        0.0,
        86_399.999,
        86_400.0,
        1.7e9,
        year_10000 - 1,
        year_10000,
    ]
    feed = []
    for seq in range(120):
        row = s.make_feed_item(seq, f"p{choice(range(50))}", community=choice("aaab"))
        row.update(
            created_utc=choice(epoch_seconds + [1.7e9 + 1e5 * seq] * 9),
            score=choice([None, 1, 2]),
        )
        fetched_at = datetime(2024, 10, 15) - timedelta(microseconds=choice([0, 1]))
        feed.append(
            row | {"num_comments": choice([None, 0, 1, 8]), "fetched_at": fetched_at}
        )
    feed += [
        s.make_feed_item(200 + n, f"c{n}", f"c{n - 1}" if n else "p1")
        for n in range(21)
    ]
    parents = {
        "x": "y",
        "y": "x",
        "z": "x",
        "self": "self",
        "o": "gone",
        "o2": "o",
        "c3": "gone",
    }
    feed += [s.make_feed_item(300 + n, *pair) for n, pair in enumerate(parents.items())]
    feed += [
        s.make_feed_item(400, "p1", score=9),
        s.make_feed_item(401, "bare", kind="comment"),
    ]
    return {
        "taxi_trips": (TRIP_SCHEMA, trips + trips[:20]),
        "transit_flows": (FLOW_SCHEMA, flows),
        "community_feed": (FEED_SCHEMA, feed),
    }


def _texts():
    def make_comments_json(*comments):
        return json.dumps(
            {
                "comments": [
                    {"text": text, "sentiment_score": score} for text, score in comments
                ]
            }
        )

    boundary_cases = [
        ("a 너무 own", 0.4),
        ("b", 0.39),
        ("c", -0.59),
        ("d\xa0D d", -0.6),
        ("e", "0.9"),
    ]
    episode_files = [
        (1, "T", 1, make_comments_json(("stale", 1))),
        (
            2,
            "T",
            1,
            make_comments_json(
                *boundary_cases,
                ("1등찜", 1),
                (None, 1),
                (7, 1),
                ("f", None),
                ("g", True),
            ),
        ),
        (3, "U", 1, make_comments_json(("own own", 1), ("own own", 1))),
        (4, "U", 2, make_comments_json(("lost", 1))),
        (5, "U", 2, make_comments_json(("cut", 1))[:-3]),
        (6, "U", 3, None),
        (7, "U", 4, '{"comments": [null, 3, {"text": "kept", "sentiment_score": -1}]}'),
        (8, "U", 5, '{"comments": {"text": "no list", "sentiment_score": 1}}'),
    ]
    tweets = [
        (i // 2, polarity, None, "", "user", text)
        for i, (polarity, text) in enumerate(
            (p, t) for t in TEXTS for p in (0, 4, 4, 2, None)
        )
    ]
    word_lists = [
        ("stop", "english", ["the", "and", "the", None]),
        ("stop", "other", ["one"]),
        ("root", "run", ["running", "runs", "ran"]),
        ("root", "race", ["runs"]),
        ("root", "the", ["say"]),
        ("title_stop", "T", ["own", "own"]),
        ("title_stop", "U", None),
        ("noun", "강의", ["강의", "강의가", "책은"]),
        ("noun", "책", ["책", "책은"]),
        (
            "keyword_set",
            "cars",
            ["A/S 쿠", "ZQ+ 100%2F", "v2.0~3*", "", None, "v2.0~3*"],
        ),
        ("keyword_set", "paused", []),
        ("keyword_set", "draft", None),
        ("keyword_set", "blank", [None]),
    ]
    return {
        "documents": ("doc_id bigint, text string", list(enumerate(TEXTS * 2))),
        "benchmark": (
            "item_id bigint, text string",
            [(1, "end. The\xa0two"), (2, None)],
        ),
        "tweets": (TWEET_SCHEMA, tweets),
        "episode_files": (
            "file_id bigint, title string, episode int, body string",
            episode_files,
        ),
        "word_lists": (s.WORD_LIST_SCHEMA, word_lists),
    }
