"""Pure Python reference implementations of the queries that cannot be expressed in SQL.

Each public function is named after its query. Pages are parsed with regular expressions, which is
independent of the library's parser and sufficient for the predictable markup of the sample sites.
"""

import html
import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import count, takewhile
from urllib.parse import quote

from tests import plain_tracker
from tests.support import read_table_rows

SITE = "https://forum.example"
ANCHOR = '<a href="(.*?)">(.*?)</a>'
STAMP = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"


def tracker_upsert(data_dir):
    return list(
        plain_tracker.upsert(read_table_rows(data_dir, "post_observations")).values()
    )


def tracker_pending_posts(data_dir):
    posts = tracker_upsert(data_dir)
    return [
        _drop_fields(post, "comment_count")
        for post in posts
        if post["status"] != "UNCHANGED"
    ]


def tracker_take_batch(data_dir):
    posts = [
        _select_fields(post, "url", "status", "checked_at")
        for post in tracker_upsert(data_dir)
    ]
    changed = [post for post in posts if post["status"] == "CHANGED"]
    for post in sorted(changed, key=lambda post: (post["checked_at"], post["url"]))[
        :100
    ]:
        post.update(status="UNCHANGED", taken=True)
    return [{"taken": False} | post for post in posts]


def tracker_acknowledge(data_dir):
    posts = tracker_upsert(data_dir)
    latest_threads = _latest(
        read_table_rows(data_dir, "forum_threads"), "url", "checked_at", "record_id"
    )
    for post in posts:
        if thread := latest_threads.get(post["url"]):
            updates = {
                name: _parse_integer(thread[name])
                for name in ("view_count", "comment_count")
            }
            updates.update(created_at=thread["created_at"], status="UNCHANGED")
            failure_updates = {"status": "FAILED", "checked_at": thread["checked_at"]}
            post.update(failure_updates if None in updates.values() else updates)
    return posts


def tracker_change_by_url(data_dir):
    if not (posts := {post["url"]: post for post in tracker_upsert(data_dir)}):
        return []
    first_url = min(posts)
    last_url = max(posts)
    rows = []
    new_values = {
        "comment_count": 0,
        "view_count": 7,
        "created_at": datetime(2025, 3, 1),
    }
    calls = [
        (first_url, {"status": "BANNED"}),
        (last_url, {"status": "FAILED", "checked_at": datetime(2025, 4, 1)}),
        (first_url, {"status": "UNCHANGED", **new_values}),
        (last_url, {"status": "CHANGED"}),
    ]
    for call_no, (url, values) in enumerate(calls, 1):
        posts[url].update(values)
        rows.append(posts[url] | {"call_no": call_no})
    rows.append(dict.fromkeys(rows[0]) | {"call_no": 5, "url": f"{last_url}#"})
    return rows + [post | {"call_no": 6} for post in posts.values()]


def stream_tracker_changes(data_dir):
    return plain_tracker.build_change_log(
        read_table_rows(data_dir, "post_observations")
    )


def search_page_observations(data_dir):
    return [
        row
        for page in _pages(data_dir, "search")
        for row in _parse_search_results(page)
    ]


def search_crawl_frontier(data_dir):
    polls = defaultdict(lambda: defaultdict(list))
    result = []
    for page in sorted(
        read_table_rows(data_dir, "site_pages"), key=lambda page: page["page_id"]
    ):
        if page["kind"] == "search" and page["request_key"] is not None:
            polls[page["request_key"], page["fetched_at"]][page["page_no"]].append(page)
    for (keyword, checked_at), pages_by_no in polls.items():
        row = {
            "keyword": keyword,
            "checked_at": checked_at,
            "posts_listed": 0,
            "next_url": None,
        }
        for page_no in count():
            ok_pages = [
                page for page in pages_by_no[page_no] if page["http_status"] == 200
            ]
            if not ok_pages:
                row["next_url"] = (
                    f"{SITE}/search?q={quote(keyword)}&sort=recency&p={page_no}"
                )
                outcome = "refused" if pages_by_no[page_no] else "missing"
                break
            items = list(_parse_search_results(ok_pages[-1]))
            recent_items = list(
                takewhile(lambda item: not plain_tracker.too_old(item), items)
            )
            row["posts_listed"] += len(recent_items)
            if (
                recent_items != items
                or "board-nav-page active"
                not in _strip_hidden_markup(ok_pages[-1]["html"])
            ):
                outcome = "too_old" if items else "end"
                break
        result.append(row | {"stop_page": page_no, "outcome": outcome})
    return result


def post_page_articles(data_dir):
    return [
        _select_fields(page, "page_id", "url") | _parse_article(page)
        for page in _pages(data_dir, "post")
    ]


def post_page_comments(data_dir):
    return [
        _select_fields(page, "page_id", "url") | {"pos": pos} | comment
        for page in _pages(data_dir, "post")
        for pos, comment in enumerate(_parse_comments(page), 1)
    ]


def forum_keyword_crawl(data_dir):
    pages = _latest(_pages(data_dir, "post"), "url", "fetched_at", "page_id")
    return [
        {
            "keyword": keyword,
            "url": url,
            "comments_saved": len(_parse_comments(pages[url])),
        }
        | _parse_article(pages[url])
        for keyword, url in _extract_result_links(data_dir)
        if url in pages
    ]


def forum_crawl_failed_links(data_dir):
    requested_urls = {
        page["url"]
        for page in read_table_rows(data_dir, "site_pages")
        if page["kind"] == "post"
    }
    ok_urls = {page["url"] for page in _pages(data_dir, "post")}
    return [
        {
            "keyword": keyword,
            "url": url,
            "problem": "refused" if url in requested_urls else "missing",
        }
        for keyword, url in _extract_result_links(data_dir)
        if url not in ok_urls
    ]


def forum_search_ingest(data_dir):
    posts = {}
    rows = search_page_observations(data_dir)
    for row in sorted(
        rows, key=lambda row: (row["checked_at"], row["page_id"], row["pos"])
    ):
        _apply_search_result(posts, row)
    return list(posts.values())


def forum_monitor_ingest(data_dir):
    posts = {post["url"]: post for post in forum_search_ingest(data_dir)}
    post_pages = [
        page
        for page in read_table_rows(data_dir, "site_pages")
        if page["kind"] == "post"
    ]
    for url, page in _latest(post_pages, "url", "fetched_at", "page_id").items():
        if _apply_post_page(posts, page):
            posts[url].update(
                title=_parse_article(page)["title"],
                sentiment=_parse_post_label(page["classifier_reply"]),
                comments_saved=len(_parse_comments(page)),
            )
    null_defaults = dict.fromkeys(["title", "sentiment", "comments_saved"])
    return [
        null_defaults | _drop_fields(post, "created_at", "checked_at")
        for post in posts.values()
    ]


def stream_forum_monitor(data_dir):
    posts, saved_page_ids = {}, defaultdict(list)
    for page in sorted(
        read_table_rows(data_dir, "site_pages"), key=lambda page: page["page_id"]
    ):
        if page["kind"] == "search" and page["http_status"] == 200:
            for row in _parse_search_results(page):
                _apply_search_result(posts, row)
        elif page["kind"] == "post" and _apply_post_page(posts, page):
            saved_page_ids[page["url"]].append(page["page_id"])
    return [
        post
        | {
            "saves": len(saved_page_ids[url]),
            "last_saved_page": max(saved_page_ids[url], default=None),
        }
        for url, post in posts.items()
    ]


def page_links(data_dir):
    return [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "href": _unescape_html(href),
            "link_text": _extract_text(inner_html),
        }
        for page in read_table_rows(data_dir, "pages")
        for pos, (href, inner_html) in enumerate(
            _find_all(ANCHOR, _strip_hidden_markup(page["html"])), 1
        )
    ]


def html_table_cells(data_dir):
    return [
        {
            "fetch_id": fetch["fetch_id"],
            "row_pos": pos,
            "is_header": is_header,
            "cells": cells,
        }
        for fetch in _read_fetches(data_dir, "gdp") + _read_fetches(data_dir, "regions")
        for pos, (is_header, cells) in enumerate(_table(fetch["body"]), 1)
    ]


def gdp_page_etl(data_dir):
    tables, regions = _load_latest_tables(data_dir)
    result = []
    for url, rows in tables.items():
        for row_no, (country, *cells) in enumerate(rows, 1):
            row = {"url": url, "row_no": row_no, "country": country}
            cell_texts = iter([cell.replace(",", "") for cell in cells] + [""] * 6)
            for source in ("fund", "bank", "league"):
                millions = float(_find_first(r"^(\d+(\.\d+)?)$", next(cell_texts)) or 0)
                row[f"{source}_value"] = round(millions / 1000 * 100) / 100
                row[f"{source}_year"] = _count(next(cell_texts)) or 0
            row["over_100"] = row["fund_value"] >= 100
            subregions = {region[1] for region in regions if region[0] == country}
            result += [
                row | {"subregion": subregion} for subregion in subregions or [None]
            ]
    return result


def gdp_subregion_report(data_dir):
    groups = defaultdict(list)
    for row in gdp_page_etl(data_dir):
        groups[row["url"], row["subregion"]].append(row["fund_value"])
    return [
        {
            "url": url,
            "subregion": subregion,
            "country_count": len(values[:5]),
            "mean_value": sum(values[:5]) / len(values[:5]),
            "over_100_count": sum(value >= 100 for value in values),
        }
        for (url, subregion), values in groups.items()
        if subregion is not None
    ]


def gdp_group_rule_rows(data_dir):
    groups = defaultdict(list)
    for row in sorted(
        gdp_page_etl(data_dir), key=lambda row: (row["fund_value"], row["row_no"])
    ):
        if row["subregion"] is not None:
            groups[row["url"], row["subregion"]].append(row)
    return [
        _select_fields(row, "url", "subregion", "row_no", "country", "fund_value")
        | {
            "pos": pos,
            "mean_value": sum(r["fund_value"] for r in rows[:5]) / len(rows[:5]),
        }
        for rows in groups.values()
        for pos, row in enumerate(rows[:5], 1)
    ]


def gdp_unmatched_names(data_dir):
    tables, regions = _load_latest_tables(data_dir)
    gdp_counts = Counter(row[0] for rows in tables.values() for row in rows)
    region_counts = Counter(row[0] for row in regions)
    return [
        {"country": name, "side": side, "row_count": count}
        for side, left, right in (
            ("gdp_only", gdp_counts, region_counts),
            ("regions_only", region_counts, gdp_counts),
        )
        for name, count in left.items()
        if name not in right
    ]


def review_scrape_export(data_dir):
    teacher_names, reviews = {}, {}
    for page in sorted(_pages(data_dir, "review"), key=lambda page: page["page_id"]):
        teacher_id, markup = page["request_key"], _strip_hidden_markup(page["html"])
        name = _find_first(
            '<div id="TeacherLeftGnbEach"><a class="tit".*?>(.*?)</a>', markup
        )
        if page["page_no"] == 1 and name is not None:
            teacher_names[teacher_id] = _extract_text(name)
        for row in reversed(_find_all("<tr>(.*?)</tr>", markup)):
            cells = [
                _extract_text(cell) for cell in _find_all("<td.*?>(.*?)</td>", row)
            ] + [None] * 5
            review_html = _find_first('<p class="tit">(.*?)</p>', row)
            if (
                teacher_id is not None
                and review_html is not None
                and cells[0] != "BEST"
            ):
                review_text = _extract_text(
                    re.sub("<span.*?</span>", "", review_html, count=1)
                )
                reviews[teacher_id, cells[0]] = {
                    "review_text": review_text,
                    "review_date": cells[4],
                }
    return [
        {
            "teacher_id": teacher_id,
            "review_no": review_no,
            "teacher_name": teacher_names.get(teacher_id),
        }
        | review
        for (teacher_id, review_no), review in reviews.items()
    ]


def review_top_nouns(data_dir):
    noun_lists = [
        row for row in read_table_rows(data_dir, "word_lists") if row["kind"] == "noun"
    ]
    noun_lists.sort(key=lambda row: row["list_name"], reverse=True)
    noun_by_word = {
        word: row["list_name"] for row in noun_lists for word in row["words"] or []
    }
    counts_by_teacher = defaultdict(Counter)
    for review in review_scrape_export(data_dir):
        tokens = re.findall("[가-힣A-Za-z0-9]+", review["review_text"])
        counts_by_teacher[review["teacher_name"]].update(
            noun_by_word[token] for token in tokens if token in noun_by_word
        )
    return [
        {"teacher_name": name, "noun": noun, "occurrences": counts[noun], "pos": pos}
        for name, counts in counts_by_teacher.items()
        for pos, noun in enumerate(
            sorted(counts, key=lambda noun: (-counts[noun], noun))[:200], 1
        )
        if name is not None
    ]


def _select_fields(row, *names):
    return {name: row[name] for name in names}


def _drop_fields(row, *names):
    return {name: value for name, value in row.items() if name not in names}


def _latest(rows, key, *order):
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: [row[name] for name in order])
    }


def _pages(data_dir, kind, table="site_pages"):
    rows = read_table_rows(data_dir, table)
    return [row for row in rows if (row["kind"], row["http_status"]) == (kind, 200)]


def _read_fetches(data_dir, kind):
    return _pages(data_dir, kind, "source_fetches")


def _find_all(pattern, markup):
    return re.findall(pattern, markup, re.DOTALL)


def _find_first(pattern, markup):
    match = re.search(pattern, markup or "", re.DOTALL)
    return match and match[1]


def _strip_hidden_markup(markup):
    return re.sub(
        "<script>.*?</script>|<style>.*?</style>|<!--.*?-->", "<wbr>", markup or ""
    )


def _unescape_html(text):
    return None if text is None else html.unescape(text)


def _extract_text(markup):
    return (
        None if markup is None else _unescape_html(re.sub("<.*?>", "", markup)).strip()
    )


def _extract_multiline_text(markup):
    if markup is None:
        return None
    return "\n".join(filter(None, map(_extract_text, re.split("<.*?>", markup))))


def _count(markup, absent=None):
    if markup is None:
        return absent
    return (
        int(_extract_text(markup))
        if re.fullmatch("[0-9]+", _extract_text(markup))
        else None
    )


def _parse_integer(text):
    digits = _find_first("^([+-]?[0-9]+)$", (text or "").strip())
    return int(digits) if digits and -(2**63) <= int(digits) < 2**63 else None


def _parse_timestamp(text):
    try:
        return datetime.fromisoformat(_find_first(STAMP, text) or "")
    except ValueError:
        return None


def _parse_post_label(reply):
    try:
        payload = json.loads(
            re.sub(r"(?s)^```json(.*)```$", r"\1", (reply or "").strip())
        )
    except ValueError:
        return None
    label = (
        payload.get("게시글 감정", "neutral")
        if payload and isinstance(payload, dict)
        else None
    )
    return label if isinstance(label, str) else None


def _parse_search_results(page):
    markup = _strip_hidden_markup(page["html"])
    items = markup.split('<div class="list_item symph_row jirum"')[1:]
    for pos, item in enumerate(items if "board-nav-page active" in markup else [], 1):
        href = _find_first('<a class="subject_fixed" href="(.*?)"', item)
        views_text = (
            _extract_text(_find_first('<span class="hit">(.*?)</span>', item)) or ""
        )
        views_match = re.fullmatch(r"(\d+(?:\.\d+)?)( k| M| G|)", views_text)
        multipliers = {"": 1, " k": 10**3, " M": 10**6, " G": 10**9}
        yield {
            "page_id": page["page_id"],
            "pos": pos,
            "url": href and SITE + _unescape_html(href),
            "post_id": _find_first('data-board-sn="(.*?)"', item),
            "comment_count": _count(
                _find_first('<span class="rSymph05">(.*?)</span>', item), absent=0
            ),
            "view_count": views_match
            and int(Decimal(views_match[1]) * multipliers[views_match[2]]),
            "created_at": _parse_timestamp(
                _find_first('<span class="timestamp">(.*?)</span>', item)
            ),
            "checked_at": page["fetched_at"],
            "keyword": page["request_key"],
        }


def _extract_result_links(data_dir):
    return {
        (page["request_key"], SITE + _unescape_html(href))
        for page in _pages(data_dir, "search")
        for href in _find_all(
            '<a class="subject_fixed" href="(.*?)"', _strip_hidden_markup(page["html"])
        )
    }


def _parse_article(page):
    markup = _strip_hidden_markup(page["html"])
    body_end_pattern = (
        '<a class="symph_count">|<div class="comment">|<div class="footer">'
    )
    return {
        "post_id": _find_first('id="boardSn" value="(.*?)"', markup),
        "title": _extract_text(
            _find_first('<h3 class="post_subject"><span>(.*?)</span>', markup)
        ),
        "content": _extract_multiline_text(
            _find_first(f'<div class="post_article">(.*?)({body_end_pattern})', markup)
        ),
        "created_at": _parse_timestamp(
            _find_first('<span class="view_count date">(.*?)</div>', markup)
        ),
        "view_count": _count(
            _find_first('<span class="view_count">(.*?)</span>', markup)
        ),
        "like_count": _count(
            _find_first('<a class="symph_count">(.*?)</a>', markup), absent=0
        ),
        "comment_count": _count(
            _find_first('<a class="post_reply".*?>(.*?)</a>', markup), absent=0
        ),
    }


def _parse_comments(page):
    return [
        {
            "content": _extract_multiline_text(
                _find_first('<div class="comment_view">(.*?)</div>', row)
            ),
            "created_at": _parse_timestamp(
                _find_first('<span class="timestamp">(.*?)</span>', row)
            ),
            "like_count": _count(_find_first("<strong>(.*?)</strong>", row), absent=0),
            "dislike_count": None,
        }
        for row in _strip_hidden_markup(page["html"]).split('<div class="comment_row')[
            1:
        ]
        if not row.startswith(" blocked")
    ]


def _apply_search_result(posts, row):
    if not plain_tracker.too_old(row):
        plain_tracker.apply_observation(posts, row | {"status": "CHANGED"})


def _apply_post_page(posts, page):
    article = _parse_article(page)
    status = "FAILED" if None in (article["title"], article["content"]) else "UNCHANGED"
    status = status if page["http_status"] == 200 else "BANNED"
    return plain_tracker.read(posts, page["url"], status, article)


def _table(body):
    table = _find_first(
        '<table class="(?:[a-z]+ )?wikitable">(.*?)</table>', _strip_hidden_markup(body)
    )
    rows = _find_all("<tr>(.*?)</tr>", table or "")
    grid = defaultdict(dict)
    for row_idx, row in enumerate(rows):
        for attributes, inner_html in _find_all("<t[dh](.*?)>(.*?)</t[dh]>", row):
            col_idx = next(
                n for n in range(len(grid[row_idx]) + 1) if n not in grid[row_idx]
            )
            for row_offset in range(
                int(_find_first(r'rowspan="(\d+)"', attributes) or 1)
            ):
                for col_offset in range(
                    int(_find_first(r'colspan="(\d+)"', attributes) or 1)
                ):
                    grid[row_idx + row_offset][col_idx + col_offset] = " ".join(
                        _extract_text(inner_html).split()
                    )
        yield "<td" not in row, [text for _, text in sorted(grid[row_idx].items())]


def _load_latest_tables(data_dir):
    def parse_data_rows(fetch):
        data_rows = [
            cells for is_header, cells in _table(fetch["body"]) if not is_header
        ]
        return [
            [re.sub(r"\[.*?\]", "", cell).strip() for cell in cells]
            for cells in data_rows
        ]

    gdp_fetches = _latest(
        _read_fetches(data_dir, "gdp"), "url", "fetched_at", "fetch_id"
    )
    region_fetches = _latest(
        _read_fetches(data_dir, "regions"), "kind", "fetched_at", "fetch_id"
    )
    region_rows = [
        row for fetch in region_fetches.values() for row in parse_data_rows(fetch)
    ]
    return {
        url: parse_data_rows(fetch)[1:] for url, fetch in gdp_fetches.items()
    }, region_rows
