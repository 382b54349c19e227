"""Factories for sample rows. All posts, names, replies and addresses are synthetic test data."""

import json
from datetime import datetime, timedelta

SITE = "https://forum.example"
# DST starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1, 50)

FETCH_SCHEMA = """
    fetch_id bigint, kind string, url string, fetched_at timestamp_ntz, http_status int, body string
"""
WORD_LIST_SCHEMA = "kind string, list_name string, words array<string>"


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_observation(seq, views=100, comments=1, keyword="a", **changes):
    return {
        "seq": seq,
        "url": "u",
        "post_id": "1",
        "status": "CHANGED",
        "comment_count": comments,
        "view_count": views,
        "created_at": START_TIME,
        "checked_at": at(seq),
        "keyword": keyword,
    } | changes


def make_classifier_reply(post_sentiment, *comments):
    entries = [{"내용": "…", "감정": label} for label in comments]
    return json.dumps(
        {"게시글 감정": post_sentiment, "comment_sentiments": entries},
        ensure_ascii=False,
    )


def thread(record_id, texts=("one", "two"), **changes):
    comments = [
        {"created_at": START_TIME, "content": text, "like_count": "1"} for text in texts
    ]
    return {
        "record_id": record_id,
        "platform": "north",
        "url": f"u{record_id}",
        "post_id": str(record_id),
        "title": "title",
        "content": "body",
        "view_count": "10",
        "like_count": "2",
        "comment_count": str(len(texts)),
        "created_at": START_TIME,
        "checked_at": at(record_id),
        "keywords": ["a"],
        "comments": comments,
        "classifier_reply": make_classifier_reply("positive", "negative", "neutral"),
    } | changes


def page(page_id, kind, html, **changes):
    row = {
        "page_id": page_id,
        "kind": kind,
        "url": f"{SITE}/{kind}",
        "fetched_at": at(page_id),
    }
    return row | {"http_status": 200, "html": html} | changes


def item(post_id, views="100", comments=None, created=START_TIME):
    comment_count_html = (
        "" if comments is None else f'<span class="rSymph05">{comments}</span>'
    )
    return (
        f'<div class="list_item symph_row jirum" data-board-sn="{post_id}">'
        f'<a class="subject_fixed" href="/p/{post_id}">title</a>{comment_count_html}'
        f'<span class="hit">{views}</span><span class="timestamp">{created}</span></div>'
    )


def make_search_page(page_id, *items, keyword="a", pager=True, **changes):
    html = "".join(items) + '<a class="board-nav-page active">1</a>' * pager
    return page(page_id, "search", html, request_key=keyword) | changes


def make_post_page(page_id, post_id, views="500", comments=("hello",), **changes):
    comments_html = "".join(
        f'<div class="comment_row"><span class="timestamp">{START_TIME}</span>'
        f'<div class="comment_view">{text}</div></div>'
        for text in comments
    )
    html = (
        f'<input id="boardSn" value="{post_id}"><h3 class="post_subject"><span>T{post_id}</span></h3>'
        f'<a class="post_reply"><span>{len(comments)}</span></a><div class="post_author">'
        f'<span class="view_count"><strong>{views}</strong></span>'
        f'<span class="view_count date">{START_TIME}</span></div>'
        f'<div class="post_article"><p>first<p>second</div><div class="comment">{comments_html}</div>'
    )
    row = page(page_id, "post", html, url=f"{SITE}/p/{post_id}")
    return (
        row
        | {"classifier_reply": make_classifier_reply("negative", "positive")}
        | changes
    )


def make_review_page(page_id, teacher_id, page_no, teacher_name, *reviews):
    rows_html = "".join(
        f'<tr><td>{review_no}</td><td></td><td class="wr_tit"><p class="tit">{text}</p></td>'
        "<td></td><td>2025.03.01</td></tr>"
        for review_no, text in reviews
    )
    heading = f'<div id="TeacherLeftGnbEach"><a class="tit">{teacher_name}</a></div>'
    html = f"{heading}<table><tbody>{rows_html}</tbody></table>"
    return page(page_id, "review", html, request_key=teacher_id, page_no=page_no)


def make_fetch(fetch_id, kind, body, url=None, status=200):
    row = {
        "fetch_id": fetch_id,
        "kind": kind,
        "url": url or kind,
        "fetched_at": at(fetch_id),
    }
    return row | {"http_status": status, "body": body}


def make_html_table(*rows):
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table class="wikitable"><tr><th>Area</th></tr>{body}</table>'


def country(code, region="Norvara", sub_region="North", **changes):
    row = {"alpha_3": code, "country_name": f"Land of {code}", "alpha_2": "NA"}
    row |= {"country_code": "004", "iso_3166_2": "x", "intermediate_region": ""}
    return row | {"region": region, "sub_region": sub_region} | changes


def make_trip(amount=10.0, minutes=0, **changes):
    code_columns = ("vendor_code", "passenger_count", "rate_code", "payment_type")
    fee_columns = ("tolls_amount", "congestion_surcharge", "airport_fee")
    return {
        **dict.fromkeys((*code_columns, "pickup_zone", "dropoff_zone"), 1),
        **dict.fromkeys(fee_columns, 0.0),
        "pickup_ts": at(minutes - 5),
        "dropoff_ts": at(minutes),
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "fare_amount": 8.0,
        "tip_amount": 1.0,
        "improvement_surcharge": 0.3,
        "total_amount": amount,
    } | changes


def make_feed_item(seq, item_id, parent_id=None, **changes):
    row = {"seq": seq, "item_id": item_id, "kind": "comment" if parent_id else "post"}
    row |= {"community": "c", "post_id": parent_id and "p1", "parent_id": parent_id}
    row |= {"created_utc": 1.7e9 + seq, "num_comments": 1, "score": 0}
    return row | {"fetched_at": datetime(2024, 1, 1)} | changes
