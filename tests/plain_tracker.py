"""Sequential, pure-Python reference implementation used to verify the distributed tracker."""

from datetime import timedelta

BLOCKED_STATUSES = ("FAILED", "BANNED")
OVERWRITTEN_FIELDS = (
    "status",
    "comment_count",
    "view_count",
    "created_at",
    "checked_at",
)


def apply_observation(posts, row, threshold=10):
    """Upsert one observation into ``posts`` (keyed by URL) and return the change type, if any."""
    if None in (row["url"], row["status"], row["checked_at"]):
        return None
    is_complete = all(
        row[name] is not None for name in ("post_id", "keyword", *OVERWRITTEN_FIELDS)
    )
    post = posts.get(row["url"])
    if post is None:
        if not is_complete:
            return None
        post = {name: row[name] for name in ("url", "post_id", *OVERWRITTEN_FIELDS)}
        posts[row["url"]] = post | {"keywords": [row["keyword"]]}
        return "insert"
    if row["status"] in BLOCKED_STATUSES:
        post.update(status=row["status"], checked_at=row["checked_at"])
        return "status"
    if post["status"] in BLOCKED_STATUSES or not is_complete:
        return None
    is_new_keyword = row["keyword"] not in post["keywords"]
    if (
        row["view_count"] - post["view_count"] > threshold
        or row["comment_count"] > post["comment_count"]
        or (is_new_keyword and row["keyword"])
    ):
        post.update({name: row[name] for name in OVERWRITTEN_FIELDS})
        post["keywords"] = post["keywords"] + [row["keyword"]] * is_new_keyword
        return "update"
    return None


def read(posts, url, status, counts):
    """Apply the result of fetching a post's page and return whether the page should be saved."""
    post = posts.get(url)
    if post is None or post["status"] == "UNCHANGED":
        return False
    post["status"] = status
    if status == "UNCHANGED":
        count_fields = ("view_count", "comment_count")
        post.update(
            {name: counts[name] for name in count_fields if counts[name] is not None}
        )
    return status == "UNCHANGED"


def too_old(row):
    timestamps = (row["checked_at"], row["created_at"])
    return None not in timestamps and timestamps[0] - timestamps[1] > timedelta(days=14)


def upsert(rows, threshold=10):
    """Return the posts after applying the deduplicated observations in ``checked_at`` order."""
    posts = {}
    rows_by_seq = {row["seq"]: row for row in rows if row["checked_at"]}
    for row in sorted(
        rows_by_seq.values(), key=lambda row: (row["checked_at"], row["seq"])
    ):
        apply_observation(posts, row, threshold)
    return posts


def build_change_log(rows, threshold=10):
    """Return the changes produced by applying unexpired observations in arrival order."""
    posts, change_log = {}, []
    for seq, row in sorted({row["seq"]: row for row in rows}.items()):
        if not too_old(row) and (action := apply_observation(posts, row, threshold)):
            change_log.append({"seq": seq, "action": action, **posts[row["url"]]})
    return change_log
