"""Data quality checks for required fields, types, validation rules, and primary and foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from gleanery.functions.numbers import signed_integer
from gleanery.jobs.forum.sightings import build_validation_rules
from gleanery.operators.quality import (
    ForeignKey,
    PrimaryKey,
    find_field_violations,
    validate,
)
from gleanery.plans.sql_parts import integer_sql
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table

_LINE_KEY = PrimaryKey(keys=["l_orderkey", "l_linenumber"], order=["l_shipdate"])

# Constraint name -> (child table, child column, parent table, parent column).
_FOREIGN_KEYS = {
    "order_customer": ("orders", "o_custkey", "customer", "c_custkey"),
    "line_order": ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    "comment_parent": ("community_feed", "parent_id", "community_feed", "item_id"),
    "thread_post": ("forum_threads", "url", "post_observations", "url"),
}


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid post observations and return one row per rule violation."""
    observations = read_table(spark, data_dir, "post_observations")
    result = validate(
        observations, build_validation_rules(), create_scratch_dir(spark, "sightings")
    )
    return result.failing.select("seq", explode("broken_rules").alias("rule"), "url")


OBSERVATION_VALIDATION_SQL = """
WITH tested AS (
    SELECT DISTINCT seq, url,
        url IS NULL AS missing_url,
        status IS NULL AS missing_status,
        checked_at IS NULL AS missing_checked_at,
        post_id IS NULL AND needs_all AS missing_post_id,
        comment_count IS NULL AND needs_all AS missing_comment_count,
        view_count IS NULL AND needs_all AS missing_view_count,
        created_at IS NULL AND needs_all AS missing_created_at,
        keyword IS NULL AND needs_all AS missing_keyword,
        status NOT IN ('CHANGED', 'UNCHANGED', 'FAILED', 'BANNED') AS bad_status,
        comment_count < 0 OR view_count < 0 AS negative_count,
        created_at > checked_at AS created_after_check,
        created_at < checked_at - INTERVAL 14 DAY AS too_old
    FROM (
        SELECT *, (status IN ('FAILED', 'BANNED')) IS NOT TRUE AS needs_all FROM post_observations
    )
)
SELECT seq, rule, url
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (seq, url)) INTO NAME rule VALUE broken) WHERE broken
"""


def thread_required_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required fields and non-integer counts in scraped thread records."""
    required_cols = ["title", "content", "created_at", "view_count", "comment_count"]
    count_cols = ["view_count", "comment_count", "like_count", "dislike_count"]
    threads = read_table(spark, data_dir, "forum_threads")
    return find_field_violations(
        threads, ["record_id"], required_cols, dict.fromkeys(count_cols, signed_integer)
    )


THREAD_REQUIRED_CHECK_SQL = f"""
WITH cells AS (
    SELECT record_id,
           unnest(['title', 'content', 'created_at', 'view_count', 'comment_count', 'like_count',
                   'dislike_count']) AS column_name,
           unnest([title, content, created_at::VARCHAR, view_count, comment_count, like_count,
                   dislike_count]) AS raw_value
    FROM forum_threads
)
SELECT record_id, column_name, 'missing' AS problem, raw_value FROM cells
WHERE raw_value IS NULL AND column_name NOT LIKE '%like_count'
UNION
SELECT record_id, column_name, 'wrong_type', raw_value FROM cells
WHERE column_name LIKE '%count' AND raw_value IS NOT NULL AND {integer_sql("raw_value")} IS NULL
"""


def lineitem_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose primary key is null or duplicates that of an earlier-shipped item."""
    return _LINE_KEY.violations(read_table(spark, data_dir, "lineitem"))


LINEITEM_UNIQUE_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, l_shipdate, 'duplicate' AS problem,
       row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate NULLS LAST)
           AS occurrence
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL QUALIFY occurrence > 1
UNION ALL
SELECT l_orderkey, l_linenumber, l_shipdate, 'null_key', NULL
FROM lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL
"""


def lineitem_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items, returning each non-null primary key and its earliest ship date."""
    line_items = read_table(spark, data_dir, "lineitem")
    return _LINE_KEY.valid_rows(line_items.select(*_LINE_KEY.keys, *_LINE_KEY.order))


LINEITEM_VALID_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, min(l_shipdate) AS l_shipdate
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY ALL
"""


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four foreign keys and count the orphan rows for each missing parent key."""
    table_names = {
        name for constraint in _FOREIGN_KEYS.values() for name in constraint[::2]
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    violations = (
        ForeignKey(tables[child], child_key, tables[parent], parent_key)
        .missing_keys()
        .select(
            lit(name).alias("constraint_name"),
            col("missing_key").cast("string"),
            "child_rows",
        )
        for name, (child, child_key, parent, parent_key) in _FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, violations)


FOREIGN_KEY_CHECK_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS constraint_name, {child_key}::VARCHAR AS missing_key, count(*) AS child_rows
    FROM {child} AS c
    WHERE {child_key} IS NOT NULL
      AND NOT EXISTS (FROM {parent} AS p WHERE p.{parent_key} = c.{child_key})
    GROUP BY ALL
    """ for name, (child, child_key, parent, parent_key) in _FOREIGN_KEYS.items())


def comment_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comment rows whose parent is not in the feed, such as replies to a deleted comment."""
    feed = read_table(spark, data_dir, "community_feed")
    return ForeignKey(feed, "parent_id", feed, "item_id").orphans()


COMMENT_ORPHAN_ROWS_SQL = """
SELECT * FROM community_feed AS c
WHERE parent_id IS NOT NULL AND NOT EXISTS (FROM community_feed AS p WHERE p.item_id = c.parent_id)
"""
