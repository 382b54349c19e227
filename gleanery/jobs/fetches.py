"""Process ingested conditional HTTP fetches: 200 returns a body and 304 means it is unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sha2, struct, when

from gleanery.functions.text import extract_all_matches
from gleanery.operators.ordered import MAX, with_running_aggregate
from gleanery.operators.ranking import latest_per_key
from gleanery.session import temporary_settings
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import AppendOnlyTable

OK, NOT_MODIFIED = 200, 304

ADDRESS_PATTERN = r"[0-9]{1,3}(\.[0-9]{1,3}){3}:[0-9]+"
ADDRESS_SCHEMA = "address string, first_fetch_id bigint, mentions bigint"

FETCH_ORDER = ["fetched_at", "fetch_id"]


def is_successful_fetch() -> Column:
    return col("http_status").eqNullSafe(OK)


def filter_successful_fetches(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Return the fetches of the given kinds that have HTTP status 200."""
    return fetches.filter(col("kind").isin(*kinds) & is_successful_fetch())


def get_latest_documents(successful_fetches: DataFrame, per: str = "url") -> DataFrame:
    """Return the latest successfully fetched document for each value of ``per`` (default: URL).

    A later 304 or failed fetch has no body, so the last saved document remains current.
    """
    latest = latest_per_key(successful_fetches, [per], FETCH_ORDER)
    return latest.select("kind", "url", "fetch_id", "body")


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed documents, keeping enough partitions to use every core.

    Adaptive query execution coalesces partitions by size, which would leave too few tasks because
    parsing costs far more than the size of the bodies suggests.
    """
    coalesce_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with temporary_settings(parsed.sparkSession, coalesce_settings):
        return materialize(parsed)


def resolve_fetch_bodies(fetches: DataFrame, document: Column) -> DataFrame:
    """Resolve the effective ``body_fetch_id`` and ``document`` of each fetch.

    A 304 inherits them from the most recent preceding 200 for its URL, even across failures. A
    failed fetch gets nulls. ``document`` is the body or a smaller value derived from it, and is
    evaluated once per body, before any shuffle.
    """
    own_body = when(
        col("http_status") == OK, struct(*FETCH_ORDER, document.alias("document"))
    )
    projected = materialize(
        fetches.select("url", "http_status", *FETCH_ORDER, own_body.alias("own"))
    )
    forward_filled = with_running_aggregate(
        projected, "saved", MAX, col("own"), keys=["url"], order=FETCH_ORDER
    )
    source = when(col("http_status").isin(OK, NOT_MODIFIED), col("saved"))
    return forward_filled.select(
        "fetch_id",
        "url",
        "http_status",
        source["fetch_id"].alias("body_fetch_id"),
        source["document"].alias("document"),
    )


def compute_fetch_fingerprints(fetches: DataFrame) -> DataFrame:
    """Compute the length and SHA-256 of each fetch's resolved body, using ``''`` if it has none."""

    def fingerprint(body: Column) -> Column:
        length = F.length(body).cast("bigint")
        return struct(length.alias("body_chars"), sha2(body, 256).alias("body_sha256"))

    resolved = resolve_fetch_bodies(fetches, fingerprint(coalesce("body", lit(""))))
    filled = resolved.withColumn("document", coalesce("document", fingerprint(lit(""))))
    return filled.select("*", "document.*").drop("document")


def collect_addresses(
    fetches: DataFrame, store_path: str, pattern: str = ADDRESS_PATTERN
) -> DataFrame:
    """Append new matches of ``pattern`` in address lists to a table and return the full table.

    An address keeps the first fetch ID and mention count from the run that first found it.
    """
    addresses = (
        filter_successful_fetches(fetches, "addresses")
        .select(
            "fetch_id",
            explode(extract_all_matches(col("body"), pattern)).alias("address"),
        )
        .groupBy("address")
        .agg(F.min("fetch_id").alias("first_fetch_id"), count("*").alias("mentions"))
    )
    table = AppendOnlyTable(fetches.sparkSession, store_path, ADDRESS_SCHEMA)
    table.append_new(addresses, ["address"])
    return table.read()
