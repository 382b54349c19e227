"""Extract step of the ETL jobs: save documents, log fetches and prepare the next requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from gleanery.functions.times import format_duration, format_month_name_timestamp
from gleanery.jobs.fetches import FETCH_ORDER, is_successful_fetch
from gleanery.jobs.stage_log import parse_log, format_request_date
from gleanery.operators.ordered import with_global_row_number
from gleanery.operators.ranking import latest_per_key
from gleanery.sources import receipts
from gleanery.sources.keyed import KeyedTable
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import BatchLog
from gleanery.sources.tables import conform_to_schema, create_single_row_df

KINDS = ("series", "gdp", "regions")

_FETCH_SCHEMA = """
    url string, http_status int, fetched_at timestamp_ntz, fetch_id bigint, taken_seconds double
"""
_DOCUMENT_SCHEMA = """
    url string, kind string, fetched_at timestamp_ntz, fetch_id bigint, chars bigint, body string
"""
# Each log line is stored with the id and URL of the fetch it refers to.
_LOG_SCHEMA = (
    "line_id bigint, log_name string, line string, fetch_id bigint, fetched_url string"
)
_SUMMARY_SCHEMA = """
    url string, logged_fetches bigint, last_end struct<line_id: bigint, time: timestamp_ntz>
"""
# The summary table keeps receipts (idempotency markers) for logged fetches and for log batches.
_FETCHES, _BATCHES = "fetches", "batches"


class ExtractJob:
    """Maintain the latest document per URL and a log of all fetches under ``path``.

    Each run writes one batch of log lines, reads it back and incrementally merges it into a
    per-URL summary, so the cost of a run does not grow with the size of the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.documents = KeyedTable(
            spark, f"{path}/documents", _DOCUMENT_SCHEMA, ["url"]
        )
        self.log = BatchLog(spark, f"{path}/log", _LOG_SCHEMA)
        self._summary = KeyedTable(spark, f"{path}/summary", _SUMMARY_SCHEMA, ["url"])

    def refresh(self, fetches: DataFrame) -> DataFrame:
        """Ingest the fetches that have not been logged yet and return ``next_requests``.

        Only an HTTP 200 response overwrites a document, and never a newer one. URLs that are null,
        empty or contain line breaks cannot be logged and are skipped. The logged duration is
        ``taken_seconds``, or zero if unknown. A run that fails before writing its log batch is
        redone from the start; one that fails afterwards is completed by the next run.
        """
        last_batch = self.log.last_batch()
        last_line_id = 0
        if last_batch:
            last_batch_lines = self.log.read(last_batch)
            (last_line_id,) = last_batch_lines.agg(F.max("line_id")).first()
            batch_id_df = create_single_row_df(self._spark, batch=last_batch)
            if not self._summary.unseen(batch_id_df, "batch", _BATCHES).isEmpty():
                self._summarize(last_batch, last_batch_lines.select("fetch_id"))

        valid_fetches = fetches.filter(
            col("kind").isin(*KINDS) & col("url").rlike(r"\A[^\r\n]+\z")
        )
        new_fetches = self._summary.unseen(
            conform_to_schema(valid_fetches, _FETCH_SCHEMA), "fetch_id", _FETCHES
        )
        new_fetches = materialize(new_fetches)
        batch = (last_batch or 0) + 1
        if not new_fetches.isEmpty():
            self._save(new_fetches.filter(is_successful_fetch()), fetches)
            self.log.write(_build_log_lines(new_fetches, last_line_id), batch)
            self._summarize(batch, fetches.select("fetch_id"))
        return self.next_requests()

    def next_requests(self) -> DataFrame:
        """Return each URL's completed fetch count, If-Modified-Since date and document metadata."""
        if_modified_since = format_request_date(col("last_end.time")).alias(
            "if_modified_since"
        )
        saved_docs = self.documents.read().select(
            "url",
            col("fetch_id").alias("saved_fetch_id"),
            col("chars").alias("saved_chars"),
        )
        summary = self._summary.read().select(
            "url", "logged_fetches", if_modified_since
        )
        return summary.join(saved_docs, "url", "left")

    def _save(self, successful_fetches: DataFrame, fetches: DataFrame) -> None:
        """Upsert the latest successful fetch per URL if it is newer than the stored document."""
        incoming, existing = (
            df.select(
                "url",
                *FETCH_ORDER,
                lit(df is not successful_fetches).alias("is_stored"),
            )
            for df in (successful_fetches, self.documents.matching(successful_fetches))
        )
        latest = latest_per_key(
            incoming.union(existing), ["url"], [*FETCH_ORDER, "is_stored"]
        )
        ids_to_upsert = materialize(latest.filter(~col("is_stored")).select("fetch_id"))
        updates = fetches.join(ids_to_upsert, "fetch_id", "left_semi").fillna(
            {"body": ""}
        )
        self.documents.upsert(updates.withColumn("chars", length("body")))

    def _summarize(self, batch: int, fetch_ids: DataFrame) -> None:
        is_end = col("status") == "end"
        lines = self.log.read(batch)
        updates = parse_log(lines).select(
            coalesce("url", "fetched_url").alias("url"),
            is_end.cast("bigint").alias("logged_fetches"),
            when(is_end, struct("line_id", "time")).alias("last_end"),
        )
        existing = self._summary.matching(lines.select(col("fetched_url").alias("url")))
        agg_funcs = {"logged_fetches": F.sum, "last_end": F.max}
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        new_receipts = receipts.build_receipts(_FETCHES, fetch_ids)
        new_receipts = new_receipts.union(
            receipts.build_receipts(
                _BATCHES, create_single_row_df(self._spark, batch=batch)
            )
        )
        self._summary.upsert(
            updates.union(existing).groupBy("url").agg(*agg_exprs), new_receipts
        )


def _build_log_lines(fetches: DataFrame, last_line_id: int) -> DataFrame:
    """Build a start line for every fetch, plus an end line with its URL if it got a response."""
    prefix = concat(format_month_name_timestamp(col("fetched_at")), lit(",extract,"))
    duration = format_duration(zeroifnull("taken_seconds"))
    has_response = col("http_status").isNotNull()
    end_line = when(
        has_response, concat(prefix, concat_ws(",", lit("end"), duration, "url"))
    )
    exploded = posexplode(array_compact(array(concat(prefix, lit("start")), end_line)))
    lines = with_global_row_number(fetches, "number", FETCH_ORDER).select(
        "*", exploded.alias("is_end", "line")
    )
    line_id = last_line_id + 2 * col("number") - 1 + col("is_end")
    return lines.withColumns(
        {"line_id": line_id, "log_name": lit("extract"), "fetched_url": col("url")}
    )
