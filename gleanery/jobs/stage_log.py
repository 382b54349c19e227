"""Write timing logs for load jobs and query them for slow, unfinished and recent stages.

A log is headerless CSV, ``time,stage,start`` or ``time,stage,end,taken[,url]``. As a DataFrame it
has the columns ``line_id`` (append order), ``log_name`` and ``line``.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    regexp_extract,
    split,
    struct,
    when,
)

from gleanery.functions.times import (
    LOCAL_UTC_OFFSET,
    MONTH_NAMES,
    parse_duration,
    format_http_date,
    parse_month_name_timestamp,
)
from gleanery.operators.ordered import MIN, exact_quantiles, with_running_aggregate
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.relational import with_column_evaluated_once
from gleanery.sources.files import read_ordered_lines, read_text
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize

LOG_FIELDS = ("time", "stage", "status", "taken", "url")

_logger = logging.getLogger(__name__)


class StageLog:
    """A job's timing log. Each line is its own file, as object stores do not support appends."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @contextmanager
    def stage(self, name: str, url: str | None = None) -> Iterator[None]:
        """Log the block's start and, unless it raises, its end, duration and fetched ``url``."""
        self._append(name, "start")
        start_time = time.monotonic()
        yield
        minutes, seconds = divmod(time.monotonic() - start_time, 60)
        duration = f"{minutes // 60:.0f}:{minutes % 60:02.0f}:{seconds:09.6f}"
        self._append(name, "end", f"{duration},{url}" if url else duration)

    def read(self) -> DataFrame:
        return read_text(self._folder.spark, self._folder.path).select(
            regexp_extract("path", r"([0-9]+)\.csv$", 1)
            .cast("bigint")
            .alias("line_id"),
            lit(self._folder.path).alias("log_name"),
            col("text").alias("line"),
        )

    def _append(self, *fields: str) -> None:
        now = datetime.now(timezone(LOCAL_UTC_OFFSET))
        line = ",".join(
            [f"{now:%Y}-{MONTH_NAMES[now.month - 1]}-{now:%d-%H-%M-%S}", *fields]
        )
        _logger.info(line)
        self._folder.create_file(f"{time.time_ns()}.csv", line + "\n")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read logs written by other programs, treating each file as one log."""
    return read_ordered_lines(spark, path).toDF("log_name", "line_id", "line")


def parse_log(log: DataFrame) -> DataFrame:
    """Parse lines as headerless, unquoted CSV, keeping those that start with a valid timestamp.

    Missing fields are null, and any extra commas become part of the URL.
    """
    split_lines = with_column_evaluated_once(
        log, "line", split("line", ",", len(LOG_FIELDS))
    )
    fields = split_lines.withColumns(
        {name: get("line", index) for index, name in enumerate(LOG_FIELDS)}
    )
    parsed = with_column_evaluated_once(
        fields.drop("line"), "time", parse_month_name_timestamp(col("time"))
    )
    return parsed.filter(col("time").isNotNull())


def compute_stage_statistics(log: DataFrame) -> DataFrame:
    """Summarize each stage: starts, ends, durations and starts not ended by the next line."""
    is_start = col("status") == "start"
    is_end = col("status") == "end"
    seconds = when(is_end, parse_duration(col("taken"))).alias("seconds")
    valid = parse_log(log).filter((col("stage") != "") & (is_start | is_end))
    lines = materialize(valid.select("line_id", "log_name", "stage", "status", seconds))
    with_next_line = with_running_aggregate(
        lines,
        "next",
        MIN,
        struct("line_id", "stage", "status"),
        keys=["log_name"],
        order=["line_id"],
        descending=["line_id"],
        include_current=False,
    )
    is_finished = col("next.stage").eqNullSafe(col("stage")) & (
        col("next.status") == "end"
    )
    stats = with_next_line.groupBy("stage").agg(
        count_if(is_start).alias("starts"),
        count_if(is_end).alias("ends"),
        count_if(is_start & ~is_finished).alias("unfinished"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_quantiles(lines, "stage", "seconds", {"median_seconds": 0.5})
    return stats.join(medians, "stage", "left").select(
        "stage",
        "starts",
        "ends",
        "unfinished",
        "min_seconds",
        "median_seconds",
        "max_seconds",
    )


def get_latest_fetches(log: DataFrame) -> DataFrame:
    """Return the latest log line per URL, with its time as the next If-Modified-Since date."""
    fetches = parse_log(log).filter(col("url") != "")
    lines = fetches.select("url", "line_id", col("time").alias("logged_at"))
    modified_since = format_request_date(col("logged_at"))
    return latest_per_key(lines, ["url"], ["line_id"]).withColumn(
        "if_modified_since", modified_since
    )


def format_request_date(logged_at: Column) -> Column:
    """Format a local log timestamp as the HTTP date for a conditional request."""
    return format_http_date(logged_at - LOCAL_UTC_OFFSET)
