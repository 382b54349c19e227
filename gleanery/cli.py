"""Run a job or a registered query from the command line. Tables are read from Parquet paths."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import (
    community,
    corpus,
    episodes,
    gdp,
    indicators,
    reviews,
    stage_log,
    taxi,
    transit,
    tweets,
)
from gleanery.jobs.extract import ExtractJob
from gleanery.jobs.forum.archive import (
    DAILY_PARTITION_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    Archive,
)
from gleanery.jobs.forum.consolidate import ConsolidatedTables
from gleanery.jobs.forum.crawl import crawl_keywords
from gleanery.jobs.forum.frontier import compute_crawl_frontier
from gleanery.jobs.forum.monitor import ForumMonitor
from gleanery.jobs.forum.opinion import export_dashboard
from gleanery.jobs.forum.sightings import backfill_keywords
from gleanery.jobs.forum.threads import deduplicate_records
from gleanery.jobs.forum.tracker import Tracker
from gleanery.jobs.profile import TableProfile
from gleanery.plans.registry import all_queries
from gleanery.session import build_session
from gleanery.sources.stores import publish_snapshot
from gleanery.sources.tables import read_parquet
from gleanery.streaming.files import Landing
from gleanery.streaming.forum import start_monitor

_COMMANDS: list[Callable[..., DataFrame | None]] = []


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Register a function as a CLI subcommand. Keyword-only parameters become options."""
    _COMMANDS.append(function)
    return function


@_command
def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Run a registered query on a directory of tables, optionally writing the result to OUTPUT."""
    result_df = all_queries()[name].run(spark, data_dir)
    return publish_snapshot(result_df, f"{output}/{name}") if output else result_df


@_command
def forum_search(
    spark: SparkSession, pages: str, state: str, *, view_threshold: int
) -> None:
    """Upsert the posts from search result pages into the monitor's tracker."""
    ForumMonitor(spark, state).search(
        read_parquet(spark, pages, spread=True), view_threshold
    )


@_command
def forum_detail(spark: SparkSession, pages: str, state: str) -> None:
    """Archive and acknowledge the monitor's pending posts."""
    ForumMonitor(spark, state).detail(read_parquet(spark, pages, spread=True))


@_command
def forum_follow(
    spark: SparkSession,
    landing: str,
    state: str,
    *,
    view_threshold: int,
    interval: str = "",
) -> None:
    """Stream pages from the landing zone into the monitor, triggering once or every INTERVAL."""
    landing_zone = Landing(landing, interval=interval)
    monitor = ForumMonitor(spark, state)
    start_monitor(
        spark, landing_zone, monitor, view_threshold, f"{state}/checkpoint"
    ).awaitTermination()


@_command
def forum_crawl(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Save every post found by a search keyword and show the failed links."""
    return crawl_keywords(read_parquet(spark, pages, spread=True), output).failed_links


@_command
def forum_frontier(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write the crawl frontier: where each search poll stopped and the next page to request."""
    return publish_snapshot(
        compute_crawl_frontier(read_parquet(spark, pages, spread=True)),
        f"{output}/frontier",
    )


@_command
def track(
    spark: SparkSession, sightings: str, state: str, *, view_threshold: int
) -> DataFrame:
    """Upsert post observations into a tracker and show the pending posts."""
    tracker = Tracker(spark, state)
    tracker.upsert(read_parquet(spark, sightings), view_threshold)
    return tracker.pending()


@_command
def post(spark: SparkSession, state: str, url: str, *, status: str = "") -> DataFrame:
    """Show a tracked post, optionally setting its status to STATUS first."""
    tracker = Tracker(spark, state)
    if status:
        tracker.mark(url, status)
    return tracker.look_up(url)


@_command
def backfill(
    spark: SparkSession, threads: str, sightings: str, output: str
) -> DataFrame:
    """Backfill thread records with every search keyword that matched their post and write them."""
    threads_df = read_parquet(spark, threads)
    observations_df = read_parquet(spark, sightings)
    return publish_snapshot(
        backfill_keywords(deduplicate_records(threads_df), observations_df),
        f"{output}/threads",
    )


@_command
def archive(
    spark: SparkSession, threads: str, output: str, *, daily: bool = False
) -> DataFrame:
    """Archive thread records, partitioned by minute or by day, and show the manifest."""
    target = Archive(
        spark, output, DAILY_PARTITION_COLUMNS if daily else MINUTE_PARTITION_COLUMNS
    )
    target.replace(read_parquet(spark, threads))
    return target.manifest()


@_command
def compact(
    spark: SparkSession,
    archived: str,
    *,
    daily: bool = False,
    days: str = "",
    target_mb: int = 128,
) -> DataFrame:
    """Compact an archive, for all days or the comma-separated DAYS, and list superseded paths."""
    target = Archive(
        spark, archived, DAILY_PARTITION_COLUMNS if daily else MINUTE_PARTITION_COLUMNS
    )
    target.compact(days.split(",") if days else None, target_mb << 20)
    print(*target.superseded(), sep="\n")
    return target.files()


@_command
def consolidate(spark: SparkSession, archived: str, output: str) -> DataFrame:
    """Merge newly archived records into one row per post and per comment."""
    tables = ConsolidatedTables(spark, output)
    tables.take_in(Archive(spark, archived))
    return tables.items()


@_command
def dashboard(spark: SparkSession, threads: str, output: str) -> DataFrame:
    """Export the five-minute time series of views, activity and sentiment."""
    return export_dashboard(read_parquet(spark, threads, spread=True), output)


@_command
def extract(spark: SparkSession, fetches: str, state: str) -> DataFrame:
    """Save and log new fetches, and show the If-Modified-Since date for each URL's next request."""
    return ExtractJob(spark, state).refresh(read_parquet(spark, fetches))


@_command
def load_gdp(spark: SparkSession, fetches: str, output: str) -> DataFrame:
    """Load GDP tables from fetched pages and show the report by subregion."""
    return gdp.load_gdp(read_parquet(spark, fetches), output).subregions


@_command
def load_indicators(
    spark: SparkSession,
    fetches: str,
    countries_csv: str,
    output: str,
    *,
    year: int,
    level: str = "",
) -> DataFrame:
    """Load indicator series and countries, and show the top-five means for one or all levels."""
    fetches_df = read_parquet(spark, fetches)
    levels = [level] if level else indicators.LEVELS
    return indicators.load_indicators(
        fetches_df, countries_csv, output, year, levels
    ).report


@_command
def stage_times(spark: SparkSession, log_files: str) -> DataFrame:
    """Show run counts, unfinished runs and durations per stage from timing logs."""
    return stage_log.compute_stage_statistics(
        stage_log.read_log_files(spark, log_files)
    )


@_command
def taxi_report(
    spark: SparkSession, trips: str, output: str, *, paid: bool = False
) -> DataFrame:
    """Write daily metrics for either complete or paid trips and show the totals."""
    report = taxi.TaxiReport(spark, trips, taxi.is_paid if paid else taxi.is_complete)
    publish_snapshot(report.days(), f"{output}/days")
    return publish_snapshot(report.totals(), f"{output}/totals")


@_command
def transit_shares(
    spark: SparkSession, flows_csv: str, destination: str, *, line_breaks: bool = False
) -> DataFrame:
    """Show the top flows to a destination by share of their origin's ridership."""
    flows = transit.read_flows(spark, flows_csv, line_breaks=line_breaks)
    return transit.get_top_destination_shares(flows, destination)


@_command
def transit_flows(
    spark: SparkSession,
    flows_csv: str,
    destination: str,
    output: str,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Write all flows to a destination, ranked by ridership."""
    flows = transit.read_flows(spark, flows_csv, line_breaks=line_breaks)
    return publish_snapshot(
        transit.rank_destination_flows(flows, destination), f"{output}/flows"
    )


@_command
def collect_posts(spark: SparkSession, feed: str, store: str, run: str) -> DataFrame:
    """Append new community posts to a store and show the monthly counts."""
    post_store = community.PostStore(spark, store)
    post_store.add(read_parquet(spark, feed), run)
    return post_store.monthly_counts(run)


@_command
def export_reviews(spark: SparkSession, pages: str, output: str) -> None:
    """Append new course reviews from fetched pages to CSV files."""
    reviews.ReviewExport(spark, output).add_pages(
        read_parquet(spark, pages, spread=True)
    )


@_command
def count_words(spark: SparkSession, texts: str, output: str) -> None:
    """Count the words in text files and write the counts as TSV files to a new directory."""
    corpus.count_words_in_files(spark, texts, output)


@_command
def tweet_terms(
    spark: SparkSession,
    tweets_csv: str,
    word_lists: str,
    output: str,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Write the most frequent terms in negative tweets and in positive tweets."""
    tweets_df = tweets.read_tweets(spark, tweets_csv, line_breaks=line_breaks)
    return publish_snapshot(
        tweets.get_top_terms(tweets_df, read_parquet(spark, word_lists)),
        f"{output}/terms",
    )


@_command
def episode_words(
    spark: SparkSession, json_files: str, word_lists: str, output: str
) -> DataFrame:
    """Write word counts for each episode's strongly positive and strongly negative comments."""
    files = episodes.read_episode_files(spark, json_files)
    word_counts = episodes.count_polarity_words(
        files, read_parquet(spark, word_lists), output
    ).words
    return publish_snapshot(word_counts, f"{output}/words")


@_command
def profile(
    spark: SparkSession, csv: str, output: str, *, line_breaks: bool = True
) -> DataFrame:
    """Write all profiling reports for a CSV table and show the column report."""
    reports = TableProfile.from_csv(spark, csv, line_breaks=line_breaks).reports()
    snapshots = {
        name: publish_snapshot(df, f"{output}/{name}") for name, df in reports.items()
    }
    return snapshots["columns"]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_parameters(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, query_spec in all_queries().items():
            print(f"{name}: {query_spec.summary}")
    elif command is query and args["name"] not in all_queries():
        parser.error(f"unknown query {args['name']!r}; see 'gleanery list'")
    elif (result_df := command(build_session(), **args)) is not None:
        result_df.show(truncate=40)


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            bool_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=bool_action, default=parameter.default)
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=parameter.annotation, required=True)
        else:
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )
