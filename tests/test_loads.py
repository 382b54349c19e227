"""Tests for the write, overwrite, skip and logging behaviour of the load jobs."""

import json

import pytest
from pyspark.sql.functions import col, lit

from gleanery.jobs import extract, fetches, gdp, indicators
from gleanery.jobs.community import FEED_SCHEMA, PostStore
from gleanery.jobs.extract import ExtractJob
from gleanery.jobs.stage_log import (
    StageLog,
    get_latest_fetches,
    compute_stage_statistics,
)
from gleanery.operators.apply import apply_to_groups
from gleanery.sources.catalog import unique_name
from gleanery.sources.files import write_csv
from gleanery.sources.stores import BatchLog
from tests.samples import (
    FETCH_SCHEMA,
    country,
    make_feed_item,
    make_fetch,
    make_html_table,
)
from tests.support import fail_once, read_output_lines, create_df, collect_sorted_tuples

VALUES = {f"C{n}": value for n, value in enumerate([10, 9, 8, 7, 6, 6, 1])}


@pytest.fixture
def countries(spark):
    return create_df(spark, indicators.COUNTRY_SCHEMA, map(country, VALUES))


@pytest.fixture
def series_fetches(spark):
    series_by_country = {
        code: {"2024": value, "2023": 1.005} for code, value in VALUES.items()
    }
    rows = [
        make_fetch(1, "series", json.dumps({"values": {"OUT": series_by_country}})),
        make_fetch(2, "series", None, status=304),
        make_fetch(3, "series", "<p>Maintenance", url="down"),
    ]
    return create_df(spark, FETCH_SCHEMA, rows)


def test_load_indicators_overwrites_tables(spark, tmp_path, series_fetches, countries):
    csv_path = str(tmp_path / "csv")
    output_path = str(tmp_path / "out")
    table_prefix = unique_name("test")
    write_csv(countries, csv_path)
    for year, expected in ((2024, (6, 7.67)), (2023, (7, 1.01))):
        result = indicators.load_indicators(
            series_fetches, csv_path, output_path, year, ["region"], table_prefix
        )
        assert collect_sorted_tuples(result.report, "country_count", "mean_value") == [
            expected
        ]
    assert spark.table(f"{table_prefix}_series").count() == 14
    assert set(
        collect_sorted_tuples(result.countries.read(), "alpha_2", "country_code")
    ) == {("NA", "004")}
    assert collect_sorted_tuples(result.skipped_documents) == [("down", 3)]
    stage_stats_df = compute_stage_statistics(
        StageLog(spark, f"{output_path}/log").read()
    )
    assert collect_sorted_tuples(
        stage_stats_df, "stage", "starts", "ends", "unfinished"
    ) == [(stage, 2, 2, 0) for stage in ("extract", "load", "report")]


def test_load_indicators_parses_documents_once(
    spark, tmp_path, series_fetches, countries, monkeypatch
):
    original_parse = indicators.parse_document
    calls = []
    monkeypatch.setattr(
        indicators,
        "parse_document",
        lambda text: calls.append(1) or original_parse(text),
    )
    write_csv(countries, f"{tmp_path}/csv")
    args = f"{tmp_path}/csv", f"{tmp_path}/out", 2024
    indicators.load_indicators(series_fetches, *args, table_prefix=unique_name("test"))
    assert len(calls) == 1


def test_apply_to_groups_allows_any_number_of_output_rows_per_group(spark):
    df = create_df(spark, "key int, value int", [(key, 7) for key in range(3)])
    result_df = apply_to_groups(
        df, ["key"], lambda pdf: pdf.loc[[0] * pdf["key"][0]], "value int"
    )
    assert collect_sorted_tuples(result_df) == [(1, 7), (2, 7), (2, 7)]


def test_extract_job_logs_each_fetch_once_with_url(spark, tmp_path):
    rows = [
        make_fetch(1, "gdp", "é", url="a,b"),
        make_fetch(2, "gdp", None, url="a,b", status=304),
    ]
    rows.append(make_fetch(3, "series", None, status=None))
    for batch in (rows[:1], rows, rows):
        requests_df = ExtractJob(spark, str(tmp_path)).refresh(
            create_df(spark, FETCH_SCHEMA, batch)
        )
    assert collect_sorted_tuples(requests_df) == [
        ("a,b", 2, "Sat, 08 Mar 2025 16:52:00 GMT", 1, 1),
        ("series", 0, None, None, None),
    ]
    log_lines = collect_sorted_tuples(
        ExtractJob(spark, str(tmp_path)).log.read(), "line_id", "line"
    )
    assert [line.removeprefix("2025-March-09-01-") for _, line in log_lines] == [
        "51-00,extract,start",
        "51-00,extract,end,0:00:00,a,b",
        "52-00,extract,start",
        "52-00,extract,end,0:00:00,a,b",
        "53-00,extract,start",
    ]


def test_late_fetch_keeps_newer_document_and_log_is_parsed_incrementally(
    spark, tmp_path, monkeypatch
):
    original_parse = extract.parse_log
    parsed_line_counts = []
    monkeypatch.setattr(
        extract,
        "parse_log",
        lambda log_df: parsed_line_counts.append(log_df.count())
        or original_parse(log_df),
    )
    job = ExtractJob(spark, str(tmp_path))
    job.refresh(
        create_df(
            spark,
            FETCH_SCHEMA,
            [make_fetch(5, "gdp", "newer"), make_fetch(6, "series", "{}")],
        )
    )
    late_df = create_df(spark, FETCH_SCHEMA, [make_fetch(1, "gdp", "older")])
    requests_df = job.refresh(late_df.withColumn("taken_seconds", lit(3661.25)))
    assert collect_sorted_tuples(requests_df, "logged_fetches", "saved_fetch_id") == [
        (1, 6),
        (2, 5),
    ]
    assert collect_sorted_tuples(job.documents.read(), "body") == [("newer",), ("{}",)]
    assert collect_sorted_tuples(job.log.read(), "line_id", "line")[-1][1].endswith(
        ",end,1:01:01.250000,gdp"
    )
    assert parsed_line_counts == [4, 2]


def test_extract_job_logs_and_counts_exactly_once_across_failures(
    spark, tmp_path, monkeypatch
):
    job = ExtractJob(spark, str(tmp_path))
    fetches_df = create_df(spark, FETCH_SCHEMA, [make_fetch(1, "gdp", "a")])
    for fail_after_write in (False, True):
        with fail_once(monkeypatch, BatchLog, "write", afterwards=fail_after_write):
            job.refresh(fetches_df)
    assert collect_sorted_tuples(
        job.refresh(fetches_df), "logged_fetches", "saved_fetch_id"
    ) == [(1, 1)]
    assert job.log.read().count() == 2


def test_indicator_reports_accept_custom_years_groups_and_selection_function(
    series_fetches, countries
):
    series_df = indicators.flatten_series(
        indicators.get_series_documents(series_fetches)
    )
    assert collect_sorted_tuples(indicators.pivot_by_year(series_df, [1999, 2023]))[0][
        2:
    ] == ("C0", None, 1.005)
    for select_fn, expected in (
        (None, (5, 5.6)),
        (lambda pdf: pdf.nlargest(2, "value"), (2, 9.5)),
    ):
        means_df = indicators.compute_custom_means(
            series_df, countries, 2024, "region", select_fn
        )
        assert collect_sorted_tuples(means_df, "country_count", "mean_value") == [
            expected
        ]
    means_df = indicators.compute_requested_means(
        series_df, countries, 2024, "sub_region", ["North", "' OR 1"]
    )
    assert collect_sorted_tuples(means_df, "sub_region", "mean_value") == [
        ("' OR 1", None),
        ("North", 7.67),
    ]
    with pytest.raises(ValueError, match="level"):
        indicators.compute_requested_means(
            series_df, countries, 2024, "region --", ["North"]
        )


def test_load_gdp_overwrites_records_and_reports_pages_without_table(spark, tmp_path):
    rows = [
        make_fetch(1, "gdp", make_html_table(["World"], ["Alba[a]", "1,015", "2021"])),
        make_fetch(2, "gdp", None, status=304),
        make_fetch(3, "regions", "<p>Maintenance"),
    ]
    for _ in range(2):
        result = gdp.load_gdp(create_df(spark, FETCH_SCHEMA, rows), str(tmp_path))
    (record,) = map(json.loads, read_output_lines(tmp_path / "countries"))
    expected = {
        "url": "gdp",
        "row_no": 1,
        "subregion": None,
        "country": "Alba",
        "fund_value": 1.01,
    }
    assert expected.items() <= record.items()
    assert collect_sorted_tuples(result.skipped_pages, "kind", "fetch_id") == [
        ("regions", 3)
    ]
    assert collect_sorted_tuples(result.unmatched_names) == [("Alba", "gdp_only", 1)]


def test_failed_stage_is_logged_as_unfinished(spark, tmp_path):
    log = StageLog(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), log.stage("load"):
        raise ZeroDivisionError
    with log.stage("load", url="https://source.example/a,b"):
        pass
    assert collect_sorted_tuples(get_latest_fetches(log.read()), "url") == [
        ("https://source.example/a,b",)
    ]
    ((*counts, median_seconds),) = collect_sorted_tuples(
        compute_stage_statistics(log.read()),
        "starts",
        "ends",
        "unfinished",
        "median_seconds",
    )
    assert counts == [2, 1, 1] and 0 <= median_seconds < 1


def test_http_304_resolves_to_last_successful_body_even_after_error(spark):
    responses = [(304, None), (200, "a"), (500, "error page"), (304, None)]
    rows = [
        make_fetch(n, "gdp", body, status=status)
        for n, (status, body) in enumerate(responses)
    ]
    resolved_df = fetches.resolve_fetch_bodies(
        create_df(spark, FETCH_SCHEMA, rows), col("body")
    )
    assert collect_sorted_tuples(resolved_df, "fetch_id", "document") == [
        (0, None),
        (1, "a"),
        (2, None),
        (3, "a"),
    ]


def test_collect_addresses_stores_only_new_matches_of_custom_pattern(spark, tmp_path):
    rows = [make_fetch(1, "addresses", "a1 a1"), make_fetch(2, "addresses", "a1 b2")]
    for batch in (rows[:1], rows, rows):
        fetches_df = create_df(spark, FETCH_SCHEMA, batch)
        addresses_df = fetches.collect_addresses(fetches_df, str(tmp_path), r"\w\d")
    assert collect_sorted_tuples(addresses_df) == [("a1", 1, 2), ("b2", 2, 1)]


def test_post_store_add_is_idempotent(spark, tmp_path):
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        [make_feed_item(2, "p", title="later"), make_feed_item(1, "p")],
    )
    for run_id in ("first", "second"):
        PostStore(spark, str(tmp_path)).add(feed_df, run_id)
    (record,) = map(json.loads, read_output_lines(tmp_path / "records"))
    assert (record["id"], record["title"], record["month"]) == ("p", None, "2023-11")
    assert collect_sorted_tuples(
        PostStore(spark, str(tmp_path)).monthly_counts("second")
    ) == [("c", "2023-11", 1, 0, 1)]
