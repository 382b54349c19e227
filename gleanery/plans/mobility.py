"""Queries for taxi trips and public transport flows."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import taxi, transit
from gleanery.plans.sql_parts import not_nan_sql
from gleanery.session import configure_session
from gleanery.sources.files import has_line_breaks
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table, table_path
from gleanery.streaming.aggregates import (
    start_daily_taxi_totals,
    read_daily_taxi_totals,
)
from gleanery.streaming.files import replay_table

_AIRPORT = "하늘공항"

_TRIPS_SQL = f"""
WITH filled AS (FROM taxi_trips WHERE COLUMNS(*) IS NOT NULL),
     complete AS (FROM filled WHERE COLUMNS('distance|amount|charge|fee')::TEXT NOT LIKE '%nan'),
     paid AS (FROM filled WHERE {not_nan_sql("total_amount")} > 0)
"""


def taxi_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and distance by drop-off day, excluding trips with missing values."""
    return taxi.TaxiReport(spark, table_path(data_dir, "taxi_trips")).days()


TAXI_DAILY_REPORT_SQL = f"""{_TRIPS_SQL}
SELECT dropoff_ts::DATE AS trip_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       sum(trip_distance) AS total_distance
FROM complete GROUP BY trip_date
"""


def taxi_paid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by drop-off day, excluding incomplete, free and refunded trips."""
    report = taxi.TaxiReport(spark, table_path(data_dir, "taxi_trips"), taxi.is_paid)
    return report.days().drop("total_distance")


TAXI_PAID_REPORT_SQL = f"""{_TRIPS_SQL}
SELECT dropoff_ts::DATE AS trip_date, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM paid GROUP BY trip_date
"""


def taxi_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, mean distance and daily means over 30 days, for complete and for paid trips."""
    trip_filters = {"complete": taxi.is_complete, "paid": taxi.is_paid}
    return taxi.compute_trip_totals(
        read_table(spark, data_dir, "taxi_trips"), trip_filters, days=30
    )


TAXI_TRIP_TOTALS_SQL = _TRIPS_SQL + "UNION ALL".join(f"""
    SELECT '{basis}' AS basis, count(*) AS trip_count, sum(total_amount) AS total_revenue,
           avg({not_nan_sql("trip_distance")}) AS mean_distance,
           trip_count / 30 AS trips_per_day, total_revenue / 30 AS revenue_per_day,
           count(DISTINCT dropoff_ts::DATE) AS days_seen
    FROM {basis}
    """ for basis in ("complete", "paid"))


def taxi_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drop-off zone's share of the passengers from each pick-up zone."""
    return taxi.compute_zone_shares(read_table(spark, data_dir, "taxi_trips"))


TAXI_ZONE_SHARES_SQL = """
SELECT pickup_zone, dropoff_zone, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passengers,
       (sum(passengers) OVER (PARTITION BY pickup_zone))::BIGINT AS origin_total,
       passengers / nullif(origin_total, 0) AS share
FROM taxi_trips WHERE pickup_zone IS NOT NULL AND passenger_count IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
"""


def stream_taxi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a file stream and return the incrementally updated daily totals."""
    scratch_dir = create_scratch_dir(spark, "taxi")
    trips_df = read_table(spark, data_dir, "taxi_trips", spread=True)
    start_daily_taxi_totals(
        spark, replay_table(trips_df, f"{scratch_dir}/landing"), scratch_dir
    ).awaitTermination()
    return read_daily_taxi_totals(spark, scratch_dir)


STREAM_TAXI_DAILY_SQL = TAXI_DAILY_REPORT_SQL


def transit_destination_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 flows to the airport by share of origin passengers, read via EUC-KR CSV."""
    csv_path = f"{create_scratch_dir(spark, 'flows')}/csv"
    source_df = read_table(configure_session(spark), data_dir, "transit_flows")
    transit.write_flows(source_df, csv_path)
    flows_df = transit.read_flows(
        spark, csv_path, line_breaks=has_line_breaks(source_df)
    )
    return transit.get_top_destination_shares(flows_df, _AIRPORT)


TRANSIT_DESTINATION_SHARE_SQL = f"""
WITH flows AS (
    SELECT *, (sum(passengers) OVER (PARTITION BY origin))::BIGINT AS origin_total,
           passengers / nullif(origin_total, 0) AS share
    FROM transit_flows WHERE origin <> ''
)
SELECT (row_number() OVER (ORDER BY share DESC NULLS LAST, origin, passengers DESC NULLS LAST))::INT
           AS pos,
       origin, passengers, origin_total, share
FROM flows WHERE destination = '{_AIRPORT}' QUALIFY pos <= 20
"""


def transit_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flows to the airport by passengers, descending, with each origin district's total."""
    return transit.rank_destination_flows(
        read_table(spark, data_dir, "transit_flows"), _AIRPORT
    )


TRANSIT_DESTINATION_FLOWS_SQL = f"""
SELECT row_number() OVER (ORDER BY passengers DESC, origin, origin_district, service_day) AS pos,
       service_day, origin_district, origin, passengers,
       CASE WHEN origin_district IS NOT NULL
            THEN coalesce(sum(passengers) OVER (PARTITION BY origin_district), 0)::BIGINT
       END AS district_total
FROM transit_flows WHERE destination = '{_AIRPORT}'
"""
