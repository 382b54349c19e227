"""Daily and overall metrics for metered taxi trips."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gleanery.functions.numbers import nan_to_null
from gleanery.sources.tables import read_parquet

TRIP_SCHEMA = """
    vendor_code int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count bigint,
    trip_distance double, rate_code bigint, store_and_fwd_flag string, pickup_zone bigint,
    dropoff_zone bigint, payment_type bigint, fare_amount double, tip_amount double,
    tolls_amount double, improvement_surcharge double, congestion_surcharge double,
    airport_fee double, total_amount double
"""

# Builds the predicate that selects which trips to include.
TripFilter = Callable[[DataFrame], Column]


def is_complete(trips: DataFrame) -> Column:
    """Return a predicate matching trips with no null or NaN values."""
    float_cols = [
        name for name, data_type in trips.dtypes if data_type in ("double", "float")
    ]
    return reduce(and_, (~isnan(name) for name in float_cols), _has_no_nulls(trips))


def is_paid(trips: DataFrame) -> Column:
    """Return a predicate matching trips that have no nulls and were neither free nor refunded."""
    return _has_no_nulls(trips) & (col("total_amount") > 0) & ~isnan("total_amount")


class TaxiReport:
    """Reports on trips stored as Parquet at a local or distributed path."""

    def __init__(
        self, spark: SparkSession, path: str, trip_filter: TripFilter = is_complete
    ):
        self._trips = read_parquet(spark, path)
        self._basis = trip_filter

    def days(self) -> DataFrame:
        """Return the daily metrics, ordered by date."""
        return compute_daily_metrics(self._trips, self._basis).orderBy("trip_date")

    def totals(self, days: int | None = None) -> DataFrame:
        """Return one row with total trips and revenue, mean distance and daily averages."""
        return compute_trip_totals(self._trips, {"all": self._basis}, days).drop(
            "basis"
        )


def compute_daily_metrics(
    trips: DataFrame, trip_filter: TripFilter = is_complete
) -> DataFrame:
    """Aggregate trips, revenue and distance by drop-off date, for batch or streaming input."""
    return (
        trips.filter(trip_filter(trips))
        .groupBy(_trip_date())
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("trip_distance").alias("total_distance"),
        )
    )


def compute_trip_totals(
    trips: DataFrame, filters: Mapping[str, TripFilter], days: int | None = None
) -> DataFrame:
    """Compute one row of totals and means per named filter in a single scan.

    Daily averages divide by ``days`` if given, otherwise by the number of dates with a trip.
    """

    def aggregate_daily(index: int, is_included: Column) -> Column:
        distance = when(is_included, nan_to_null(col("trip_distance")))
        return struct(
            count_if(is_included).alias("trips"),
            F.sum(when(is_included, col("total_amount"))).alias("revenue"),
            F.sum(distance).alias("distance"),
            F.count(distance).alias("distances"),
        ).alias(f"day_{index}")

    def aggregate_overall(index: int, name: str) -> Column:
        day = col(f"day_{index}")
        count = zeroifnull(F.sum(day["trips"]))
        revenue = F.sum(day["revenue"])
        days_seen = count_if(day["trips"] > 0)
        divisor = days_seen if days is None else lit(days)
        return struct(
            lit(name).alias("basis"),
            count.alias("trip_count"),
            revenue.alias("total_revenue"),
            try_divide(F.sum(day["distance"]), F.sum(day["distances"])).alias(
                "mean_distance"
            ),
            try_divide(count, divisor).alias("trips_per_day"),
            try_divide(revenue, divisor).alias("revenue_per_day"),
            days_seen.alias("days_seen"),
        )

    flags = {
        f"_counted_{index}": trip_filter(trips)
        for index, trip_filter in enumerate(filters.values())
    }
    return (
        trips.withColumns(flags)
        .groupBy(_trip_date())
        .agg(*(aggregate_daily(index, col(flag)) for index, flag in enumerate(flags)))
        .agg(
            array(
                *(aggregate_overall(index, name) for index, name in enumerate(filters))
            ).alias("rows")
        )
        .select(inline("rows"))
    )


def compute_zone_shares(trips: DataFrame) -> DataFrame:
    """Compute each drop-off zone's share of the passengers from each pick-up zone."""
    zone_pairs = (
        trips.filter(
            col("pickup_zone").isNotNull() & col("passenger_count").isNotNull()
        )
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
        )
    )
    # Skew is not a concern: after aggregation, each origin has at most one row per drop-off zone.
    origin_total = F.sum("passengers").over(Window.partitionBy("pickup_zone"))
    with_totals = zone_pairs.withColumn("origin_total", origin_total)
    return with_totals.withColumn("share", try_divide("passengers", "origin_total"))


def _has_no_nulls(trips: DataFrame) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in trips.columns))


def _trip_date() -> Column:
    return col("dropoff_ts").cast("date").alias("trip_date")
