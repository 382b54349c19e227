"""Data profiling queries for the taxi trips table."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.profile import TableProfile
from gleanery.operators import profiling
from gleanery.sources.files import has_line_breaks, write_csv
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table

_MEASURES = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]
_CATEGORIES = [
    "vendor_code",
    "passenger_count",
    "rate_code",
    "store_and_fwd_flag",
    "payment_type",
]

_VALUES_SQL = f"""
WITH trips AS (
    SELECT [CASE WHEN isfinite(v) THEN v END FOR v IN [{", ".join(_MEASURES)}]] AS measures
    FROM taxi_trips
    UNION ALL SELECT [NULL FOR name IN {_MEASURES}]
),
stacked AS (SELECT unnest({_MEASURES}) AS column_name, unnest(measures) AS x, measures FROM trips)
"""


def trip_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from CSV and report each column's inferred type and non-null count."""
    path = f"{create_scratch_dir(spark, 'trips')}/csv"
    write_csv(read_table(spark, data_dir, "taxi_trips", spread=True), path)
    line_breaks = has_line_breaks(read_table(spark, data_dir, "taxi_trips"))
    return TableProfile.from_csv(spark, path, line_breaks=line_breaks).columns()


def trip_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return profiling.describe(read_table(spark, data_dir, "taxi_trips"), _MEASURES)


TRIP_DESCRIBE_SQL = f"""{_VALUES_SQL}
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM stacked GROUP BY column_name
"""


def trip_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's quartiles in a single pass, with a rank error of at most 0.05%."""
    return profiling.approximate_percentiles(
        read_table(spark, data_dir, "taxi_trips"), _MEASURES
    )


def trip_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value in the categorical columns, ranked by descending frequency."""
    return profiling.value_counts(
        read_table(spark, data_dir, "taxi_trips"), _CATEGORIES
    )


TRIP_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INT AS pos
FROM (
    UNPIVOT (SELECT COLUMNS({_CATEGORIES})::VARCHAR FROM taxi_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
GROUP BY column_name, value
"""


def trip_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each observed combination of rate code and payment type."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return profiling.crosstab(trips, ["rate_code", "payment_type"])


TRIP_CROSSTAB_SQL = """
SELECT rate_code, payment_type, count(*) AS row_count FROM taxi_trips
WHERE rate_code IS NOT NULL AND payment_type IS NOT NULL GROUP BY ALL
"""


def trip_pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by passenger count, pivoting payment types 1 to 4 into columns."""
    pivot_columns = {
        payment_type: f"payment_{payment_type}" for payment_type in (1, 2, 3, 4)
    }
    trips = read_table(spark, data_dir, "taxi_trips")
    return profiling.pivot_counts(
        trips, "passenger_count", "payment_type", pivot_columns
    )


TRIP_PIVOT_COUNTS_SQL = """
SELECT passenger_count,
       nullif(count(*) FILTER (payment_type = 1), 0) AS payment_1,
       nullif(count(*) FILTER (payment_type = 2), 0) AS payment_2,
       nullif(count(*) FILTER (payment_type = 3), 0) AS payment_3,
       nullif(count(*) FILTER (payment_type = 4), 0) AS payment_4
FROM taxi_trips WHERE passenger_count IS NOT NULL AND payment_type BETWEEN 1 AND 4
GROUP BY passenger_count
"""


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure."""
    return profiling.histograms(read_table(spark, data_dir, "taxi_trips"), _MEASURES)


TRIP_HISTOGRAMS_SQL = f"""{_VALUES_SQL},
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(10))::INT AS bin
    FROM stacked WHERE x IS NOT NULL GROUP BY column_name
),
bins AS (
    SELECT column_name, bin, lo + bin * ((hi - lo) / 10) AS bin_low,
           if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS bin_high
    FROM ranges
)
SELECT bins.*, count(*) FILTER (x >= bin_low AND (x < bin_high OR bin = 9)) AS row_count
FROM bins JOIN stacked USING (column_name) GROUP BY ALL
"""


def trip_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of trip distance and tip, in bins of half a mile by one dollar."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return profiling.scatter_grid(trips, "trip_distance", "tip_amount", 0.5, 1.0)


TRIP_SCATTER_GRID_SQL = """
SELECT floor(trip_distance * 2) / 2 AS trip_distance_from, floor(tip_amount) AS tip_amount_from,
       count(*) AS row_count
FROM taxi_trips WHERE (trip_distance + tip_amount)::TEXT NOT SIMILAR TO '-?(nan|inf)' GROUP BY ALL
"""


def trip_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, using pairwise-complete rows."""
    trips = read_table(spark, data_dir, "taxi_trips", spread=True)
    return profiling.correlation_matrix(trips, _MEASURES)


TRIP_CORRELATION_MATRIX_SQL = f"""{_VALUES_SQL},
pairs AS (
    SELECT column_name AS column_a, unnest({_MEASURES}) AS column_b, x, unnest(measures) AS y
    FROM stacked
)
SELECT column_a, column_b, count(x + y) AS pair_count,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
            THEN corr(x, y) END AS correlation
FROM pairs GROUP BY column_a, column_b
"""


def trip_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by absolute correlation with the tip amount."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return profiling.target_correlations(trips, _MEASURES, "tip_amount")


TRIP_TARGET_CORRELATION_SQL = f"""
SELECT column_a AS column_name, pair_count, correlation,
       (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a))::INT AS pos
FROM ({TRIP_CORRELATION_MATRIX_SQL}) WHERE column_b = 'tip_amount' AND column_a <> column_b
"""
