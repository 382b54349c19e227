"""Timezone-naive date and time expressions, independent of the session time zone and locale."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat_ws,
    date_from_unix_date,
    day,
    dayname,
    element_at,
    floor,
    format_string,
    greatest,
    hour,
    lit,
    minute,
    monthname,
    regexp_extract,
    rint,
    second,
    split_part,
    substring,
    substring_index,
    timestamp_add,
    translate,
    when,
    year,
)

from gleanery.functions.text import full_match_or_null

# Forum, fetch and log timestamps are recorded in Korea Standard Time.
LOCAL_UTC_OFFSET = timedelta(hours=9)

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_SECONDS_PER_DAY = 86_400
_EPOCH_OF_YEAR_10000 = 253_402_300_800


def exact_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid timestamps."""
    return full_match_or_null(text, f"(?!0000){_TIMESTAMP_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def extract_first_timestamp(text: Column) -> Column:
    """Extract and parse the first ``yyyy-MM-dd HH:mm:ss`` timestamp in the text."""
    return exact_time(regexp_extract(text, _TIMESTAMP_PATTERN, 0))


def parse_month_name_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``2025-February-03-13-05-06``."""
    month_name = substring_index(substring_index(text, "-", 2), "-", -1)
    month = array_position(lit(MONTH_NAMES), month_name)
    date_str = concat_ws("-", substring(text, 1, 4), month, substring(text, -11, 2))
    time_str = translate(substring(text, -8, 8), "-", ":")
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[A-Za-z]+(?:-[0-9]{2}){4}\z")
    return when(
        is_well_formed, concat_ws(" ", date_str, time_str).try_cast("timestamp_ntz")
    )


def format_month_name_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the form accepted by ``parse_month_name_timestamp``."""
    date = timestamp.cast("date")
    month_name = element_at(lit(MONTH_NAMES), F.month(date))
    time_parts = (hour(timestamp), minute(timestamp), second(timestamp))
    return format_string(
        "%04d-%s-%02d-%02d-%02d-%02d", year(date), month_name, day(date), *time_parts
    )


def parse_duration(text: Column) -> Column:
    """Parse an ``H:MM:SS`` duration, with optional fractional seconds, into seconds."""
    hours, minutes, seconds = (
        split_part(text, lit(":"), lit(position)).try_cast("double")
        for position in (1, 2, 3)
    )
    is_well_formed = text.rlike(r"\A[0-9]+:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z")
    return when(is_well_formed, hours * 3600 + minutes * 60 + seconds)


def format_duration(seconds: Column) -> Column:
    """Format seconds in the form accepted by ``parse_duration``, with microseconds if nonzero."""
    micros = greatest(rint(seconds * 1e6).try_cast("bigint"), lit(0))
    whole_seconds = call_function("div", micros, lit(10**6))
    fraction = micros % 10**6
    time_parts = (
        floor(whole_seconds / 3600),
        floor(whole_seconds / 60) % 60,
        whole_seconds % 60,
    )
    hms = format_string("%d:%02d:%02d", *time_parts)
    return when(fraction > 0, format_string("%s.%06d", hms, fraction)).otherwise(hms)


def format_http_date(utc_timestamp: Column) -> Column:
    """Format a UTC timestamp as an HTTP date, such as ``Mon, 03 Feb 2025 04:05:06 GMT``."""
    date = utc_timestamp.cast("date")
    date_parts = (dayname(date), day(date), monthname(date), year(date))
    time_parts = (hour(utc_timestamp), minute(utc_timestamp), second(utc_timestamp))
    text = format_string(
        "%s, %02d %s %04d %02d:%02d:%02d GMT", *date_parts, *time_parts
    )
    return when(utc_timestamp.isNotNull(), text)


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; return null for NaN or years outside 1970 to 9999."""
    days = floor(floor(seconds) / _SECONDS_PER_DAY).cast("int")
    return when(
        (seconds >= 0) & (seconds < _EPOCH_OF_YEAR_10000), date_from_unix_date(days)
    )


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def window_start(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to the start of its tumbling window of ``minutes``, aligned to midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)
