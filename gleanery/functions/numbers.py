"""Parse numbers from scraped text. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnan,
    lit,
    map_from_arrays,
    regexp_extract,
    rint,
    rpad,
    try_element_at,
    when,
)

from gleanery.functions.text import full_match_or_null, trim

_DECIMAL_PATTERN = r"([0-9]+)(?:\.([0-9]+))?"

# Base-10 exponent for each abbreviated count suffix.
_SUFFIX_EXPONENTS = {"": 0, "k": 3, "M": 6, "G": 9}


def nan_to_null(number: Column) -> Column:
    """Replace NaN, which Spark sorts above every other number, with null."""
    return when(~isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    value = number.cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string consisting only of ASCII digits."""
    return full_match_or_null(text, "[0-9]+").try_cast(data_type)


def signed_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint, ignoring surrounding whitespace."""
    return full_match_or_null(trim(text), "[+-]?[0-9]+").try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double."""
    return full_match_or_null(text, _DECIMAL_PATTERN).try_cast("double")


def parse_abbreviated_count(text: Column) -> Column:
    """Parse a count such as ``987`` or ``32.3 k``, truncating to an integer.

    The decimal point is shifted in the string because 32.3 * 1000 < 32300 in floating point.
    """
    integer_part, fraction, suffix = (
        regexp_extract(text, rf"\A{_DECIMAL_PATTERN}(?: (\w))?\z", group)
        for group in (1, 2, 3)
    )
    exponents = map_from_arrays(
        lit(list(_SUFFIX_EXPONENTS)), lit(list(_SUFFIX_EXPONENTS.values()))
    )
    scaled = concat(
        integer_part, rpad(fraction, try_element_at(exponents, suffix), lit("0"))
    )
    return when(integer_part != "", scaled.try_cast("bigint"))


def round_to_hundredths(number: Column) -> Column:
    """Round to two decimal places like NumPy: scale in floating point, then round half to even."""
    return rint(number * 100) / 100
