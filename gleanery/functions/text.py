"""Column expressions for cleaning, matching and tokenizing text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    url_encode,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only strips ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex property. An explicit character class would be ten times slower.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# The ASCII file, group, record and unit separators, as a regex character class range.
CONTROL_SEPARATORS = r"\x1c-\x1f"

# Replacements that convert the form encoding of Spark's url_encode to percent-encoding.
_FORM_TO_PERCENT_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def squeeze(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " "))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def ilike_ascii(text: Column, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern, ignoring case for ASCII letters only."""
    case_mapping = (string.ascii_uppercase, string.ascii_lowercase)
    return translate(text, *case_mapping).like(
        pattern.translate(str.maketrans(*case_mapping))
    )


def strip_footnotes(text: Column) -> Column:
    """Remove bracketed footnote markers such as ``[n 2]``, then trim."""
    return trim(regexp_replace(text, r"\[[^\]]*\]", ""))


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte as ``%XX``, except ASCII letters, digits and ``_.-~/``."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT_ENCODING.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def extract_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokenize_on_whitespace(text: Column, extra_separators: str = "") -> Column:
    """Split on whitespace and any extra separators, preserving case and punctuation."""
    return extract_all_matches(text, f"[^{_WHITESPACE_PATTERN}{extra_separators}]+")


def tokenize_words(text: Column) -> Column:
    """Extract tokens made of Unicode letters, numbers and underscores."""
    return extract_all_matches(text, r"[\p{L}\p{N}_]+")


def tokenize_hangul(text: Column) -> Column:
    """Extract tokens made of Hangul syllables, ASCII letters and digits."""
    return extract_all_matches(text, "[가-힣A-Za-z0-9]+")


def tokenize_prose(text: Column) -> Column:
    """Extract tokens made of letters, digits, apostrophes and periods, without trailing periods.

    Contractions and hostnames remain single tokens, while sentence-ending periods are dropped.
    """
    return extract_all_matches(
        text, r"(?<![\p{L}\p{Nd}'.])[\p{L}\p{Nd}'.]*[\p{L}\p{Nd}']"
    )
