"""Parse JSON documents as variants, which preserve value types and tolerate unexpected fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from gleanery.functions.text import trim

_END_SENTINEL = "end of document 5f0c"


def parse_document(text: Column) -> Column:
    """Parse text containing exactly one JSON value; return null otherwise.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be a sentinel.
    For duplicate keys the last value wins, provided the session is configured (see ``session``).
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))

    # Bind the result to a lambda variable so it is parsed once despite being referenced twice.
    return transform(array(wrapped), unwrap)[0]


def strip_json_fence(text: Column) -> Column:
    """Trim the text and remove an enclosing Markdown ``json`` code fence."""
    return trim(regexp_replace(trim(text), r"(?s)\A```json(.*)```\z", "$1"))


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; return null otherwise."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_number(value: Column) -> Column:
    """Cast a JSON number variant to double. Other values, like ``"12"`` or ``true``, yield null."""
    is_number = schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))
