"""Secret detection and redaction using only built-in Spark functions, with no shuffle.

Three regex rules match known secret formats. In addition, any long token that the Markov models
classify as a random string (see ``randomness``) is reported with kind ``random``. UUIDs are also
random but serve as identifiers, so they are reported only when a rule matches them.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gleanery.llm.expressions import let, prefix_scan
from gleanery.llm.randomness import MIN_LENGTH, RandomnessModel

# Secret kind -> (regex, minimum secret length). Each regex must end with its only capture group,
# which captures the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
KINDS = (*RULES, "random")

_LONG_TOKEN_PATTERN = f"([A-Za-z0-9+/_-]{{{MIN_LENGTH},}}={{0,2}})"
_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def find_secrets(
    docs: DataFrame, model: RandomnessModel, *, threshold: float | None = None
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) sorted by start, then by kind.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Matches of the same kind
    are leftmost and non-overlapping; different kinds may overlap. A token is ``random`` if its
    score is at least ``threshold`` (default: the model's threshold) and no rule matched the exact
    same span. Null or empty text has no secrets. Each row is scanned independently of its id.
    """
    return docs.withColumn("secrets", _detect_secrets(col("text"), model, threshold))


def redact(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    threshold: float | None = None,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret in ``text``, or group of overlapping secrets, with ``marker``.

    Null text stays null. Text containing secrets is sliced as UTF-32, which allows constant-time
    indexing, so the run time is linear in the text length regardless of the number of secrets.
    """
    text = col("text")

    def replace_secrets(
        secrets: Column, running_max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(secret: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            segment = concat(slice_text(prev_end, secret.start), lit(marker))
            return when(secret.start >= prev_end, segment)

        suffix = slice_text(array_max(running_max_ends), length(text))
        return concat(array_join(transform(secrets, redact_segment), ""), suffix)

    def redact_text(secrets: Column) -> Column:
        def encode_and_replace(running_max_ends: Column) -> Column:
            return let(
                encode(text, "UTF-32"),
                lambda utf32_bytes: replace_secrets(
                    secrets, running_max_ends, utf32_bytes
                ),
            )

        redacted = let(prefix_scan(secrets["end"], greatest), encode_and_replace)
        return when(size(secrets) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", let(_detect_secrets(text, model, threshold), redact_text)
    )


def _detect_secrets(
    text: Column, model: RandomnessModel, threshold: float | None
) -> Column:
    text = coalesce(text.cast("string"), lit(""))
    min_score = model.threshold if threshold is None else threshold

    def is_random(token: Column) -> Column:
        return let(
            regexp_replace(token, _UUID_PATTERN, ""),
            lambda stripped: (length(stripped) >= MIN_LENGTH)
            & (model.score(stripped) >= min_score),
        )

    def find_spans(pattern: str, predicate: Callable[[Column], Column]) -> Column:
        return F.filter(_matches(text, pattern), lambda match: predicate(match.value))[
            "span"
        ]

    def find_rule_spans(pattern: str, min_length: int) -> Column:
        return find_spans(pattern, lambda value: length(value) >= min_length)

    def append_random_spans(spans_by_rule: Column) -> Column:
        random_spans = find_spans(_LONG_TOKEN_PATTERN, is_random)
        return array_append(
            spans_by_rule, array_except(random_spans, flatten(spans_by_rule))
        )

    def to_sort_key(span: Column, kind_index: Column) -> Column:
        start = shiftright(span, 32).cast("int")
        end = (span % (1 << 32)).cast("int")
        return struct(start.alias("start"), kind_index.alias("kind"), end.alias("end"))

    def to_secret_struct(span: Column) -> Column:
        kind = lit(list(KINDS))[span.kind]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans_by_kind = let(
        array(*(find_rule_spans(*rule) for rule in RULES.values())), append_random_spans
    )
    sort_keys = transform(
        spans_by_kind, lambda spans, i: transform(spans, lambda s: to_sort_key(s, i))
    )
    return transform(sort_array(flatten(sort_keys)), to_secret_struct)


def _matches(text: Column, pattern: str) -> Column:
    """Return each match's capture group as ``value``, with ``span`` = ``start * 2**32 + end``.

    Spark does not expose match offsets, so they are derived from a prefix sum of the lengths of
    the matches and the gaps between them.
    """

    def to_match_struct(value: Column, end: Column) -> Column:
        span = shiftleft((end - length(value)).cast("long"), 32) + end
        return struct(value.alias("value"), span.alias("span"))

    def locate_matches(full_matches: Column) -> Column:
        search_text = when(size(full_matches) > 0, text).otherwise("")
        gaps = F.slice(split(search_text, pattern), 1, size(full_matches))
        end_deltas = zip_with(
            gaps, full_matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(search_text, lit(pattern), 1)
        return zip_with(values, prefix_scan(end_deltas, operator.add), to_match_struct)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
