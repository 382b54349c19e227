"""Parallel record boundary detection for CSV files with multiline quoted values.

A line ends a record if the cumulative quote count is even. Quotes are counted per input split, and
a running total over one row per split identifies the splits that start inside a quoted value.
Their leading lines are reassigned to the split where that value opens, so that every split
contains only complete records.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize, create_scratch_dir

# Up to this size, a single-task read is faster than finding record boundaries in parallel.
_SMALL_BYTES = 64 << 20
_QUOTED = '(?:[^"]++|"")*+'
# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 1 << 33

_MAX_PROBED_FILES, _PROBED_BYTES = 32, 64 << 10
_LINE_BREAK = r"\r\n|\r|\n"


def has_dominant_file(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any file exceeds both ``_SMALL_BYTES`` and twice the input size per core."""
    folders = [
        Folder(spark, input_path)
        for input_path in ([path] if isinstance(path, str) else path)
    ]
    if all(folder.exists() and folder.size() < _SMALL_BYTES for folder in folders):
        return False
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    bytes_per_core = F.sum("length") / spark.sparkContext.defaultParallelism
    return bool(
        files_df.agg(
            F.max("length") > greatest(2 * bytes_per_core, lit(_SMALL_BYTES))
        ).first()[0]
    )


def detect_line_sep_override(
    spark: SparkSession, path: str | list[str], encoding: str, separator: str
) -> str | None:
    """Return the line separator shared by all files if Spark would misdetect it for any of them.

    Spark uses a file's first line break as its line separator, even inside a quoted value. The
    actual separator follows the first record. Only the start of each file is sampled, and inputs
    with more than ``_MAX_PROBED_FILES`` files fall back to Spark's detection.
    """
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    if len(files) > _MAX_PROBED_FILES or _is_wide_encoding(encoding):
        return None
    escaped_sep = re.escape(separator)
    line_seps = set()
    is_misdetected = False
    field_pattern = rf'(?:"{_QUOTED}"|[^"\r\n{escaped_sep}]*+)'
    for file in files:
        sample = (
            Folder(spark, unquote(file))
            .head(_PROBED_BYTES)
            .decode("utf-8-sig", "replace")
        )
        if not (
            record_match := re.match(
                f"{field_pattern}(?:{escaped_sep}{field_pattern})*+({_LINE_BREAK})",
                sample,
            )
        ):
            return None
        line_seps.add(record_match[1])
        is_misdetected |= re.search(_LINE_BREAK, sample)[0] != record_match[1]
    return line_seps.pop() if is_misdetected and len(line_seps) == 1 else None


def read_records(
    spark: SparkSession,
    path: str | list[str],
    encoding: str,
    separator: str,
    header: bool,
) -> DataFrame | None:
    """Return the ``text`` of each non-empty record, skipping file headers if ``header`` is set.

    Returns ``None`` if record boundaries cannot be detected: when a file has a stray or unclosed
    quote, ends its records with a bare carriage return, or is encoded in UTF-16 or UTF-32.
    """
    if _is_wide_encoding(encoding):
        return None
    lines_df = materialize(
        _read_lines_with_quote_state(spark, path, encoding, separator)
    )
    splits_df = materialize(_compute_split_quote_state(lines_df))
    if not splits_df.filter(~col("is_sound")).isEmpty():
        return None

    is_continuation = col("starts_inside") & (col("line") <= col("first_turn"))
    target_split = when(is_continuation, col("last_turning")).otherwise(col("own"))
    running_window = Window.partitionBy("home").orderBy("split", "line")
    prior_quote_toggles = count("turn").over(running_window) - col(
        "turn"
    ).isNotNull().cast("int")
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    records_df = (
        lines_df.join(splits_df, ["file", "split"])
        .select(target_split.alias("home"), "split", "line", "turn", "text")
        .withColumn("starts_record", prior_quote_toggles % 2 == 0)
        .withColumn("record", count_if("starts_record").over(running_window))
        .groupBy("home", "record")
        .agg(
            regexp_replace(array_join(sorted_lines["text"], "\n"), r"\r\z", "").alias(
                "text"
            )
        )
    )
    is_header = lit(header) & (col("home.split") == 0) & (col("record") == 1)
    return records_df.filter((col("text") != "") & ~is_header).select("text")


def write_part_files(records_df: DataFrame, columns: int, separator: str) -> str:
    """Write one UTF-8 file per partition to a scratch directory and return its path.

    This lets Spark infer the schema in parallel. Each file starts with a header of ``columns``
    fields, since its first record may have fewer.
    """
    path = f"{create_scratch_dir(records_df.sparkSession, 'csv')}/parts"
    header = separator.join(f"c{index}" for index in range(columns)) + "\n"
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    with_header_df = records_df.select(
        concat(when(is_first_in_partition, header).otherwise(""), "text")
    )
    with_header_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
    return path


def _is_wide_encoding(encoding: str) -> bool:
    return bool(re.match("utf.?(16|32)", encoding, re.IGNORECASE))


def _read_lines_with_quote_state(
    spark: SparkSession, path: str | list[str], encoding: str, separator: str
) -> DataFrame:
    """Read physical lines and flag those that toggle the quote state.

    ``turn`` is null unless the line has an odd number of quotes, in which case it holds two
    booleans: whether the line can open a quoted value, and whether it can close one.
    """
    text = col("text")
    escaped_sep = re.escape(separator)
    field_pattern = f'(?:"{_QUOTED}"|[^"{escaped_sep}]*+)'
    toggle_flags = array(
        text.rlike(rf'\A(?:{field_pattern}{escaped_sep})*+"{_QUOTED}\z'),
        text.rlike(rf'\A{_QUOTED}"(?:{escaped_sep}{field_pattern})*+\r?\z'),
    )
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    has_bare_cr = text.contains("\r") & text.rlike(r'(?s)\A(?:[^"\r]++|"[^"]*+")*+\r.')
    value = col("value")
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            (value if encoding == "UTF-8" else decode(value, encoding)).alias("text"),
        )
        .withColumns(
            {
                "turn": when(quote_count % 2 == 1, toggle_flags),
                "has_bare_return": has_bare_cr,
            }
        )
    )


def _compute_split_quote_state(lines_df: DataFrame) -> DataFrame:
    """Compute the quote state of each input split.

    ``starts_inside`` is true if the split starts inside a quoted value, and ``last_turning``
    identifies the nearest preceding split with a line that toggles the quote state.
    """

    def toggles_alternate(start_parity: int) -> Column:
        validity_flags = transform(
            "turns", lambda line, index: line.turn[(index + start_parity) % 2]
        )
        return ~array_contains(validity_flags, False)

    toggle_line = when(col("turn").isNotNull(), struct("line", "turn"))
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_in_quotes = zeroifnull(F.sum("turns").over(preceding_window)) % 2 == 1
    has_balanced_quotes = F.sum("turns").over(file_window) % 2 == 0
    has_valid_toggles = when(starts_in_quotes, col("fits_inside")).otherwise(
        col("fits_outside")
    )
    return (
        lines_df.groupBy("file", "split")
        .agg(
            struct("split", F.min("line").alias("line")).alias("own"),
            F.max("line").alias("last_line"),
            min_by("has_bare_return", "line").alias("has_bare_return"),
            sort_array(collect_list(toggle_line)).alias("turns"),
        )
        .select(
            *("file", "split", "own"),
            size("turns").alias("turns"),
            coalesce(get("turns", 0).line, "last_line").alias("first_turn"),
            toggles_alternate(0).alias("fits_outside"),
            toggles_alternate(1).alias("fits_inside"),
            (col("has_bare_return") & (col("split") == 0)).alias("ends_in_returns"),
        )
        .select(
            *("file", "split", "own", "first_turn"),
            starts_in_quotes.alias("starts_inside"),
            F.max(when(col("turns") > 0, col("own")))
            .over(preceding_window)
            .alias("last_turning"),
            (has_valid_toggles & has_balanced_quotes & ~col("ends_in_returns")).alias(
                "is_sound"
            ),
        )
    )
