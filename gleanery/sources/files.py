"""CSV, JSON and text readers and writers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    substr,
    when,
)

from gleanery.sources import csv_records

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Follow RFC 4180: quotes are escaped by doubling, backslashes are literal, whitespace is preserved.
_CSV_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which the reader would then strip from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A non-empty null marker makes the reader distinguish an empty field from a quoted "".
_NULL_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}null"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    *,
    header: bool = True,
    names: Sequence[str | None] = (),
    encoding: str = "UTF-8",
    separator: str = ",",
    line_breaks: bool = True,
    split: bool | None = None,
) -> DataFrame:
    """Read quoted CSV files, padding short rows with nulls.

    ``schema`` is applied by position; if omitted, it is inferred in an extra pass. ``names``
    renames the leading columns, where ``None`` keeps the existing name. Encodings such as EUC-KR
    require additional session configuration (see ``session``).

    Spark reads each multiline file in a single task, so disable ``line_breaks`` if no value
    contains a newline. ``split`` parallelizes multiline reads at the cost of a shuffle (see
    ``csv_records``). By default, it is enabled when one large file would cause a straggler task.
    """
    dialect = {"sep": separator, "nullValue": _NULL_MARKER, **_CSV_DIALECT}
    base_options = {"multiLine": line_breaks, "recursiveFileLookup": True, **dialect}
    read_options = {"header": header, "encoding": encoding, **base_options}
    if line_breaks:
        read_options["lineSep"] = csv_records.detect_line_sep_override(
            spark, path, encoding, separator
        )
    records_df = None
    if line_breaks and split is not False:
        if split or csv_records.has_dominant_file(spark, path):
            records_df = csv_records.read_records(
                spark, path, encoding, separator, header
            )
    if not records_df:
        df = spark.read.csv(path, schema, inferSchema=not schema, **read_options)
    elif schema:
        parse_options = {name: str(value) for name, value in dialect.items()}
        df = records_df.select(inline(array(from_csv("text", schema, parse_options))))
    else:
        # Without schema inference, Spark reads only the first record to get the column names.
        df = spark.read.csv(path, **read_options)
        part_files = csv_records.write_part_files(
            records_df, len(df.columns), separator
        )
        inferred_df = spark.read.csv(
            part_files, header=True, inferSchema=True, **base_options
        )
        df = inferred_df.toDF(*df.columns) if inferred_df.columns else df
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    names_by_index = dict(enumerate(names))
    return df.toDF(
        *(names_by_index.get(index) or name for index, name in enumerate(df.columns))
    )


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    header: bool = True,
    encoding: str = "UTF-8",
    separator: str = ",",
    mode: str = "errorifexists",
) -> None:
    """Write quoted CSV files. Characters the encoding cannot represent are replaced with ``?``."""
    rows.write.csv(
        path,
        mode=mode,
        header=header,
        encoding=encoding,
        sep=separator,
        **_CSV_DIALECT,
    )


def has_line_breaks(rows: DataFrame) -> bool:
    """Return whether any string column contains a line break, making CSV output non-splittable."""
    text = concat_ws(
        "", *(rows[name] for name, dtype in rows.dtypes if dtype == "string")
    )
    return not rows.filter(text.rlike("[\r\n]")).isEmpty()


def write_dataset(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``rows`` as Parquet, or as JSON with explicit nulls, and read the dataset back."""
    rows.write.option("ignoreNullFields", False).save(path, file_format, mode)
    return rows.sparkSession.read.load(path, file_format, rows.schema)


def read_text(spark: SparkSession, path: str, *, whole: bool = False) -> DataFrame:
    """Read UTF-8 files as ``(path, text)``: one row per line, or per file if ``whole``."""
    text = col("value")
    if whole:
        # Spark strips a leading byte order mark only when reading line by line.
        text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
            text
        )
    raw_df = spark.read.text(path, wholetext=whole)
    return raw_df.select(col("_metadata.file_path").alias("path"), text.alias("text"))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as ``(path, line_id, text)``, with ``line_id`` increasing within each file.

    The ID is the split's starting byte offset plus the line's row number in that split. A split has
    no more lines than bytes, so IDs preserve line order without reading a whole file in one task.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("text"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("path", "split").orderBy("read_order")
    )
    # Only a file's first split can also include a line starting at the split's first byte.
    line_id = col("split") + row_number - (col("split") == 0).cast("int")
    return lines_df.select("path", line_id.alias("line_id"), "text")


def write_text(rows: DataFrame, line_col: Column, path: str) -> None:
    """Write ``line_col`` for each row to new UTF-8 text files, without quoting."""
    rows.select(line_col).write.text(path)
