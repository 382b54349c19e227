"""Rank public transport origin-destination flows by passenger count and share of their origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from gleanery.functions.text import empty_to_null
from gleanery.operators.joins import join_aggregated
from gleanery.operators.ordered import with_group_row_number
from gleanery.operators.ranking import top_n
from gleanery.sources.files import read_csv, write_csv
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import conform_to_schema

ENCODING = "EUC-KR"

FLOW_SCHEMA = """
    service_day string, origin_district string, origin string,
    destination_district string, destination string, passengers bigint
"""

# CSV header names for the FLOW_SCHEMA columns, in the same order.
KOREAN_HEADER = ("기준_날짜", "출발_구", "출발_동", "도착_구", "도착_동", "총_승객수")


def read_flows(
    spark: SparkSession, path: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read EUC-KR CSV files with a Korean header. Empty origins and destinations become null.

    Files are split across tasks unless ``line_breaks`` is set to allow multiline values.
    """
    flows = read_csv(
        spark, path, FLOW_SCHEMA, encoding=ENCODING, line_breaks=line_breaks
    )
    return flows.withColumns(
        {name: empty_to_null(col(name)) for name in ("origin", "destination")}
    )


def write_flows(flows: DataFrame, path: str) -> None:
    """Write flows in the format that ``read_flows`` expects."""
    write_csv(
        conform_to_schema(flows, FLOW_SCHEMA).toDF(*KOREAN_HEADER),
        path,
        encoding=ENCODING,
    )


def get_top_destination_shares(
    flows: DataFrame, destination: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` flows to ``destination`` by share of their origin's passengers.

    A single scan counts duplicate flows per origin, which yields both the totals and the
    candidates. Only the top candidates are exploded back into individual flows.
    """
    is_to_destination = col("destination").eqNullSafe(destination)
    counts = materialize(
        flows.filter(col("origin").isNotNull())
        .groupBy(
            "origin",
            is_to_destination.alias("arrives"),
            when(is_to_destination, col("passengers")).alias("passengers"),
        )
        .agg(count("*").alias("copies"), F.sum("passengers").alias("riders"))
    )
    totals = counts.groupBy("origin").agg(F.sum("riders").alias("origin_total"))
    candidates = counts.filter("arrives").join(totals, "origin")
    shares = candidates.withColumn("share", try_divide("passengers", "origin_total"))
    order = [desc("share"), "origin", desc("passengers")]
    copy_numbers = sequence(lit(1), least("copies", lit(k)))
    exploded = shares.orderBy(*order).limit(k).withColumn("copy", explode(copy_numbers))
    return top_n(exploded, k, order).select(
        "pos", "origin", "passengers", "origin_total", "share"
    )


def rank_destination_flows(flows: DataFrame, destination: str) -> DataFrame:
    """Rank flows to ``destination`` by descending passengers and add each origin district's total.

    Ties are broken by origin, district and day. Nulls sort last.
    """
    columns = ["service_day", "origin_district", "origin", "passengers"]
    inbound_flows = materialize(
        flows.filter(col("destination") == destination).select(*columns)
    )
    sort_values = [bitwise_not("passengers"), *map(col, reversed(columns[:-1]))]
    sort_keys = [key for value in sort_values for key in (value.isNull(), value)]
    sort_cols = {f"_order{index}": key for index, key in enumerate(sort_keys)}
    ranked = with_group_row_number(
        inbound_flows.withColumns(sort_cols), "pos", [], list(sort_cols)
    )
    total = zeroifnull(F.sum("passengers")).alias("district_total")
    totals = inbound_flows.groupBy("origin_district").agg(total)
    joined = join_aggregated(ranked, totals, "origin_district", "left")
    return joined.select("pos", *columns, "district_total")
