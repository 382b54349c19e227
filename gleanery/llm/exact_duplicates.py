"""Exact deduplication using increasingly expensive checks: length, prefix hash, full-text hash.

A document with a unique length, or a unique combination of length and prefix hash, cannot be a
duplicate. Only the remaining texts are read again and hashed in full with SHA-256. Duplicate
detection shuffles only these fingerprints, and groups are pre-aggregated before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from gleanery.llm.sieve import split_by_bloom_filter
from gleanery.llm.tasks import store
from gleanery.operators.ranking import earliest_per_key
from gleanery.session import get_shuffle_partitions


def single_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # A single space is not matched, which avoids a replacement after nearly every word.
    return regexp_replace(text, r" [ \t-\r]+|[\t-\r][ \t-\r]*", " ")


@dataclass(frozen=True)
class ExactDuplicates:
    """Groups documents whose texts are equal after ``normalize``, treating null text as empty.

    Exactly one row per group is kept: one with the smallest id, with null ids ordered last.
    Identical rows each count towards the group size.
    """

    normalize: Callable[[Column], Column] = single_spaces
    prefix_bytes: int = 256

    def digest(self) -> Column:
        """Return the hex SHA-256 digest of a row's normalised text."""
        return sha2(self._content(), 256)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return every row without ``text``, adding ``keep_id``, ``group_size`` and ``kept``."""
        row = _pack_columns(docs.drop("text"))
        fingerprints = self._marks(docs, row)
        candidate_ids = _find_candidate_ids(fingerprints)
        hashed = split_by_bloom_filter(docs, candidate_ids)[0].select(
            "doc_id", row, self.digest().alias("digest")
        )
        unique_docs = split_by_bloom_filter(fingerprints, candidate_ids)[1].select(
            "row", "doc_id", lit(1), lit(True)
        )
        combined = _grouped(hashed).union(unique_docs)
        output_row = col("row")
        for name in combined.columns[1:]:
            output_row = output_row.withField(name, col(name))
        return combined.select(output_row.alias("row")).select("row.*")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop duplicate rows. Each task shuffles only one row per group, whatever its size."""
        candidates, unique_docs = split_by_bloom_filter(
            docs, _find_candidate_ids(self._marks(docs))
        )
        hashed = candidates.select(
            "doc_id", _pack_columns(docs), self.digest().alias("digest")
        )
        return unique_docs.union(
            earliest_per_key(hashed, ["digest"], ["doc_id"]).select("row.*")
        )

    def _marks(self, docs: DataFrame, *extra_columns: Column) -> DataFrame:
        length = F.length(self._content()).alias("length")
        prefix_hash = xxhash64(substring(self._content(), 1, self.prefix_bytes)).alias(
            "opening"
        )
        return store(docs.select("doc_id", length, prefix_hash, *extra_columns))

    def _content(self) -> Column:
        return self.normalize(coalesce(col("text").cast("string"), lit(""))).cast(
            "binary"
        )


def _find_candidate_ids(fingerprints: DataFrame) -> DataFrame:
    """Return the ids of rows that share both their length and prefix hash with another row."""
    candidates = fingerprints.select("doc_id", "length", "opening")
    for keys in (["length"], ["length", "opening"]):
        # Materialize the keys so Spark knows their size and can broadcast them or split a hot key.
        duplicate_keys = store(candidates.groupBy(*keys).count().filter("count > 1"))
        candidates = candidates.join(duplicate_keys, keys, "left_semi")
    return store(candidates.select("doc_id"))


def _grouped(hashed: DataFrame) -> DataFrame:
    """Attach per-digest group statistics to each ``row``, using a salted join to avoid skew."""
    row_id = monotonically_increasing_id()
    num_partitions = get_shuffle_partitions(hashed.sparkSession)
    salted = store(
        hashed.withColumns(
            {"number": row_id, "salt": spark_partition_id() % num_partitions}
        )
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "number")
    digest_window = Window.partitionBy("digest")
    group_stats = (
        salted.groupBy("digest", "salt")
        .agg(F.min(sort_key).alias("first"), count("*").alias("size"))
        .withColumns(
            {
                "first": F.min("first").over(digest_window),
                "size": F.sum("size").over(digest_window),
            }
        )
    )
    return salted.join(group_stats, ["digest", "salt"]).select(
        "row",
        col("first.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("first.number") == col("number")).alias("kept"),
    )


def _pack_columns(docs: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with internal columns."""
    return struct(*(f"`{name.replace('`', '``')}`" for name in docs.columns)).alias(
        "row"
    )
