"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64


def sample_by_hash(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``total_rows``, with the smallest ``doc_id`` hash.

    Intended for narrow rows. The sample is deterministic. Rows whose hash is too large to be
    selected are filtered out before the sort.
    """
    id_hash = pmod(xxhash64(col("doc_id").cast("long")), lit(1 << 52))
    fraction = min(2 * (sample_size + 100) / max(total_rows, 1), 1)
    return (
        df.filter(id_hash < fraction * (1 << 52))
        .orderBy(id_hash, *df.columns)
        .limit(sample_size)
    )
