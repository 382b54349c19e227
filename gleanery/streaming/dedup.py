"""Streaming deduplication by key, with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from gleanery.streaming.files import BatchHandler, Landing, start_stateful_foreach_batch


def start_deduplication(
    stream_df: DataFrame,
    key: str,
    handler: BatchHandler,
    source: Landing,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Call ``handler`` with one row per previously unseen key: the minimum by the other columns.

    ``dropDuplicates`` would keep an arbitrary row per key in a batch and shuffle all of that key's
    rows to one task. Here the state holds only a count per key, partially aggregated before the
    shuffle. A key is new if its count in the current batch equals its total. State never expires.
    """
    value_cols = [name for name in stream_df.columns if name != key]
    counts_df = stream_df.groupBy(key).agg(count("*").alias("total"))
    rows_df = stream_df.select(key, struct(*value_cols).alias("row"))

    def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        is_new = count("row") == F.max("total")
        deduped_df = batch_df.groupBy(key).agg(
            F.min("row").alias("row"), is_new.alias("is_new")
        )
        handler(deduped_df.filter("is_new").select(key, "row.*"), batch_id)

    combined_df = rows_df.unionByName(counts_df, allowMissingColumns=True)
    return start_stateful_foreach_batch(
        combined_df, process_new_keys, source, checkpoint_dir
    )
