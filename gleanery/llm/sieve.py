"""Bloom filtering of documents by id, to avoid shuffling their text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gleanery.llm.tasks import select_id_and_bytes, store

# Maximum number of 64-bit words in the Bloom filter table, which caps its broadcast at 16 MB.
_MAX_WORDS = 1 << 20
_IDS_PER_WORD, _BITS_PER_ID = 2, 4


def split_by_bloom_filter(
    docs: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``target_df`` and rows whose id is not.

    Uses a blocked Bloom filter that classifies an id the same way for every input table. The false
    positive rate is about 0.1% and grows beyond a few million target ids. Null is treated like any
    other id.
    """
    num_words = min(target_df.count() // _IDS_PER_WORD + 1, _MAX_WORDS)
    id_hash = xxhash64(col("doc_id").cast("long"))
    bit_positions = (
        shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_ID)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    word_index = pmod(shiftright(id_hash, 32), lit(num_words))
    mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = broadcast(
        target_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    might_contain = (word_index == bloom_df.word) & (
        bloom_df.bits.bitwiseAND(mask) == mask
    )
    return docs.join(bloom_df, might_contain, "left_semi"), docs.join(
        bloom_df, might_contain, "left_anti"
    )


def lookup_texts(docs: DataFrame, target_df: DataFrame) -> DataFrame:
    """Materialize the distinct ``doc_id`` and binary ``text`` rows for exactly the target ids."""
    ids_df = target_df.select("doc_id")
    candidates_df, _ = split_by_bloom_filter(select_id_and_bytes(docs), ids_df)
    return store(
        candidates_df.join(
            ids_df.hint("shuffle_hash"), "doc_id", "left_semi"
        ).distinct()
    )
