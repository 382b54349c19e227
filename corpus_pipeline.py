"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, remove repeated passages, redact
secrets, and tokenise and pack the remaining text.

Every stage except the last preserves its input columns and keeps ``n_chars`` in sync with the
text. Null text is treated as empty and stays null, and rows with a null id are kept. The second
stage also deduplicates identical rows, and ties are broken by the smaller id. Text is never
truncated, regardless of length. Empty input tables produce an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gleanery.llm import packing, repeats, secret_scan, toxicity
from gleanery.llm.near_duplicates import NearDuplicates
from gleanery.llm.queries import read_documents, read_labels
from gleanery.llm.randomness import RandomnessModel, generate_training_samples
from gleanery.llm.tasks import store
from gleanery.llm.tokens import vocabulary_path
from gleanery.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and keep docs scoring below 0.7."""
    classifier = toxicity.fit(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, classifier, threshold=0.7)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates (similarity of at least 0.8)."""
    return NearDuplicates(threshold=0.8, shingle_words=5).drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100+ bytes, keeping the first occurrence. Emptied rows are kept."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = repeats.remove_repeated_substrings(
        nested_df, min_bytes=100, whole_characters=True
    )
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    row = col("row").withField("text", text)
    return _with_char_count(deduped_df.select(row.alias("row")).select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other random-looking strings with a redaction marker."""
    return _with_char_count(
        secret_scan.redact(docs, RandomnessModel.fit(generate_training_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with their token ids."""
    return packing.pack_documents(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=1, window=2048
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    paths = parser.parse_args()
    run(build_session(), paths.tables).write.parquet(paths.output)
