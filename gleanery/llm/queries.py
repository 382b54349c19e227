"""Queries that run the corpus operators with production parameters on a directory of tables."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from gleanery.llm import (
    byte_bpe,
    packing,
    quality,
    repeats,
    secret_scan,
    toxicity,
    vector_search,
    whitening,
)
from gleanery.llm.exact_duplicates import ExactDuplicates
from gleanery.llm.learning import Classifier
from gleanery.llm.lexical_search import TERM_PATTERN, LexicalIndex
from gleanery.llm.near_duplicates import NearDuplicates
from gleanery.llm.randomness import RandomnessModel, generate_training_samples
from gleanery.llm.tasks import use_small_arrow_batches, store
from gleanery.llm.token_files import TokenFiles
from gleanery.llm.tokens import vocabulary_path
from gleanery.llm.vectors import quantize
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_documents(spark, data_dir)
    pieces = packing.pack_documents(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=1, window=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    files = TokenFiles(spark, create_scratch_dir(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    files.write(docs, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 over five-word shingles."""
    return NearDuplicates(threshold=0.85).components(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and return per-document statistics."""
    cleaned = repeats.remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=100
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + repeats.count_removed_bytes()).alias("n_bytes"),
        repeats.count_removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    table_bytes = Folder(spark, table_path(data_dir, "documents")).size()
    digests = byte_bpe.encode(
        read_documents(spark, data_dir), ranks, table_bytes=table_bytes
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )
    with use_small_arrow_batches(spark):
        return store(digests)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: match counts per rule, and spans found by rules and models."""
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.find_secrets(
        docs, RandomnessModel.fit(generate_training_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding."""
    vectors = _read_embeddings(spark, data_dir)
    return vector_search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every embedding using the top four principal components of the distinct embeddings."""
    vectors = _read_embeddings(spark, data_dir)
    model = whitening.fit(vectors, components=4)
    whitened = model.apply(vectors).withColumn("deviation", model.deviation())
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    path = f"{create_scratch_dir(spark, 'lexical')}/index"
    index = LexicalIndex.build(read_documents(spark, data_dir), path)
    return index.search(read_table(spark, data_dir, "benchmark"), 20)


_TERMS_SQL = f"""unnest(regexp_extract_all(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}'
)) AS term"""

BENCHMARK_RANKINGS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY doc_id, term
),
totals AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // terms)))
    )::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score FROM scores
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY rank <= 20
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one kept from each group."""
    deduplicator = ExactDuplicates()
    docs = read_documents(spark, data_dir)
    groups = deduplicator.groups(
        docs.select("doc_id", "text", deduplicator.digest().alias("text_sha256"))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS plain FROM documents
) WINDOW equal AS (PARTITION BY plain)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    return _train_and_score(
        spark, data_dir, toxicity.fit, "toxic", _fold_id(3) == 1, threshold=0.7
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    return _train_and_score(
        spark, data_dir, quality.fit, "quality", _fold_id(5) == 0, threshold=0.3
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    vector = quantize("embedding", 256).alias("vector")
    return read_table(spark, data_dir, "embeddings").select("vec_id", vector)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame, DataFrame], Classifier],
    label_col: str,
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_documents(spark, data_dir)
    classifier = fit(docs, read_labels(spark, data_dir, label_col).filter(~is_held_out))
    return classifier.score(docs).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
