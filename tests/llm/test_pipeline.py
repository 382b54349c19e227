"""End-to-end tests for the corpus pipeline. The insult and the password are made up."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import create_df, collect_sorted_tuples

REPEATED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 50)} grumphy grumphy" for doc_id in range(100, 125)
}
DIRTY_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} and more",
    202: f"{generate_text(202, 80)}<{REPEATED_PASSAGE}>",
    203: f"é{REPEATED_PASSAGE}è{generate_text(203, 80)}",
    204: "my password: hunter2hunter2 is safe",
    205: f"{generate_text(205, 60_000)} token=hunter2",
}


def tables(spark, input_dir, rows, labels):
    docs = create_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return docs.dtypes


@pytest.fixture
def outputs(monkeypatch):
    """Capture each pipeline stage's output as read back from storage."""
    store, stored_dfs = corpus_pipeline.store, []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stored_dfs.append(store(df)) or stored_dfs[-1],
    )
    return stored_dfs


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, outputs, vocabulary
):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 5
    ]
    input_dtypes = tables(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | TOXIC_DOCS | DIRTY_DOCS).items(), *EDGE_CASE_ROWS],
        labels,
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [docs.dtypes for docs in outputs[:-1]] == [input_dtypes] * 4

    non_toxic, deduped, _, final = (
        collect_sorted_tuples(docs, "doc_id", "text") for docs in outputs[:-1]
    )
    assert Counter(non_toxic) == Counter(
        [*(CLEAN_DOCS | DIRTY_DOCS).items(), *EDGE_CASE_ROWS]
    )
    assert [doc_id for doc_id, _ in Counter(non_toxic) - Counter(deduped)] == [
        200,
        201,
        9005,
    ]
    assert dict(set(final) - set(deduped)) == {
        203: f"éè{generate_text(203, 80)}",
        204: "my password: <SECRET> is safe",
        205: f"{generate_text(205, 60_000)} token=<SECRET>",
        2**62: "a",
    }
    assert len(final) == len(deduped)
    assert outputs[3].filter("n_chars != length(text) OR kept != 'own kept'").isEmpty()

    encode = plain.load_reference_encoder(vocabulary("word_bpe_49k.json"), 1)
    token_counts = collect_sorted_tuples(
        packed_df.filter("start = 0"), "doc_id", "doc_tokens"
    )
    assert Counter(token_counts) == Counter(
        (doc_id, len(encode(text))) for doc_id, text in final
    )


@pytest.mark.usefixtures("vocabulary")
def test_empty_input_produces_empty_output(spark, tmp_path):
    tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
