from collections import Counter

import numpy as np
import pytest

from gleanery.llm.arrays import TopKAccumulator
from gleanery.llm.k2_treap import K2Treap
from gleanery.llm.lexical_search import LexicalIndex
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string, score string, number string"


def search_top_k(matrix, factors, k):
    """Return a treap of the dense matrix and its top k columns for each row of `factors`.

    The treap is serialized and deserialized before the search.
    """
    treap = K2Treap.from_bytes(
        K2Treap.build(*matrix.nonzero(), matrix[matrix > 0]).to_bytes()
    )
    top_k = TopKAccumulator(len(factors), k)
    treap.search(
        *factors.nonzero(), factors[factors > 0], np.arange(matrix.shape[1]), top_k
    )
    return treap, list(zip(*top_k.listed()))


@pytest.mark.parametrize("shape", [(1, 1), (1, 700), (40, 1), (3, 3000), (70, 600)])
@pytest.mark.parametrize(("density", "heaviest"), [(1, 1), (0.5, 3), (0.02, 2**31 - 1)])
def test_treap_top_k_matches_brute_force(shape, density, heaviest):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, heaviest + 1, shape) * (rng.random(shape) < density)
    matrix[-1, -1] = 1
    factors = rng.integers(1, 9, (12, shape[0])) * (rng.random((12, shape[0])) < 0.4)
    assert search_top_k(matrix, factors, 5)[1] == [
        (query, column, scores[column])
        for query, scores in enumerate(factors @ matrix)
        for column in np.argsort(-scores, kind="stable")[:5]
        if scores[column]
    ]


def test_treap_prunes_most_cells_and_serializes_compactly():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 50, (30, 4096))
    matrix[:, rng.choice(4096, 5)] += 5000
    treap, _ = search_top_k(matrix, np.ones((1, 30), int), 5)
    assert (
        treap.cells_visited < matrix.size / 20
        and len(treap.to_bytes()) < 2 * matrix.size
    )


def test_ranking_matches_brute_force_across_shards_and_blocks(
    spark, tmp_path, small_batches
):
    rows = [
        *generate_rows(150),
        *EDGE_CASE_ROWS,
        (200, generate_text("long", 60_000) + " Needle"),
    ]
    rows += [(400 - n, "Tied copies, É_x") for n in range(30)]
    queries = [(n, generate_text(-n, 1 + 3 * n)) for n in range(12)] + [
        (20, generate_text("query", 3_000))
    ]
    queries += [
        (21, "NEEDLE needle"),
        (22, "tied É"),
        (23, "é unknown"),
        (24, None),
        (25, "?!"),
    ]
    queries += [(26, "one"), (26, "one"), (None, "🙂🙂 12345 same without")]
    LexicalIndex.build(
        create_corpus_df(spark, rows), str(tmp_path / "index"), shard_bytes=2_000
    )
    index = LexicalIndex(spark, str(tmp_path / "index"))
    result_df = index.search(
        create_df(spark, ITEM_SCHEMA, queries), 7, block_bytes=20_000
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(
        plain.rank_documents_bm25(queries, rows, 7)
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, None), (2, "...")], [(1, "a")]), ([(1, "a")], [])],
)
def test_search_returns_no_rows_without_terms_or_queries(spark, tmp_path, rows, asked):
    index = LexicalIndex.build(create_corpus_df(spark, rows), str(tmp_path / "index"))
    result_df = index.search(create_df(spark, ITEM_SCHEMA, asked), 3)
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
