import numpy as np
import pytest

from gleanery.llm.m_tree import MTree
from gleanery.llm.vector_search import top_k
from gleanery.llm.vectors import quantize
from tests.llm import plain
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>, score string, number string"


@pytest.mark.parametrize("reach", [1, 3, 5000, 2**29])
def test_tree_search_is_exact_across_magnitudes_and_ties(reach):
    rng = np.random.default_rng(reach)
    vectors = rng.integers(-reach, reach, (500, 4)) // rng.integers(1, 4, (500, 1))
    excluded_ranges = np.column_stack([np.arange(60), np.arange(60) + 1])
    result = MTree.from_bytes(MTree(vectors, page_size=5).to_bytes()).search(
        vectors[:60], 5, excluded_ranges
    )
    rows = list(enumerate(vectors.tolist()))
    actual = [
        (q, r + 1, result.ids[q, r], result.scores[q, r])
        for q in range(60)
        for r in range(5)
    ]
    assert actual == plain.find_top_k_vectors(rows[:60], rows, 5)


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(40, size=4000)] + rng.normal(size=(4000, 16))
    ).astype(np.int64)


def test_covering_radii_prune_most_shards_on_clustered_vectors(spark, monkeypatch):
    shard_visits, trees_built = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_search = MTree.search
    original_load = MTree._bulk_load
    monkeypatch.setattr(
        MTree,
        "search",
        lambda *args: shard_visits.add(len(args[1])) or original_search(*args),
    )
    monkeypatch.setattr(
        MTree, "_bulk_load", lambda tree: trees_built.add(1) or original_load(tree)
    )
    rows = list(enumerate(make_clustered_vectors().tolist()))
    df = create_df(spark, SCHEMA, rows)
    result_df = top_k(df.filter("vec_id < 20"), df, 5, shard_size=200)
    assert collect_sorted_tuples(result_df) == plain.find_top_k_vectors(
        rows[:20], rows, 5
    )
    assert (
        40 < trees_built.value < 100
        and shard_visits.value < 0.3 * 20 * trees_built.value
    )


def test_large_norm_vectors_are_supported_unless_result_score_overflows(spark):
    df = create_df(spark, SCHEMA, enumerate([[256], [2**40], [128], [2**40]]))
    assert collect_sorted_tuples(top_k(df.filter("vec_id = 0"), df, 1)) == [
        (0, 1, 1, 2**48)
    ]
    with pytest.raises(Exception, match="query 1 exceeds a long"):
        top_k(df.filter("vec_id = 1"), df, 1).collect()


def test_bounds_prune_most_distance_computations_on_clustered_vectors():
    vectors = make_clustered_vectors()
    tree = MTree(vectors)
    tree.search(vectors[:50], 5, np.zeros((50, 2), int))
    assert tree.distances_computed < 0.15 * 50 * 4000


def test_sharded_block_search_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-4, 5, (200, 3)).tolist()))
    rows += [(n, [3, 3, 3]) for n in range(200, 300)]
    rows += [
        (300, []),
        (310, [9]),
        (320, [1, 1, 1, 50]),
        (330, [9, 9, 9]),
        (330, [9, 9, 9]),
    ]
    rows += [(420, [2**40, 0, 0])]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (410, [9, None, 9])]
    df = create_df(spark, SCHEMA, rows + invalid_rows)
    result_df = top_k(
        df.filter("vec_id % 10 = 0"), df, 5, shard_size=120, block_size=20
    )
    assert collect_sorted_tuples(result_df) == plain.find_top_k_vectors(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-3])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    assert collect_sorted_tuples(top_k(df, df, 5)) == plain.find_top_k_vectors(
        rows, rows, 5
    )


def test_quantize_rounds_down_nulls_non_finite_values_and_raises_on_overflow(spark):
    components = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = create_df(
        spark, "embedding array<float>, huge array<float>", [(components, [3e38])]
    )
    assert df.select(quantize("embedding", 256)).first()[0] == [128, -1, *[None] * 3]
    with pytest.raises(Exception, match="exceeds a long"):
        df.select(quantize("huge", 256)).first()
