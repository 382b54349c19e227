import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name

from gleanery.llm import chosen_paths, shingles
from gleanery.llm.chosen_paths import ChosenPaths
from gleanery.llm.components import connected_components
from gleanery.llm.near_duplicates import NearDuplicates
from gleanery.operators.ordered import MIN_SLICE_ROWS_KEY
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import (
    create_arrow_table,
    final_plan,
    create_df,
    collect_sorted_tuples,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, signature binary"


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbered(prefix, count):
    return " ".join(f"{prefix}w{i}" for i in range(count))


def page(passages):
    """Build a synthetic text in which each shingle belongs to exactly one passage."""
    return " a b c d ".join(["", *map(str, passages), ""])


def assert_matches_brute_force(spark, rows, deduplicator):
    roots = plain.find_near_duplicate_roots(
        rows, round(100 * deduplicator.threshold)
    ) | {None: None}
    assert Counter(
        collect_sorted_tuples(deduplicator.components(create_corpus_df(spark, rows)))
    ) == Counter(
        (doc_id, len(plain.shingle_set(text)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in rows
    )
    return roots


def test_duplicates_chains_and_threshold_pairs_match_brute_force(spark, small_batches):
    long_text = generate_text("long", 20_000)
    rows = [
        *generate_rows(30),
        *EDGE_CASE_ROWS,
        (100, long_text),
        (101, apply_random_edits(long_text, 1, 50)),
    ]
    rows += [(110, "ONE\x0btwo"), (111, "one two three"), (112, "É"), (113, "é")]
    # These pairs share 85 and 84 of 100 shingles: exactly at and just below the threshold.
    rows += [(120, numbered("a", 104)), (121, numbered("a", 89))]
    rows += [(130, numbered("b", 104)), (131, numbered("b", 88))]
    rows += [(150 - step, numbered("c", int(50 * 1.12**step))) for step in range(10)]
    roots = assert_matches_brute_force(spark, rows, NearDuplicates(0.85))
    assert [roots[n] for n in (101, 9005, 113, 121, 131, 150)] == [
        100,
        110,
        113,
        120,
        131,
        141,
    ]


def test_large_clusters_and_boilerplate_overflowing_nodes_and_blocks(spark):
    base_text = generate_text("heap", 200)
    boilerplate = generate_text("boilerplate", 100)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id, 1 + doc_id % 5))
        for doc_id in range(150)
    ]
    rows += [
        (
            200 + n,
            apply_random_edits(f"{boilerplate} {generate_text(n // 2, 40)}", n, 1),
        )
        for n in range(100)
    ]
    roots = assert_matches_brute_force(spark, rows, NearDuplicates(0.8, node_size=24))
    assert 50 < len(set(roots.values())) < 150


def test_finds_pair_when_all_nodes_shrink_below_size_limit_in_last_pass(spark):
    # The pair shares a node with about 78 other pages after one pass, and with about 10 after two.
    rows = [(n, page(random.Random(n).sample(range(100), 60))) for n in range(600)]
    rows += [(600, page(range(100))), (601, page(range(95)))]
    roots = assert_matches_brute_force(spark, rows, NearDuplicates(0.85, node_size=50))
    assert roots[601] == 600


def test_copies_similar_only_to_original_need_one_comparison_pass(spark, monkeypatch):
    compare, calls = NearDuplicates._compare, []
    monkeypatch.setattr(
        NearDuplicates, "_compare", lambda *args: calls.append(1) or compare(*args)
    )
    original = numbered("original", 104)
    rows = [(n, f"{original} {numbered(n, 11)}") for n in range(400)] + [
        (400, original)
    ]
    components_df = NearDuplicates(0.85, node_size=32).components(
        create_corpus_df(spark, rows)
    )
    assert (
        set(collect_sorted_tuples(components_df, "component_id")) == {(0,)}
        and len(calls) == 1
    )


def test_compared_rows_scale_linearly_with_boilerplate_and_cluster_size(
    spark, monkeypatch
):
    compare = NearDuplicates._compare
    compared_dfs = []

    def compare_spy(*args):
        compared_dfs.append(compare(*args))
        return compared_dfs[-1]

    def count_compared_rows(num_docs):
        """Count the rows compared for a corpus of boilerplate pages and edited copies of one text.

        The pages share one passage, and every tenth page has a near-duplicate.
        """
        unique_texts = [numbered(n, 10 + n % 51) for n in range(num_docs)]
        texts = [f"{numbered('passage', 60)} {words}" for words in unique_texts]
        texts += [f"{text} twin" for text in texts[::10]]
        texts += [
            apply_random_edits(numbered("heap", 150), n, 1 + n % 6)
            for n in range(num_docs)
        ]
        compared_dfs.clear()
        components_df = NearDuplicates(0.85, node_size=32).components(
            create_corpus_df(spark, enumerate(texts))
        )
        roots = [
            root
            for _, root in collect_sorted_tuples(
                components_df, "doc_id", "component_id"
            )
        ]
        assert roots[: num_docs + num_docs // 10] == [
            *range(num_docs),
            *range(0, num_docs, 10),
        ]
        return sum(df.count() for df in compared_dfs)

    monkeypatch.setattr(NearDuplicates, "_compare", compare_spy)
    assert count_compared_rows(6_000) < 2.3 * count_compared_rows(3_000)


def test_finds_threshold_pairs_among_20_000_pages_sharing_a_passage(
    spark, record_property
):
    passage = numbered("passage", 60)
    lengths = [10 + n % 51 for n in range(20_000)]
    texts = [f"{passage} {numbered(n, length)}" for n, length in enumerate(lengths)]
    # Every tenth page has a near-duplicate with as many extra words as the threshold allows.
    original_ids = range(0, len(lengths), 10)
    texts += [
        f"{texts[n]} {numbered(f't{n}', (56 + lengths[n]) * 15 // 85)}"
        for n in original_ids
    ]
    # These eight have so few unique words that the shared passage alone makes them near-duplicates.
    texts += [f"{passage} {numbered(f's{length}', length)}" for length in range(1, 9)]
    components_df = NearDuplicates(0.85).components(
        create_corpus_df(spark, enumerate(texts))
    )
    roots = [
        root
        for _, root in collect_sorted_tuples(components_df, "doc_id", "component_id")
    ]
    page_roots = roots[: len(lengths)]
    duplicate_roots = roots[len(lengths) : -8]
    short_roots = roots[-8:]
    recall = np.mean(np.equal(duplicate_roots, original_ids))
    record_property("recall", recall)
    assert (
        recall >= 0.99
        and page_roots == list(range(len(lengths)))
        and set(short_roots) == {len(texts) - 8}
    )


def test_chosen_paths_reach_target_recall_at_threshold():
    texts = [
        numbered(pair, count).encode() for pair in range(2000) for count in (104, 84)
    ]
    tokens = shingles.signatures_to_matrix(
        shingles.compute_sketches(pa.array(texts), 5).field("signature")
    )
    trees = ChosenPaths(0.8, recall=0.99, node_size=2)
    found_pairs = set()
    for root in range(trees.trees):
        frontier = np.arange(len(texts)), np.full(len(texts), root)
        for _ in range(chosen_paths._PLANNED_PASSES):
            frontier = trees.descend(tokens, *frontier)
        pair_node_counts = Counter(
            zip((frontier[0] // 2).tolist(), frontier[1].tolist())
        )
        found_pairs |= {
            pair
            for (pair, _), num_members in pair_node_counts.items()
            if num_members == 2
        }
    assert len(found_pairs) / 2000 > 0.975


def test_recall_holds_in_dense_neighborhoods_with_deep_trees(spark):
    rows, pair_ids = [], range(0, 15_000, 100)
    for first_id in pair_ids:
        words, rng = numbered(first_id, 100).split(), random.Random(first_id)
        # One pair exactly at the threshold, plus 98 distractors below the threshold for both texts.
        texts = [
            words[:92],
            words[7:],
            *(rng.sample(words[7:92], 64) for _ in range(98)),
        ]
        rows += [(first_id + n, " ".join(text)) for n, text in enumerate(texts)]
    deduplicator = NearDuplicates(0.85, shingle_words=1, recall=0.8, node_size=3)
    roots = dict(
        collect_sorted_tuples(
            deduplicator.components(create_corpus_df(spark, rows)),
            "doc_id",
            "component_id",
        )
    )
    assert sum(
        roots[first_id] == roots[first_id + 1] for first_id in pair_ids
    ) >= deduplicator.recall * len(pair_ids)


def make_sketch_rows(*sizes):
    """Build synthetic sketch rows in groups of the given sizes, with one signature per group."""
    group_signatures = [
        random.Random(n).randbytes(2 * shingles.SIGNATURE_TOKENS)
        for n in range(len(sizes))
    ]
    signatures = [
        signature
        for signature, size in zip(group_signatures, sizes)
        for _ in range(size)
    ]
    return [(doc_id, 50, signature) for doc_id, signature in enumerate(signatures)]


@pytest.fixture
def stored_plans(monkeypatch, configure):
    """Capture the DataFrames `chosen_paths` stores, with auto-broadcast and AQE coalescing off."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    store, stored_dfs = chosen_paths.store, []
    monkeypatch.setattr(
        chosen_paths, "store", lambda df: stored_dfs.append(df) or store(df)
    )
    return stored_dfs


@pytest.mark.parametrize("slice_rows", [8, 100, 10**6])
def test_single_shuffle_computes_exact_node_sizes_for_any_slice_size(
    spark, configure, stored_plans, slice_rows
):
    configure({MIN_SLICE_ROWS_KEY: str(slice_rows)})
    rows = make_sketch_rows(1, 1, 2, 8, 9, 400)
    trees = ChosenPaths(0.85, 0.999, node_size=8)
    rows.append(rows[0])
    batches = trees.from_roots(
        range(3), create_arrow_table(SKETCH_SCHEMA, rows).to_batches()
    )
    paths = sorted(
        (path["node"], path["doc_id"])
        for batch in batches
        for path in batch.to_pylist()
    )
    node_sizes = Counter(node for node, _ in paths)
    small_nodes_df, large_nodes_df = chosen_paths._build_initial_nodes(
        create_df(spark, SKETCH_SCHEMA, rows), trees, range(3)
    )
    assert collect_sorted_tuples(small_nodes_df) == [
        path for path in paths if 1 < node_sizes[path[0]] <= 8
    ]
    assert collect_sorted_tuples(large_nodes_df) == [
        path for path in paths if node_sizes[path[0]] > 8
    ]
    assert len(stored_plans) == 1 and "SortMergeJoin" not in final_plan(stored_plans[0])


def test_skewed_node_stays_distributed_across_tasks(spark, configure, stored_plans):
    configure({MIN_SLICE_ROWS_KEY: "100"})
    sketches_df = create_df(spark, SKETCH_SCHEMA, make_sketch_rows(2_000))
    _, large_nodes_df = chosen_paths._build_initial_nodes(
        sketches_df, ChosenPaths(0.85, 0.999, 8), range(2)
    )
    task_counts_df = large_nodes_df.groupBy("node", input_file_name()).count()
    assert max(collect_sorted_tuples(task_counts_df, "count")) < (500,)


def test_unmatched_members_are_compared_without_texts_of_other_groups(
    spark, monkeypatch
):
    compare, text_dfs = NearDuplicates._compare, []
    monkeypatch.setattr(
        NearDuplicates,
        "_compare",
        lambda *args: text_dfs.append(args[2]) or compare(*args),
    )
    # Every document has one duplicate. The first 20 form one large group, and the rest small groups.
    rows = [(n, 6, 0 if n < 20 else n // 2, None) for n in range(400)]
    members_df = create_df(
        spark, "doc_id long, n_shingles long, group long, oddness long", rows
    )
    texts = [(n, numbered(n // 2, 10).encode()) for n in range(400)]
    deduplicator = NearDuplicates(0.85, node_size=8)
    edges_df = deduplicator._confirm(
        members_df, create_df(spark, "doc_id long, text binary", texts)
    )
    actual = set(
        collect_sorted_tuples(edges_df.filter("doc_id != root"), "doc_id", "root")
    )
    assert actual == {(n + 1, n) for n in range(0, 400, 2)}
    assert len(text_dfs) == 2 and text_dfs[1].count() < 40


def test_null_ids_duplicate_ids_and_empty_texts_alongside_large_cluster(
    spark, tiny_slices
):
    base_text = generate_text("heap", 200)
    other_text = generate_text("other", 200)
    rows = [(n, apply_random_edits(base_text, n, 1)) for n in range(40)] + [
        (50, apply_random_edits(other_text, 0, 1)),
        *EDGE_CASE_ROWS,
    ]
    rows += [rows[0], (3, other_text), (None, base_text), (60, None), (61, "")]
    roots = assert_matches_brute_force(spark, rows, NearDuplicates(0.85, node_size=16))
    assert [roots[n] for n in (39, 50, 60, 61)] == [0, 0, 60, 61]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 130)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = create_corpus_df(
        spark,
        [
            (3, text),
            (3, text),
            (5, apply_random_edits(text, 1, 1)),
            (6, None),
            (7, None),
        ],
    )
    deduped_df = NearDuplicates().drop(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (3, "own kept"),
        (6, "own kept"),
        (7, "own kept"),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], NearDuplicates())
