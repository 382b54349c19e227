"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Exact duplicates are first collapsed to one document. Chosen-path trees over MinHash signatures then
form candidate groups (see ``chosen_paths``). Links are verified within each group on the full
shingle sets, and each task emits only a spanning forest of them.

Large groups are compared in blocks. A few representatives (flagged by the ``scout`` column),
including the group's most typical member, are replicated to every block to establish which members
are connected. Only the remaining unlinked members are compared with further blocks, in rounds of
increasing size, until they are connected or all blocks are exhausted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gleanery.llm import crowds, shingles
from gleanery.llm.arrays import run_start_mask
from gleanery.llm.chosen_paths import ChosenPaths, find_candidate_groups
from gleanery.llm.components import connected_components, find_component_roots
from gleanery.llm.sieve import split_by_bloom_filter, lookup_texts
from gleanery.llm.tasks import select_id_and_bytes, store, make_text_udf, rebatch_by_key

_SHINGLES_PER_BLOCK = 500_000
_MEMBERS_PER_REPRESENTATIVE = 16
# The number of blocks that unlinked members are compared with grows by this factor each round.
_BLOCK_WIDENING_FACTOR = 8


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose Jaccard similarity is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with much higher probability. Nodes and blocks of
    ``node_size`` documents are compared exhaustively.

    Rows with a null id, a null text or no words are never linked. Rows that share an id are treated
    as one document, which has the links of all their texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    node_size: int = 256

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (its minimum id) and ``kept`` per row."""
        sketches = self._sketches(docs)
        roots = self._roots(docs, sketches).withColumnRenamed("node", "doc_id")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return sketches.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component and deduplicate repeated rows."""
        duplicate_ids = self._roots(docs, self._sketches(docs)).select(
            col("node").alias("doc_id")
        )
        retained = docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
        return retained.dropDuplicates(["doc_id", "text"]).to(docs.schema)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        shingle_size = self.shingle_words
        sketch_udf = make_text_udf(
            lambda texts: shingles.compute_sketches(texts, shingle_size),
            shingles.SKETCH_TYPE,
        )
        sketches = select_id_and_bytes(docs).select(
            "doc_id", sketch_udf("text").alias("sketch")
        )
        return store(sketches.select("doc_id", "sketch.*"))

    def _roots(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        trees = ChosenPaths(self.threshold, self.recall, self.node_size)
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        first_doc = F.min(struct("doc_id", "n_shingles", "signature")).alias("first")
        unique_sketches = store(
            valid_sketches.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        exact_links = valid_sketches.join(
            unique_sketches.select("digest", col("doc_id").alias("root")), "digest"
        )

        def reduce_nodes(large_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
            return crowds.reduce_dense_nodes(
                large_nodes, docs, self._fraction, self.shingle_words, self.node_size
            )

        members = store(find_candidate_groups(unique_sketches, trees, reduce_nodes))
        links = self._confirm(members, lookup_texts(docs, members)).select(
            "doc_id", "root"
        )
        return connected_components(links.union(exact_links.select("doc_id", "root")))

    def _confirm(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough verified links to span the connected components within each group."""
        typical_id = min_by("doc_id", struct(isnull("oddness"), "oddness", "doc_id"))
        # First-pass blocks are small because their cost is quadratic in their size. Later blocks
        # are wide because unlinked members are replicated to every block they are compared with.
        num_wide_blocks = _block_count(self.node_size)
        num_initial_blocks = when(
            num_wide_blocks > 1, _block_count(self.node_size / 4)
        ).otherwise(1)
        agg_exprs = (
            num_initial_blocks.alias("blocks"),
            num_wide_blocks.alias("wide_blocks"),
            typical_id.alias("typical"),
        )
        groups = store(members.groupBy("group").agg(*agg_exprs))
        members = members.join(groups, "group")
        is_sampled = (
            pmod(F.hash("doc_id"), col("blocks") * _MEMBERS_PER_REPRESENTATIVE) == 0
        )
        is_representative = is_sampled | (col("doc_id") == col("typical"))
        block_ids = when(is_representative, _all_block_ids("blocks")).otherwise(
            array(_assigned_block_id("blocks"))
        )
        assignments = members.select(
            "*", is_representative.alias("scout"), explode(block_ids).alias("block")
        )
        links = self._compare(
            assignments.withColumn("cell", xxhash64("group", "block")), texts
        )

        large_groups = groups.filter(col("blocks") > 1)
        if large_groups.count() == 0:
            return links
        large_group_members = members.filter(col("blocks") > 1)
        unlinked = _find_unlinked_members(large_groups, large_group_members, links)
        block_ids = range(_BLOCK_WIDENING_FACTOR)
        while unlinked.count():
            cells = store(
                _build_comparison_cells(
                    large_group_members, unlinked, block_ids, num_wide_blocks
                )
            )
            cell_texts, _ = split_by_bloom_filter(
                texts, cells.select("doc_id").distinct()
            )
            new_links = self._compare(cells, cell_texts)
            links = links.union(new_links)
            connected = new_links.filter("reaches_scout")
            pending = unlinked.filter(col("wide_blocks") > block_ids.stop)
            unlinked = store(pending.join(connected, ["group", "doc_id"], "left_anti"))
            block_ids = range(block_ids.stop, block_ids.stop * _BLOCK_WIDENING_FACTOR)
        return links

    def _compare(self, cells: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare all pairs in each cell and label each member with its minimum connected id, ``root``.

        ``part`` is the smallest connected representative id, if any, which is the same in every
        block.
        """
        threshold = self._fraction
        shingle_size = self.shingle_words

        def find_cell_roots(texts: pa.Array) -> np.ndarray:
            intersection = shingles.count_shared_shingles(texts, shingle_size)
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            adjacency = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return find_component_roots(len(texts), *np.nonzero(adjacency))

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "cell"):
                cell_bounds = pairwise(
                    [
                        *np.flatnonzero(run_start_mask(batch["cell"].to_numpy())),
                        len(batch),
                    ]
                )
                root_rows = np.concatenate(
                    [
                        start + find_cell_roots(batch["text"][start:end])
                        for start, end in cell_bounds
                    ]
                )
                ids = batch["doc_id"].to_numpy()
                np.minimum.at(min_ids := ids.copy(), root_rows, ids)
                columns = {
                    "doc_id": ids,
                    "part": ids[root_rows],
                    "root": min_ids[root_rows],
                }
                columns["reaches_scout"] = batch["scout"].take(root_rows)
                yield pa.record_batch({"group": batch["group"], **columns})

        cells_with_text = cells.select("cell", "group", "doc_id", "scout").join(
            texts, "doc_id"
        )
        sorted_cells = cells_with_text.repartition("cell").sortWithinPartitions(
            "cell", desc("scout"), "doc_id"
        )
        schema = "group long, doc_id long, part long, root long, reaches_scout boolean"
        return store(sorted_cells.mapInArrow(compare_partition, schema))


def _build_comparison_cells(
    members: DataFrame, unlinked: DataFrame, block_ids: range, num_blocks: Column
) -> DataFrame:
    """Build cells that pair the unlinked members with the wide blocks in ``block_ids``.

    The already connected members of those blocks act as the representatives.
    """
    block_counts = store(
        unlinked.groupBy("group").agg(num_blocks.alias("stray_blocks"))
    )
    probes = unlinked.withColumn("scout", lit(False))
    targets = members.filter(
        _assigned_block_id("wide_blocks").between(block_ids.start, block_ids.stop - 1)
    )
    targets = targets.join(
        probes.select("group", "doc_id", "scout"), ["group", "doc_id"], "left"
    )
    target_block_ids = sequence(
        lit(block_ids.start), least("wide_blocks", lit(block_ids.stop)) - 1
    )
    cells = (
        df.join(block_counts, "group").select(
            "group", "doc_id", "scout", target_block.alias("a"), probe_block.alias("b")
        )
        for df, target_block, probe_block in (
            (
                targets.fillna({"scout": True}),
                _assigned_block_id("wide_blocks"),
                explode(_all_block_ids("stray_blocks")),
            ),
            (probes, explode(target_block_ids), _assigned_block_id("stray_blocks")),
        )
    )
    return DataFrame.union(*cells).withColumn("cell", xxhash64("group", "a", "b"))


def _find_unlinked_members(
    groups: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the members that their block did not connect to the group's largest component."""
    largest_part = F.max(struct("count", "part"))["part"].alias("part")
    part_sizes = links.groupBy("group", "part").count()
    largest_parts = (
        part_sizes.groupBy("group").agg(largest_part).join(groups, "group", "left_semi")
    )
    connected = links.join(store(largest_parts), ["group", "part"], "left_semi")
    return store(members.join(connected, ["group", "doc_id"], "left_anti"))


def _block_count(block_size: float) -> Column:
    """Count the blocks of about ``block_size`` documents a group needs; long documents need more."""
    required_blocks = greatest(
        count("*") / block_size, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
    )
    return least(ceil(required_blocks), count("*"))


def _assigned_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)
