"""Search an ordered group for the next block containing a value above a threshold."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from gleanery.sources.scratch import materialize


class BlockMaxima:
    """A tree of per-block maxima in which each node aggregates up to ``fan_out`` child nodes.

    ``blocks`` has the group ``key`` and a non-negative ``block`` number; every other column holds a
    maximum. A search takes two equi-joins per level, regardless of the distance to the match.
    """

    def __init__(self, blocks: DataFrame, key: str, fan_out: int):
        if fan_out < 2:
            raise ValueError("the fan-out must be 2 or more")
        self._key = key
        self._fan_out = fan_out
        self._levels = []
        max_cols = blocks.drop(key, "block").columns
        children = sort_array(collect_list(struct("block", *max_cols))).alias("_parts")
        (last_block,) = blocks.agg(zeroifnull(F.max("block"))).first()
        while last_block or not self._levels:
            parents = blocks.groupBy(key, self._ancestor(1).alias("block"))
            blocks = materialize(
                parents.agg(children, *(F.max(name).alias(name) for name in max_cols))
            )
            self._levels.append(
                blocks.select(key, col("block").alias("_parent"), "_parts")
            )
            last_block //= fan_out

    def next_block(
        self, probes: DataFrame, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Advance each probe's ``block`` to the next block whose maxima satisfy ``predicate``.

        Probes with no match are dropped. ``predicate`` receives the maxima as a struct and may
        reference the probe's columns. It must hold for the combined maxima of several blocks if
        and only if it holds for at least one of those blocks.
        """
        probes = probes.withColumn("_found", lit(None).cast("bigint"))
        for height, level in reversed(list(enumerate(self._levels))):
            current_block = self._ancestor(height)
            candidates = F.filter(
                "_parts", lambda child: (child.block > current_block) & predicate(child)
            )
            first_match = get(candidates, 0).block
            # Descend into the match from the level above, but prefer a matching later sibling of
            # the current block, which is closer.
            lookups = (
                [(col("_found"), first_match)] if level is not self._levels[-1] else []
            )
            lookups.append(
                (self._ancestor(height + 1), coalesce(first_match, "_found"))
            )
            for parent, matched_block in lookups:
                joined = probes.withColumn("_parent", parent)
                joined = joined.join(level, [self._key, "_parent"], "left")
                probes = joined.withColumn("_found", matched_block).drop(
                    "_parent", "_parts"
                )
        return (
            probes.dropna(subset="_found")
            .drop("block")
            .withColumnRenamed("_found", "block")
        )

    def _ancestor(self, height: int) -> Column:
        return expr(f"block DIV {self._fan_out**height}")
