"""Use joins to compute the state histories of skewed posts with too many events for one task.

Events are split into blocks. Given the post's state on entry, each block can be folded
independently, so the problem is to find those entry states without processing the blocks
sequentially. An accepted sighting overwrites the whole state, so a block has only a few possible
exit states, regardless of earlier events. These form the nodes of a graph:

1. Link each node to the next block that would change its state, found from the per-block maxima,
   and to the resulting exit state of that block.
2. Use pointer doubling to find the single path that starts before the post's first event.
3. Fold every block from its actual entry state.

Keywords are not part of the state. The first sighting of each keyword is flagged as new up front,
which is wrong only if a failed page read has blocked the post at that point. The flags are then
moved to the events where the keywords were actually accepted, and the steps repeat until the flags
converge.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions.arrays import array_scan
from gleanery.jobs.forum import rules
from gleanery.jobs.forum.rules import (
    EVENT_ORDER,
    READING,
    SIGHTING,
    STATE_FIELDS,
    STORED,
    TIMESTAMP_FIELDS,
)
from gleanery.operators.maxima import BlockMaxima
from gleanery.operators.ordered import MAX, SUM, with_running_aggregate
from gleanery.operators.trees import find_reachable_nodes
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import conform_to_schema


class ChunkedHistories:
    """Post histories built from events and stored states, at most ``block_size`` per row."""

    def __init__(self, rows: DataFrame, view_threshold: int, block_size: int):
        self._threshold = view_threshold
        self._block_size = block_size
        deduplicated = materialize(rows.distinct())
        events = materialize(
            with_running_aggregate(
                deduplicated, "n", SUM, lit(1), keys=["url"], order=EVENT_ORDER
            )
        )
        is_unblocked = ~col("status").isin(*rules.BLOCKED_STATUSES)
        first_mentions = materialize(
            _get_first_keyword_mentions(
                events.filter(is_unblocked | (events.kind == STORED))
            )
        )
        while True:
            classified = materialize(self._judged(self._blocks(events, first_mentions)))
            previous_mentions = first_mentions
            first_mentions = materialize(
                _get_first_keyword_mentions(classified.filter("got_through"))
            )
            if first_mentions.subtract(previous_mentions).isEmpty():
                break
        self._changes = classified.filter(col("kind").isNotNull())

    def final_states(self) -> DataFrame:
        """Return the final state of each post changed by the events."""
        last_change = F.max(struct("n", *EVENT_ORDER, "kind", *STATE_FIELDS)).alias(
            "last"
        )
        timestamps = (
            F.max(_versioned_value(name)).alias(name) for name in TIMESTAMP_FIELDS
        )
        states = self._changes.groupBy("url").agg(last_change, *timestamps)
        return self._completed(states.select("url", "last.*", *TIMESTAMP_FIELDS))

    def changes(self) -> DataFrame:
        """Return the post's state after each state-changing event."""
        states = self._changes
        for name in TIMESTAMP_FIELDS:
            versioned = states.withColumn("own", _versioned_value(name))
            states = with_running_aggregate(
                versioned, name, MAX, col("own"), keys=["url"], order=["n"]
            )
        return self._completed(states.drop("post_id"))

    def _completed(self, states: DataFrame) -> DataFrame:
        """Add the post ID and the keywords accumulated as of each state."""
        mentions = sort_array(collect_list(struct("n", "place", "keyword")))
        accepted_mentions = _get_first_keyword_mentions(
            self._changes.filter(_writes_field("keyword") | _writes_field("keywords"))
        )
        post_ids = self._changes.filter(_writes_field("post_id")).select(
            "url", "post_id"
        )
        posts = post_ids.join(
            accepted_mentions.groupBy("url").agg(mentions.alias("mentions")),
            "url",
            "left",
        )
        cumulative_mentions = F.filter(
            "mentions", lambda mention: mention.n <= col("n")
        )
        columns = {
            "keywords": cumulative_mentions.keyword,
            **{name: col(name).value for name in TIMESTAMP_FIELDS},
        }
        enriched = states.join(materialize(posts), "url").withColumns(columns)
        return conform_to_schema(
            enriched.filter(col("kind") != STORED), rules.CHANGE_SCHEMA
        )

    def _blocks(self, events: DataFrame, first_mentions: DataFrame) -> DataFrame:
        """Group events into blocks, with maxima that show whether a block would change a state."""
        new_keyword_flags = first_mentions.filter(col("keyword") != "").select(
            "url", "n", lit(True).alias("is_new")
        )
        flagged = events.join(new_keyword_flags.distinct(), ["url", "n"], "left")
        event = col("event")
        block_index = expr(f"n DIV {self._block_size}")
        is_reading = event.kind == READING
        is_blocked = rules.is_blocked(event)
        unblocked_sighting = when((event.kind == SIGHTING) & ~is_blocked, event)
        maxima = {
            **{
                name: unblocked_sighting[name]
                for name in ("view_count", "comment_count", "is_new")
            },
            "stores": _can_create_post(event),
            "fails": is_blocked & ~is_reading,
            "reads": is_reading,
            "saves": is_reading & ~is_blocked,
        }
        event_struct = struct(*flagged.drop("url").columns).alias("event")
        return materialize(
            flagged.select("url", block_index.alias("block"), event_struct)
            .groupBy("url", "block")
            .agg(
                sort_array(collect_list(event)).alias("events"),
                *(F.max(value).alias(name) for name, value in maxima.items()),
            )
        )

    def _judged(self, blocks: DataFrame) -> DataFrame:
        """Return every event with the ``kind`` of change it causes and the resulting state."""
        posts = blocks.filter(col("block") == 0).select("url")
        starts = posts.select(
            _build_state_node(lit(-1), _status_only_state(None)).alias("node")
        )
        reachable = find_reachable_nodes(starts, self._links(blocks, starts))
        exit_nodes = reachable.select("node.url", "node.block", "node")
        block_exits = materialize(
            blocks.select("url", "block").join(exit_nodes, ["url", "block"], "left")
        )
        entry_nodes = with_running_aggregate(
            block_exits,
            "entry",
            MAX,
            block_exits.node,
            keys=["url"],
            order=["block"],
            include_current=False,
        )
        entry_state = coalesce(col("entry").standing, _status_only_state(None))
        event_state_pairs = arrays_zip(
            "events", array_scan(col("events"), entry_state, self._step)
        )
        # Avoid broadcasting the blocks, which would fold them in the few tasks that the narrow
        # entry rows need.
        joined = blocks.join(entry_nodes.hint("shuffle_hash"), ["url", "block"])
        event, post = col("event"), col("post")
        kind = rules.classify_change(post, event, event.is_new, self._threshold, lit)
        is_new_or_unblocked = post.status.isNull() | ~(
            rules.is_blocked(post) | rules.is_blocked(event)
        )
        event_fields = (
            "n",
            *EVENT_ORDER,
            *TIMESTAMP_FIELDS,
            "post_id",
            "keyword",
            "keywords",
        )
        return (
            joined.select("url", inline(event_state_pairs).alias("event", "post"))
            .filter(event.isNotNull())
            .select(
                "url",
                *(event[name].alias(name) for name in event_fields),
                kind.alias("kind"),
                (_can_create_post(event) & is_new_or_unblocked).alias("got_through"),
                inline(array(self._step(post, event))),
            )
        )

    def _links(self, blocks: DataFrame, starts: DataFrame) -> DataFrame:
        """Build the edges of the state graph as ``node`` and ``next`` pairs.

        An edge ends outside the precomputed nodes if the block overwrites only part of the state,
        as with a failure or a page without a view count. Those nodes are linked in later passes.
        """
        maxima = BlockMaxima(blocks.drop("events"), "url", self._block_size)
        exit_states = blocks.select(
            "url", "block", explode(self._endings()).alias("standing")
        )
        nodes = starts.union(
            exit_states.select(_build_state_node(col("block"), col("standing")))
        )
        state, iterations = col("node.standing"), []
        next_node = _build_state_node(
            col("block"), aggregate("events", state, self._step)
        )
        while not iterations or not nodes.isEmpty():
            probes = nodes.distinct().select("node", "node.url", "node.block")
            next_blocks = maxima.next_block(
                probes, lambda block: self._moves(state, block)
            )
            new_edges = next_blocks.join(blocks, ["url", "block"]).select(
                "node", next_node.alias("next")
            )
            iterations.append((nodes, materialize(new_edges)))
            visited, edges = (reduce(DataFrame.union, dfs) for dfs in zip(*iterations))
            nodes = materialize(
                iterations[-1][1].select(col("next").alias("node")).subtract(visited)
            )
        return edges

    def _endings(self) -> Column:
        """Return a block's possible exit states, assuming it overwrites the entry state."""

        def advance_states(states: Column, event: Column) -> Column:
            event_state = struct(*(event[name].alias(name) for name in STATE_FIELDS))
            next_states = transform(states, lambda post: self._step(post, event))
            merged = concat(
                F.filter(next_states, lambda post: post != event_state),
                array(event_state),
            )
            return when(_can_create_post(event), merged).otherwise(next_states)

        return aggregate(
            "events", array(_status_only_state(rules.FAILED)), advance_states
        )

    def _moves(self, post: Column, block: Column) -> Column:
        """Check whether a block with these maxima changes a state. Blocked states count as equal."""
        is_changed_by_reading = block.reads & (post.status != rules.UNCHANGED)
        has_new_activity = block.is_new | rules.has_activity_increased(
            post, block, self._threshold
        )
        return (
            when(post.status.isNull(), block.stores)
            .when(rules.is_blocked(post), block.saves)
            .otherwise(block.fails | is_changed_by_reading | has_new_activity)
        )

    def _step(self, post: Column, event: Column) -> Column:
        def next_state(kind: str | None) -> Column:
            return (
                struct(*rules.apply_change(kind, post, event, STATE_FIELDS))
                if kind
                else post
            )

        return rules.classify_change(
            post, event, event.is_new, self._threshold, next_state
        )


def _get_first_keyword_mentions(events: DataFrame) -> DataFrame:
    """Return the first event ``n`` per post and keyword, with the keyword's index as ``place``."""
    exploded_keywords = posexplode(coalesce("keywords", array("keyword"))).alias(
        "place", "keyword"
    )
    return (
        events.select("url", "n", exploded_keywords)
        .dropna(subset="keyword")
        .groupBy("url", "keyword")
        .agg(F.min("n").alias("n"), min_by("place", "n").alias("place"))
    )


def _build_state_node(block: Column, state: Column) -> Column:
    """Build a graph node for a post's state at the end of a block."""
    return struct("url", block.cast("bigint").alias("block"), state.alias("standing"))


def _status_only_state(status: str | None) -> Column:
    null_counts = (lit(None).cast("bigint").alias(name) for name in STATE_FIELDS[1:])
    return struct(lit(status).cast("string").alias("status"), *null_counts)


def _can_create_post(event: Column) -> Column:
    return event.kind.isin(STORED, SIGHTING)


def _writes_field(name: str) -> Column:
    return col("kind").isin(
        [
            kind
            for kind, fields in rules.WRITTEN_FIELDS_BY_KIND.items()
            if name in fields
        ]
    )


def _versioned_value(name: str) -> Column:
    """Pair the value a change writes with its sequence number, so ``max`` selects the latest."""
    value = col(name)
    return when(
        _writes_field(name) & value.isNotNull(), struct("n", value.alias("value"))
    )
