"""Shared iteration loops for graph algorithms.

State is checkpointed to shared scratch storage every few steps. This truncates lineage and limits
recomputation after an executor failure to the steps since the last checkpoint.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from cellweave.operators.ranking import top_n_per_group
from cellweave.operators.skew import (
    get_broadcast_limit,
    find_heavy_keys,
    lookup_join,
    get_shuffle_partitions,
)
from cellweave.sources.scratch import Snapshot, snapshot

log = logging.getLogger(__name__)

STEPS_PER_SNAPSHOT = 6
# At this fraction of active rows, a full state rewrite is cheaper than an incremental update.
DENSE_FRACTION = 0.1
# Maximum number of active vertex IDs pushed down to the edge scan to enable file skipping.
MAX_COLLECTED_IDS = 1_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PropagationRule:
    """Message-passing rule for a state with one row per ``key``, which includes the vertex ``id``.

    Each active row is sent as a message to the ``dst`` of its vertex's outgoing edges, within its
    ``by`` group. The ``values`` expressions aggregate a key's current row (``own`` true) and its
    messages (``own`` false) into its next values and ``active`` flag. They must leave an inactive
    row with no messages unchanged. Rows that fail the ``alive`` predicate are dropped.
    """

    key: Sequence[str]
    values: Sequence[Column]
    by: Sequence[str] = ()
    alive: str = "true"

    def combine(self, messages: DataFrame) -> DataFrame:
        """Aggregate ``messages`` into the next state row for each key."""
        return messages.groupBy(*self.key).agg(*self.values)


def run_iterations(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply ``step`` to ``state`` a fixed number of times and return the checkpointed result."""
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_SNAPSHOT == 0 or iteration == iterations:
            checkpoint = replace_snapshot(checkpoint, snapshot(state))
            state = checkpoint.rows
    return state


def make_edge_join(edges: Snapshot, by: Sequence[str] = ()) -> Step:
    """Return a function that joins each state row to the outgoing edges of its vertex ``id``.

    ``edges.measure`` must be the edge count. A small edge table is broadcast. A large one is
    shuffled once per job, and the join reuses the state's partitioning from the previous step, so
    each step needs one shuffle. The state is reshuffled only if a single high-degree vertex would
    fill a partition, which lets Spark split the skewed partition.
    """
    spark = edges.rows.sparkSession
    join_keys = [*by, "id"]
    out_edges = edges.rows.withColumnRenamed("src", "id")
    if edges.measure <= get_broadcast_limit(spark):
        return lambda state: state.join(F.broadcast(out_edges), join_keys)
    if (
        find_heavy_keys(
            out_edges, join_keys, edges.measure // get_shuffle_partitions(spark) + 1
        )
        is None
    ):
        return lambda state: out_edges.join(state, join_keys)
    return lambda state: lookup_join(out_edges, state, join_keys)


def propagate(
    state: DataFrame,
    edges: DataFrame,
    rule: PropagationRule,
    max_steps: int | None = None,
    stop_condition: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Propagate values along ``edges`` until no row is active or ``max_steps`` is reached.

    ``state`` holds the key columns of ``rule``, a boolean ``active`` and any value columns.
    ``stop_condition`` receives the active rows after each step and returns true to stop early.

    A small edge table is broadcast, so each step needs one shuffle and several steps run as one
    job. A large one is sorted once, and steps with few active rows write only the affected rows.
    """
    edge_snapshot = snapshot(edges.select(*rule.by, F.col("src").alias("id"), "dst"))
    if edge_snapshot.measure <= get_broadcast_limit(state.sparkSession):
        loop_state = _FullRewriteState(state, edge_snapshot.rows, rule)
        batch_size = 1 if stop_condition else STEPS_PER_SNAPSHOT
    else:
        edge_snapshot = replace_snapshot(
            edge_snapshot, snapshot(edge_snapshot.rows.orderBy("id"))
        )
        loop_state = _LayeredState(state, edge_snapshot.rows, rule)
        batch_size = 1
    n_completed = 0
    while n_completed != max_steps:
        steps = (
            batch_size
            if max_steps is None
            else min(batch_size, max_steps - n_completed)
        )
        n_active = loop_state.advance(steps)
        n_completed = n_completed + steps
        log.info("%d rows are active after step %d", n_active, n_completed)
        if not n_active or stop_condition and stop_condition(loop_state.active()):
            break
    edge_snapshot.discard()
    return loop_state.rows()


def replace_snapshot(old: Snapshot | None, new: Snapshot) -> Snapshot:
    """Discard ``old`` and return ``new``, which must already be written."""
    if old is not None:
        old.discard()
    return new


class _FullRewriteState:
    """Iteration state for broadcast edges, fully rewritten after each batch of steps."""

    def __init__(
        self, state: DataFrame, edges: DataFrame, rule: PropagationRule
    ) -> None:
        self._state = state
        self._stored = None
        self._rule = rule
        self._sending = F.broadcast(edges.withColumn("own", F.lit(False)))

    def rows(self) -> DataFrame:
        return self._state

    def active(self) -> DataFrame:
        return self._state.filter("active")

    def advance(self, steps: int) -> int:
        """Run ``steps`` iterations and return the number of active rows.

        Each step references the state only once; otherwise the plan would double at every step.
        """
        state, rule = self._state, self._rule
        own_flags = F.expr(
            "explode(if(active, array(true, false), array(true))) AS own"
        )
        for _ in range(steps):
            messages = (
                state.select("*", own_flags)
                .join(self._sending, [*rule.by, "id", "own"], "left")
                .filter("own OR dst IS NOT NULL")
                .withColumn("id", F.coalesce("dst", "id"))
            )
            state = rule.combine(messages).filter(rule.alive)
        self._stored = replace_snapshot(
            self._stored, snapshot(state, F.count_if("active"))
        )
        self._state = self._stored.rows
        return self._stored.measure


class _LayeredState:
    """Iteration state for large edge tables, stored as delta layers that are merged on read.

    The latest row for each key takes precedence. A layer is compacted into the one below once it
    has at least half as many rows. This keeps the layer count low and makes write volume scale
    with the number of changes rather than the state size.
    """

    def __init__(
        self, state: DataFrame, edges: DataFrame, rule: PropagationRule
    ) -> None:
        self._routes = edges
        self._rule = rule
        self._step = 0
        self._layers = [snapshot(state.withColumn("_step", F.lit(0)))]
        self._n_active = self.active().count()

    def rows(self) -> DataFrame:
        return self._newest(self._layers).filter(self._rule.alive).drop("_step")

    def active(self) -> DataFrame:
        """Return the active rows. Each step rewrites them all, so only the top layer is read."""
        return self._layers[-1].rows.filter("active").drop("_step")

    def advance(self, steps: int) -> int:
        for _ in range(steps):
            self._step += 1
            active = broadcast_if_small(self.active(), self._n_active)
            outgoing = self._routes_of_active().join(active, [*self._rule.by, "id"])
            incoming = outgoing.withColumns(
                {"id": F.col("dst"), "own": F.lit(False)}
            ).drop("dst")
            if self._n_active >= DENSE_FRACTION * self._layers[0].measure:
                self._replace_top(
                    len(self._layers), self._combined(self.rows(), incoming)
                )
            else:
                self._add_changes(incoming)
            self._n_active = self.active().count()
        return self._n_active

    def _routes_of_active(self) -> DataFrame:
        supports_pushdown = isinstance(
            self._routes.schema["id"].dataType, IntegralType | StringType
        )
        if self._n_active > MAX_COLLECTED_IDS or not supports_pushdown:
            return self._routes
        active_ids = {row.id for row in self.active().select("id").collect()}
        return self._routes.filter(F.col("id").isin(active_ids))

    def _add_changes(self, incoming: DataFrame) -> None:
        messages = snapshot(
            incoming.unionByName(self.active().withColumn("own", F.lit(True)))
        )
        affected_keys = broadcast_if_small(
            messages.rows.select(*self._rule.key), messages.measure
        )
        state = (
            self._newest(self._layers, affected_keys)
            .filter(self._rule.alive)
            .drop("_step")
        )
        self._layers.append(
            snapshot(self._combined(state, messages.rows.filter("NOT own")))
        )
        messages.discard()
        while (
            len(self._layers) > 1
            and 2 * self._layers[-1].measure >= self._layers[-2].measure
        ):
            self._replace_top(2, self._newest(self._layers[-2:]))

    def _combined(self, state: DataFrame, incoming: DataFrame) -> DataFrame:
        messages = state.withColumn("own", F.lit(True)).unionByName(incoming)
        return self._rule.combine(messages).withColumn("_step", F.lit(self._step))

    def _newest(
        self, layers: list[Snapshot], keys: DataFrame | None = None
    ) -> DataFrame:
        df = reduce(DataFrame.unionByName, (layer.rows for layer in layers))
        if keys is not None:
            df = df.join(keys, list(self._rule.key), "left_semi")
        if len(layers) == 1:
            return df
        return top_n_per_group(df, self._rule.key, [F.desc("_step")], 1).drop("place")

    def _replace_top(self, n_layers: int, df: DataFrame) -> None:
        old_layers, self._layers[-n_layers:] = self._layers[-n_layers:], [snapshot(df)]
        for layer in old_layers:
            layer.discard()


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``n_rows`` is within the session's broadcast limit."""
    return F.broadcast(df) if n_rows <= get_broadcast_limit(df.sparkSession) else df
