"""Pregel-style message passing: propagate values along arcs until convergence.

A superstep is one join and one aggregation over only the rows reached by the frontier. The arcs
and accumulated state are bucketed, and are never shuffled. Messages to a hub are combined
map-side, and state is checkpointed every few supersteps, so losing an executor costs only those.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.operators.skew import Groups
from depcensus.session import shuffle_partitions
from depcensus.storage import bucketed_table, materialize_bucketed

_CHECKPOINT_INTERVAL = 4
_UNSALTED_LANE = -1


def arcs_to_libraries(links: DataFrame) -> DataFrame:
    """Return arcs from each package to its dependencies."""
    return links.withColumnsRenamed({"src_key": "node_key", "dst_key": "receiver"})


def arcs_to_dependents(links: DataFrame) -> DataFrame:
    """Return arcs from each library to its dependents."""
    return links.withColumnsRenamed({"dst_key": "node_key", "src_key": "receiver"})


def bidirectional_arcs(links: DataFrame) -> DataFrame:
    """Return both arcs of each link, flagging the one towards the library as `downward`."""
    downward_arcs = arcs_to_libraries(links).withColumn("downward", F.lit(True))
    return downward_arcs.unionByName(
        arcs_to_dependents(links).withColumn("downward", F.lit(False))
    )


class RoutingTable:
    """Bucketed arcs from `node_key` to `receiver`, scoped by any other columns in `join_keys`.

    Senders with too many arcs for one task are salted, using `lane` as the salt column.
    """

    def __init__(
        self, arcs: DataFrame, join_keys: Sequence[str] = ("node_key",)
    ) -> None:
        is_hot = Groups.measure(arcs, *join_keys).is_hot
        num_partitions = shuffle_partitions(arcs.sparkSession)
        self._lanes = (
            F.lit(1) if is_hot is None else F.when(is_hot, num_partitions).otherwise(1)
        )
        # Without a salt in the key, a superstep's output is already partitioned for the next one.
        keys = join_keys if is_hot is None else [*join_keys, "lane"]
        sender_cols = {key: f"from_{key}" for key in keys}
        self._is_sender = [
            F.col(key) == F.col(name) for key, name in sender_cols.items()
        ]
        salted_arcs = arcs.withColumn("lane", F.pmod(F.hash("receiver"), self._lanes))
        partitioned_arcs = (
            salted_arcs.withColumnsRenamed(sender_cols)
            .drop("lane")
            .repartition(*sender_cols.values())
        )
        self._arcs = materialize_bucketed(partitioned_arcs, *sender_cols.values())

    def advance(
        self, frontier: DataFrame, update_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Run one checkpoint interval of supersteps; return the `frontier` and reached rows.

        `update_exprs` defines the new columns and `active` as aggregates over a node's own row,
        flagged `own`, and the rows of its active senders joined to their arcs. All other columns
        are part of the grouping key. All rows start active.
        """
        keys = [
            name for name in frontier.columns if name not in (*update_exprs, "node_key")
        ]
        max_salt = F.when(F.col("active"), self._lanes - 1).otherwise(_UNSALTED_LANE)
        salts = F.explode(F.sequence(F.lit(_UNSALTED_LANE), max_salt)).alias("lane")
        is_own_row = F.col("lane") == _UNSALTED_LANE
        receiver = F.col("receiver")
        aggregates = [expr.alias(name) for name, expr in update_exprs.items()]
        state = frontier.withColumn("active", F.lit(True))
        for _ in range(_CHECKPOINT_INTERVAL):
            state = (
                state.select("*", salts)
                .join(self._arcs, [*self._is_sender, ~is_own_row], "left")
                .filter(is_own_row | receiver.isNotNull())
                .withColumn("own", is_own_row)
                .groupBy(*keys, F.coalesce(receiver, "node_key").alias("node_key"))
                .agg(*aggregates)
            )
        return state


def propagate(
    state: DataFrame,
    arcs: DataFrame,
    merge: Callable[[Column], Column],
    message: Column | None = None,
    values: Sequence[str] = ("value",),
) -> DataFrame:
    """Merge each node's `values` with incoming messages until convergence.

    `message` defaults to the sender's values. `merge` must be an idempotent aggregate, such as a
    minimum or a union, so the frontier can advance independently and be joined to the accumulated
    state only at checkpoints. That state is append-only: a node's value is the merge of its rows.
    """
    keys = [name for name in state.columns if name not in values]
    routes = RoutingTable(arcs, [name for name in keys if name in arcs.columns])
    is_own_row = F.col("own")
    value_struct = F.struct(*values)

    def build_update_exprs(incoming: Column | None) -> dict[str, Column]:
        update_exprs, change_flags = {}, []
        for name in values:
            current_value = F.when(is_own_row, F.col(name))
            update_exprs[name] = merge(
                F.col(name) if incoming is None else current_value.otherwise(incoming)
            )
            change_flags.append(~update_exprs[name].eqNullSafe(merge(current_value)))
        return update_exprs | {"active": reduce(or_, change_flags)}

    def find_changed_rows(reached: DataFrame, accumulated: DataFrame) -> DataFrame:
        """Return rows that change the accumulated state, flagged `unsent` if not yet propagated."""
        old_and_new = F.posexplode(F.array("known", value_struct)).alias(
            "side", "bundle"
        )
        return (
            reached.join(
                accumulated.select(*keys, value_struct.alias("known")), keys, "left"
            )
            .select(*keys, F.col("active").alias("unsent"), old_and_new)
            .select(*keys, "unsent", (F.col("side") == 0).alias("own"), "bundle.*")
            .groupBy(*keys, "unsent")
            .agg(*(expr.alias(name) for name, expr in build_update_exprs(None).items()))
            .filter("active")
            .drop("active")
        )

    # Supersteps partition with `node_key` last. Any other bucket column order forces a shuffle.
    bucket_cols = [*(name for name in keys if name != "node_key"), "node_key"]
    changed = state.withColumn("unsent", F.lit(True)).repartition(*bucket_cols)
    with bucketed_table(state.sparkSession, *bucket_cols) as append_state:
        for checkpoint_id in count():
            accumulated = append_state(changed.withColumn("save", F.lit(checkpoint_id)))
            is_pending = F.col("unsent") & (F.col("save") == checkpoint_id)
            frontier = accumulated.filter(is_pending).select(state.columns)
            if frontier.isEmpty():
                break
            changed = find_changed_rows(
                routes.advance(frontier, build_update_exprs(message)), accumulated
            )
    return accumulated.groupBy(*keys).agg(
        *(merge(F.col(name)).alias(name) for name in values)
    )
