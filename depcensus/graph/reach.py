"""Reachability: transitive dependencies and dependents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.graph.cycles import contract_cycles
from depcensus.graph.hubs import cut_at_hub
from depcensus.graph.messages import propagate, arcs_to_dependents, arcs_to_libraries
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS
from depcensus.storage import materialize, materialize_with_metrics

_WORD_BITS = 64

# Sketches keep 2**11 hashes: exact up to that many dependents, about 2% standard error beyond.
_THETA_LG_NOM_ENTRIES = 11


def compute_transitive_counts(links: DataFrame) -> DataFrame:
    """Return exact counts of each node's direct and transitive dependents and libraries.

    Each cycle group is contracted to one unit, weighted by its size. Reachable sets are bitsets
    of 64-bit words over units of equal weight, indexed by in-degree to keep the words dense. Pairs
    connected through a hub are added as a constant. Cost still scales with the number of other
    reachable unit pairs, whereas `estimate_dependents` scales with the number of links.
    """
    members, unit_links = contract_cycles(links)
    cut = cut_at_hub(unit_links)
    weight = F.col("weight")
    units, side_weights = materialize_with_metrics(
        members.groupBy(F.col("unit").alias("node_key"))
        .agg(F.count("*").alias("weight"), F.sum("in_degree").alias("in_degree"))
        .join(_with_flag(cut.above, "above"), "node_key", "left")
        .join(_with_flag(cut.below, "below"), "node_key", "left")
        .fillna(False)
        .orderBy("below", "weight", F.desc("in_degree"), "node_key")
        .transform(_with_word_and_bit),
        **{
            side: F.zeroifnull(F.sum(F.when(F.col(side), weight)))
            for side in ("above", "below")
        },
    )
    via_hub = _with_flag(cut.above, "below")
    reached = materialize(
        join_skewed(
            _reached_words(units, cut.links), via_hub, via_hub.columns, "left_anti"
        )
    )
    library_counts = reached.groupBy("node_key").agg(
        F.sum(F.bit_count("value") * weight).alias("reaches")
    )
    dependent_counts = (
        join_skewed(
            reached, units.select("node_key", weight.alias("senders")), "node_key"
        )
        .groupBy("word", "value")
        .agg(F.sum("senders").alias("senders"))
        .transform(_explode_set_bits)
        .groupBy("word", "bit")
        .agg(F.sum("senders").alias("reached_by"))
    )

    def count_excluding_self(
        count_col: str, own_side: str, opposite_side: str
    ) -> Column:
        self_count = (F.col("in_degree") > 0).cast("int")
        return (
            F.zeroifnull(count_col)
            + F.col(own_side).cast("int") * side_weights[opposite_side]
            - self_count
        )

    counts = (
        units.join(library_counts, "node_key", "left")
        .join(dependent_counts, ["word", "bit"], "left")
        .select(
            F.col("node_key").alias("unit"),
            count_excluding_self("reached_by", "below", "above").alias(
                "all_dependents"
            ),
            count_excluding_self("reaches", "above", "below").alias("all_libraries"),
        )
    )
    return join_skewed(members, counts, "unit").select(
        "node_key",
        F.col("in_degree").alias("direct_dependents"),
        "all_dependents",
        F.col("out_degree").alias("direct_libraries"),
        "all_libraries",
    )


def find_reachable_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (node_key, target) pairs where the node is in the target set or can reach it.

    `targets` are sets of nodes, numbered from 0 and also given as (node_key, target) pairs.
    """
    word = F.expr(f"target div {_WORD_BITS}")
    bit = (F.col("target") % _WORD_BITS).cast("int")
    initial_state = (
        targets.withColumn("bit", bit)
        .select("node_key", word.alias("word"), _node_bitmask())
        .groupBy("node_key", "word")
        .agg(F.bit_or("value").alias("value"))
    )
    words = propagate(initial_state, arcs_to_dependents(links), F.bit_or)
    target = F.col("word") * _WORD_BITS + F.col("bit")
    return _explode_set_bits(words).select("node_key", target.alias("target"))


def estimate_dependents(dated_links: DataFrame) -> DataFrame:
    """Count each library's direct dependents and estimate its total dependents per `as_of` date.

    Every node propagates a fixed-size theta sketch of its dependents to its libraries. All dates
    share one propagation. A hub's ancestors are sketched once, for all of its descendants.
    """
    keys = ["as_of", "node_key"]
    cut = cut_at_hub(dated_links.select("as_of", *ENDPOINT_KEYS), "as_of")
    endpoints = F.posexplode(F.array(*ENDPOINT_KEYS)).alias("end", "member")
    direct = materialize(
        dated_links.select("as_of", F.col("dst_key").alias("node_key"), endpoints)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("end") == 0).alias("direct_dependents"),
            _build_sketch("member", "value"),
        )
    )
    sketches = propagate(
        direct.select(*keys, "value"),
        join_skewed(arcs_to_libraries(cut.links), direct, keys, "left_semi"),
        lambda sketch: F.theta_union_agg(sketch, _THETA_LG_NOM_ENTRIES),
    )
    hub_descendants = _with_flag(cut.below, "below")
    nodes = (
        direct.drop("value").join(sketches, keys).join(hub_descendants, keys, "left")
    )
    hub_sketches = (
        _with_flag(cut.above, "below")
        .groupBy("as_of", "below")
        .agg(_build_sketch("node_key", "more"))
    )
    merged_sketch = F.coalesce(
        F.theta_union("value", "more", _THETA_LG_NOM_ENTRIES), "value"
    )
    estimated_count = F.greatest(
        F.theta_sketch_estimate(merged_sketch) - 1, "direct_dependents"
    )
    return join_skewed(nodes, hub_sketches, ["as_of", "below"], "left").select(
        *keys, "direct_dependents", estimated_count.alias("all_dependents")
    )


def top_nodes_by_in_degree(links: DataFrame, count: int) -> DataFrame:
    """Return the `count` nodes with the highest in-degree, as `target`."""
    ranked = links.groupBy("dst_key").count().orderBy(F.desc("count"), "dst_key")
    return ranked.limit(count).select(F.col("dst_key").alias("target"))


def impact_paths(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return nodes that reach a `target`, with shortest distance (`hops`) and next hop (`via`)."""
    initial_state = targets.select(
        "target",
        F.col("target").alias("node_key"),
        F.struct(F.lit(0).alias("hops"), F.col("target").alias("via")).alias("value"),
    )
    extended_path = F.struct(
        (F.col("value.hops") + 1).alias("hops"), F.col("node_key").alias("via")
    )
    paths = propagate(initial_state, arcs_to_dependents(links), F.min, extended_path)
    return paths.select("target", "node_key", "value.*").filter(F.col("hops") > 0)


def _reached_words(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's reachable libraries, itself included, as a `value` bitmask per `word`.

    Packages with no dependents are excluded from propagation and handled in one step afterwards.
    """
    libraries = nodes.filter(F.col("in_degree") > 0)
    receivers = libraries.select(F.col("node_key").alias("receiver"))
    library_arcs, root_arcs = (
        join_skewed(arcs_to_dependents(links), receivers, "receiver", how)
        for how in ("left_semi", "left_anti")
    )
    initial_state = libraries.select(
        "node_key", "below", "weight", "word", _node_bitmask()
    )
    library_bitsets = propagate(initial_state, library_arcs, F.bit_or)
    root_bitsets = (
        join_skewed(root_arcs, library_bitsets, "node_key")
        .groupBy(F.col("receiver").alias("node_key"), "below", "weight", "word")
        .agg(F.bit_or("value").alias("value"))
    )
    return library_bitsets.unionByName(root_bitsets)


def _with_word_and_bit(nodes: DataFrame) -> DataFrame:
    indexed_nodes = nodes.withColumn("number", F.monotonically_increasing_id())
    bit = (F.col("number") % _WORD_BITS).cast("int")
    return indexed_nodes.withColumns(
        {"word": F.expr(f"number div {_WORD_BITS}"), "bit": bit}
    )


def _node_bitmask() -> Column:
    return F.expr("shiftleft(1L, bit)").alias("value")


def _explode_set_bits(words: DataFrame) -> DataFrame:
    bits = words.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
    )
    return bits.filter(F.getbit("value", "bit") == 1)


def _with_flag(nodes: DataFrame, flag_col: str) -> DataFrame:
    return nodes.withColumn(flag_col, F.lit(True))


def _build_sketch(input_col: str, name: str) -> Column:
    return F.theta_sketch_agg(F.xxhash64(input_col), _THETA_LG_NOM_ENTRIES).alias(name)
