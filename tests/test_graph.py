"""Test graph algorithms against in-memory reference implementations.

The test graph contains a hub, a chain, cycles and disconnected components.
"""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from depcensus import storage
from depcensus.graph import communities, components, cycles, messages, rank, reach
from depcensus.graph.hubs import cut_at_hub
from depcensus.graph.messages import (
    RoutingTable,
    bidirectional_arcs,
    propagate,
    arcs_to_libraries,
)
from depcensus.operators.skew import HOT_ROWS_SETTING
from depcensus.session import temporary_settings
from tests.builders import to_multiset, group_by_key, collect_multiset


def make_test_edges():
    rng = random.Random(5)
    packages = [f"p{n}" for n in range(150)]
    edges = {
        (packages[n], rng.choice(packages[:n])) for n in range(1, 150) for _ in range(2)
    }
    edges |= {(package, "hub") for package in packages[::2]}
    edges |= set(pairwise([*(f"chain{n}" for n in rng.sample(range(9), 9)), "hub"]))
    edges |= set(pairwise(["a", "b", "c", "a", "d", "c"]))
    edges |= set(pairwise(["c", "between", "x", "y", "x", "chain4"]))
    return edges | {("", "null"), ("é", "📦"), ("📦", "é"), ("📦", "null")}


EDGES = make_test_edges()
EDGES_WITH_HUB = EDGES | {("hub", f"p{n}") for n in range(20, 40)}
EDGES_WITH_HUB |= {("hub", "null"), ("a", ""), ("p148", "é")}
NODES = sorted({node for edge in EDGES for node in edge})
DEPENDENCIES = group_by_key(EDGES)
DEPENDENTS = group_by_key(map(reversed, EDGES))


def get_hop_distances(start, neighbours):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node].difference(hops):
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def get_strongly_connected_component(node):
    return (
        get_hop_distances(node, DEPENDENCIES).keys()
        & get_hop_distances(node, DEPENDENTS).keys()
    )


def to_undirected_adjacency(edges):
    return group_by_key([*edges, *map(reversed, edges)])


def capture_return_values(monkeypatch, owner, name):
    """Patch a function and return a list that records the results of subsequent calls."""
    results, original = [], getattr(owner, name)
    monkeypatch.setattr(
        owner, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


@pytest.mark.parametrize(
    "links", [EDGES, EDGES_WITH_HUB], ids=["no hub to cut at", "cut at a hub"]
)
def test_transitive_counts(graph, links):
    def count_direct_and_transitive(node, neighbours):
        return len(neighbours[node]), len(get_hop_distances(node, neighbours)) - 1

    dependents = group_by_key(map(reversed, links))
    libraries = group_by_key(links)
    expected = [
        (
            node,
            *count_direct_and_transitive(node, dependents),
            *count_direct_and_transitive(node, libraries),
        )
        for node in NODES
    ]
    assert collect_multiset(
        reach.compute_transitive_counts(graph(links))
    ) == to_multiset(expected)


def test_transitive_counts_condense_strongly_connected_component(graph, monkeypatch):
    ring_edges = {
        (f"r{n}", f"r{(2 * n + step) % 500}") for n in range(500) for step in (1, 2)
    }
    edges = {(a, b) for a, b in ring_edges if a != b} | {
        ("top", "r0"),
        ("r0", "bottom"),
    }
    closures = capture_return_values(monkeypatch, reach, "_reached_words")
    counts = collect_multiset(
        reach.compute_transitive_counts(graph(edges)), "all_dependents", "all_libraries"
    )
    assert counts == {(500, 500): 500, (0, 501): 1, (501, 0): 1}
    assert closures[0].count() == 5


def test_propagate_does_not_shuffle_state_or_arcs(spark, graph, table, monkeypatch):
    edges_df = graph(
        {*pairwise(f"n{n}" for n in range(10)), *((f"p{n}", "hub") for n in range(200))}
    )
    initial_df = table(
        [("n0", 1), *((f"p{n}", 1) for n in range(200))], "node_key string, value int"
    )
    steps = capture_return_values(monkeypatch, RoutingTable, "advance")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_ROWS_SETTING: "1"}
    with temporary_settings(spark, settings):
        assert propagate(initial_df, bidirectional_arcs(edges_df), F.max).count() == 211
        assert (
            "Bucketed: false (disabled"
            not in steps[-1]._jdf.queryExecution().toString()
        )
    assert len(steps) == 3 and steps[-1].count() < 10


def test_propagate_does_not_shuffle_state_with_composite_key(
    spark, graph, table, monkeypatch
):
    plans = []
    original_bucketed_table = messages.bucketed_table

    @contextmanager
    def bucketed_table_spy(*args):
        with original_bucketed_table(*args) as append:
            yield lambda df: plans.append(
                df._jdf.queryExecution().toString()
            ) or append(df)

    monkeypatch.setattr(messages, "bucketed_table", bucketed_table_spy)
    initial_df = table([("a", 0, 1)], "node_key string, word int, value int")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        converged_df = propagate(
            initial_df, arcs_to_libraries(graph({("a", "b")})), F.max
        )
        assert collect_multiset(converged_df) == to_multiset([("a", 0, 1), ("b", 0, 1)])
    scans = [
        line
        for line in plans[-1].splitlines()
        if "FileScan" in line and "unsent" not in line
    ]
    assert scans and all("Bucketed: true" in scan for scan in scans)


def test_reachable_targets_span_multiple_bitset_words(graph, table):
    targets = [(node, index % 130) for index, node in enumerate(NODES)]
    expected = {
        (dependent, target)
        for node, target in targets
        for dependent in get_hop_distances(node, DEPENDENTS)
    }
    result_df = reach.find_reachable_targets(
        graph(EDGES), table(targets, "node_key string, target long")
    )
    assert collect_multiset(result_df) == to_multiset(expected)


def test_min_propagation_converges_on_cycle_with_repeated_updates(
    graph, table, monkeypatch
):
    path = [f"n{n}" for n in (*range(12), 6)]
    initial_df = table(
        [(node, n) for n, node in enumerate(path[:-1])], "node_key string, value int"
    )
    steps = capture_return_values(monkeypatch, RoutingTable, "advance")
    monkeypatch.setattr(messages, "count", lambda: range(6))
    converged_df = propagate(
        initial_df, arcs_to_libraries(graph(pairwise(path))), F.min
    )
    assert collect_multiset(converged_df, "value") == {(0,): 12}
    assert len(steps) == 3


def test_cut_at_hub_requires_highly_connected_hub(graph):
    assert cut_at_hub(graph(EDGES)).above.isEmpty()
    ancestors = get_hop_distances("hub", group_by_key(map(reversed, EDGES_WITH_HUB)))
    descendants = get_hop_distances("hub", group_by_key(EDGES_WITH_HUB))
    remaining_edges = [
        (src, dst)
        for src, dst in EDGES_WITH_HUB
        if not (src in ancestors and dst in descendants)
    ]
    assert collect_multiset(cut_at_hub(graph(EDGES_WITH_HUB)).links) == to_multiset(
        remaining_edges
    )


def test_dependent_estimates_are_within_tolerance_beyond_sketch_size(table):
    fan_in_edges = {
        (f"user{n}", f"gate{intermediate}")
        for n in range(6000)
        for intermediate in (n % 5, n % 7)
    }
    fan_in_edges |= {(f"gate{intermediate}", "hub") for intermediate in range(7)}
    edges_by_day = {
        date(2014, 1, 1): EDGES_WITH_HUB,
        date(2015, 1, 1): EDGES,
        date(2016, 1, 1): fan_in_edges,
    }
    dated_edges = [
        (day, *edge) for day, edges in edges_by_day.items() for edge in edges
    ]
    edges_df = table(dated_edges, "as_of date, src_key string, dst_key string")
    rows = reach.estimate_dependents(edges_df).collect()

    dependents = {
        day: group_by_key(map(reversed, edges)) for day, edges in edges_by_day.items()
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, n) for day in edges_by_day for n in dependents[day]
    )
    for day, node, direct_count, estimate in rows:
        assert direct_count == len(dependents[day][node]) <= estimate
        assert estimate == pytest.approx(
            len(get_hop_distances(node, dependents[day])) - 1, rel=0.07
        )


def test_impact_paths(graph):
    expected = []
    for target in sorted(NODES, key=lambda node: -len(DEPENDENTS[node]))[:3]:
        hops = get_hop_distances(target, DEPENDENTS)
        for node in hops.keys() - {target}:
            next_hop = min(
                neighbour
                for neighbour in DEPENDENCIES[node]
                if hops.get(neighbour) == hops[node] - 1
            )
            expected.append((target, node, hops[node], next_hop))
    edges_df = graph(EDGES)
    assert collect_multiset(
        reach.impact_paths(edges_df, reach.top_nodes_by_in_degree(edges_df, 3))
    ) == to_multiset(expected)


def test_pagerank_matches_linear_system_solution(graph):
    transition_matrix = np.zeros((len(NODES), len(NODES)))
    for column, node in enumerate(NODES):
        successors = DEPENDENCIES[node] or NODES
        transition_matrix[
            [NODES.index(successor) for successor in successors], column
        ] = 1 / len(successors)
    solution = np.linalg.solve(
        np.eye(len(NODES)) - 0.85 * transition_matrix, np.full(len(NODES), 0.15)
    )
    rows = rank.package_rank(graph(EDGES)).orderBy("node_key").collect()
    assert [row.score for row in rows] == pytest.approx(solution, rel=1e-6)
    assert [row.dependents for row in rows] == [len(DEPENDENTS[node]) for node in NODES]


def test_connected_components(table, graph):
    neighbours = to_undirected_adjacency(EDGES)
    component_by_node = {
        node: get_hop_distances(node, neighbours) for node in [*NODES, "alone"]
    }
    result_df = components.connected_components(
        table(zip(component_by_node), "node_key string"), graph(EDGES)
    )
    assert collect_multiset(result_df) == to_multiset(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_strongly_connected_components(graph):
    expected = [
        (node, min(component), len(component), len(DEPENDENCIES[node] & component))
        for node in NODES
        if len(component := get_strongly_connected_component(node)) > 1
    ]
    assert len(expected) == 8
    assert collect_multiset(
        cycles.find_strongly_connected_components(graph(EDGES))
    ) == to_multiset(expected)


def test_topological_levels(graph):
    scc_ids = {node: min(get_strongly_connected_component(node)) for node in NODES}
    successors = group_by_key(
        (scc_ids[src], scc_ids[dst])
        for src, dst in EDGES
        if scc_ids[src] != scc_ids[dst]
    )

    @cache
    def get_level(scc_id):
        return 1 + max(map(get_level, successors[scc_id]), default=-1)

    expected = [(node, scc_id, get_level(scc_id)) for node, scc_id in scc_ids.items()]
    assert collect_multiset(cycles.build_levels(graph(EDGES))) == to_multiset(expected)


def compute_modularity(rows, edges):
    neighbours = to_undirected_adjacency(edges)
    members = group_by_key((row.community, row.node_key) for row in rows)
    expected_rows = (
        (node, min(community), len(community), len(neighbours[node]))
        for community in members.values()
        for node in community
    )
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert Counter(row.node_key for row in rows) == Counter(neighbours.keys())
    assert all(
        community <= get_hop_distances(label, neighbours).keys()
        for label, community in members.items()
    )
    total_degree = sum(map(len, neighbours.values()))
    return sum(
        sum(len(neighbours[node] & community) for node in community) / total_degree
        - (sum(len(neighbours[node]) for node in community) / total_degree) ** 2
        for community in members.values()
    )


def test_communities_have_high_modularity(graph, stored_links):
    rows = communities.package_communities(graph(stored_links)).collect()
    assert compute_modularity(rows, stored_links) > 0.4


def test_star_graph_forms_single_community(graph):
    star_edges = {(f"p{n}", "hub") for n in range(6)} | {("hub", "p0")}
    rows = communities.package_communities(graph(star_edges)).collect()
    assert compute_modularity(rows, star_edges) == 0


def test_community_detection_does_not_broadcast(graph, monkeypatch):
    plans, original_store = [], storage._store

    def store_spy(df, folder):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, folder)

    monkeypatch.setattr(storage, "_store", store_spy)
    edges = {*pairwise("abca"), *pairwise("xyzx"), ("a", "x")}
    rows = storage.materialize(communities.package_communities(graph(edges))).collect()
    assert compute_modularity(rows, edges) > 0.3
    assert not [plan for plan in plans if "Broadcast" in plan]
