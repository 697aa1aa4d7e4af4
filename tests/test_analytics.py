"""Test library analytics against brute-force results, including skewed dependency counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import pytest

from depcensus.analytics import adoption, similarity, together
from depcensus.operators.intervals import usable_events
from depcensus.operators.pairs import TILE_SIZE, count_shared_users
from depcensus.queries import libraries
from tests.builders import (
    to_multiset,
    run_sql_definition,
    make_document,
    event,
    group_by_key,
    collect_multiset,
)

LIBRARY_POOL = [f"lib{n}" for n in range(TILE_SIZE + 60)]


def make_edges(packages):
    return [
        (package, library)
        for package, dependencies in packages.items()
        for library in dependencies
    ]


def test_shared_user_counts_are_exact_for_packages_exceeding_tile_size(graph):
    rng = random.Random(6)
    packages = {f"p{n}": rng.sample(LIBRARY_POOL[:25], 5) for n in range(40)}
    packages |= {
        f"wide{n}": rng.sample(LIBRARY_POOL, TILE_SIZE + 20 + 10 * n) for n in range(4)
    }
    user_counts = Counter(
        library for dependencies in packages.values() for library in dependencies
    )
    pair_counts = Counter(
        pair
        for dependencies in packages.values()
        for pair in permutations(dependencies, 2)
    )
    expected = [
        (a, b, user_counts[a], user_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert collect_multiset(
        count_shared_users(graph(make_edges(packages)), 3)
    ) == to_multiset(expected)


def test_migration_counts_are_exact_for_large_commits(table):
    rng = random.Random(7)
    commits = [
        ("huge", 1, LIBRARY_POOL[10:], LIBRARY_POOL[:20]),
        ("huge", 2, LIBRARY_POOL[:1], LIBRARY_POOL[1:2]),
    ]
    commits += [(f"leaver{n}", 3, LIBRARY_POOL, []) for n in range(2)]
    commits += [
        (
            f"p{n % 30}",
            n,
            rng.sample(LIBRARY_POOL[:25], 2),
            rng.sample(LIBRARY_POOL[:25], 2),
        )
        for n in range(90)
    ]
    rows = [
        make_document(
            package, {library: [event(event_type, time)] for library in changed}
        )
        for package, time, *changes in commits
        for event_type, changed in zip(("removed", "new"), changes, strict=True)
    ]
    users, times = defaultdict(set), defaultdict(set)
    for package, time, removed, added in commits:
        for pair in product(removed, added):
            users[pair].add(package)
            times[pair].add(time)
    expected = [
        (
            old,
            new,
            len(users[old, new]),
            len(users[new, old]),
            min(timestamps),
            max(timestamps),
        )
        for (old, new), timestamps in times.items()
        if old != new and len(users[old, new]) >= 2
    ]
    assert collect_multiset(
        together.find_migrations(usable_events(table(rows, "package_docs")))
    ) == to_multiset(expected)


def test_finds_all_similar_packages_across_dependency_counts(graph):
    rng = random.Random(8)
    packages = {}
    for size in (7, 8, 10, 30, 62, 66, 79, 200):
        template = rng.sample(LIBRARY_POOL, size)
        for n in range(12):
            subset = rng.sample(template, size - rng.randint(0, size // 7))
            packages[f"w{size}n{n}"] = {
                *subset,
                *rng.sample(LIBRARY_POOL, rng.randint(0, size // 7)),
            }
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(packages.items()), 2)
        if min(len(left), len(right)) >= 8
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert {0.8, 1.0} <= {pair[3] for pair in expected}
    assert collect_multiset(
        similarity.find_similar_packages(graph(make_edges(packages)))
    ) == to_multiset(expected)


def test_frequent_itemsets_match_exhaustive_search(spark, data_dir, stored_links):
    users = group_by_key(map(reversed, stored_links))
    packages = set(group_by_key(stored_links))
    min_support = max(8, len(packages) / 100)

    def extend_itemset(itemset, itemset_users):
        for library in sorted(
            name for name in users if not itemset or name > itemset[-1]
        ):
            if len(shared_users := itemset_users & users[library]) >= min_support:
                yield [*itemset, library], len(itemset) + 1, len(shared_users), len(
                    shared_users
                ) / len(packages)
                yield from extend_itemset([*itemset, library], shared_users)

    expected = to_multiset(row for row in extend_itemset([], packages) if row[1] > 1)
    assert (
        collect_multiset(libraries.frequent_library_sets(spark, data_dir)) == expected
    )


def test_adopter_estimates_cover_every_period(spark, data_dir):
    events = run_sql_definition("usable_events", data_dir).filter("event <> 'removed'")
    yearly_rows = events.select(
        "dst_key, year(happened_at)::VARCHAR, src_key"
    ).fetchall()
    exact_adopters = group_by_key(
        ((lib, period), user)
        for lib, year, user in yearly_rows
        for period in (year, "all")
    )
    rows = libraries.approx_distinct_adopters(spark, data_dir).collect()
    exact_counts = {key: len(adopters) for key, adopters in exact_adopters.items()}
    assert {row[:2]: row.adopters for row in rows} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_yearly_sketches_merge_without_double_counting(table):
    seconds_per_year = 366 * 86_400
    rows = [
        make_document(
            f"p{n}",
            {
                "lib": [
                    event("new", n % 3 * seconds_per_year),
                    event("updated", n % 2 * seconds_per_year),
                ]
            },
        )
        for n in range(30_000)
    ]
    sketches_df = adoption.build_adopter_sketches(
        usable_events(table(rows, "package_docs"))
    )
    estimate = (
        adoption.estimate_adopters_between(sketches_df, 1971, 1972).first().adopters
    )
    assert estimate == pytest.approx(25_000, rel=0.04)


def test_lifetime_quantile_rank_error_is_within_one_percent(spark, data_dir):
    closed_edges = run_sql_definition("graph_edges", data_dir).filter(
        "valid_to IS NOT NULL"
    )
    lifetimes = dict(
        closed_edges.aggregate(
            "dst_key, list_sort(list(valid_to - valid_from))"
        ).fetchall()
    )
    rows = libraries.approx_version_lifetimes(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (name, len(lifetimes[name])) for name in lifetimes
    )
    for library, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in lifetimes[library][max(min_rank - 1, 0) : max_rank]
