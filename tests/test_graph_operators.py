"""Test the graph operators against brute-force results on long chains, large cycles and hubs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cubewright.operators.components import connected_components
from cubewright.operators.cooccurrence import SLICE_SIZE, repeated_pairs
from cubewright.operators.hierarchy import resolve_roots, subtree_totals
from cubewright.scratch import materialise
from tests.support import values


def create_materialised_df(spark, rows, schema):
    return materialise(spark.createDataFrame(rows, schema).coalesce(2), "test")


@pytest.fixture
def parents():
    rng = random.Random(5)
    chain = {n: n - 1 for n in range(1, 70)} | {0: None}
    orphans = {n: n + 1 for n in range(100, 117)}
    cycle = {200 + n: 200 + (n + 7) % 37 for n in range(37)}
    tail = {n: n - 1 for n in range(301, 340)} | {300: 210}
    branches = {n: rng.choice([*cycle, *range(400, n)]) for n in range(400, 480)}
    hub = dict.fromkeys(range(500, 700), 3)
    short_cycles = {-1: -1, -2: -2, -3: -2, -4: -5, -5: -4}
    random_graph = {n: rng.randrange(800, 860) for n in range(800, 860)}
    return (
        chain
        | orphans
        | cycle
        | tail
        | branches
        | hub
        | short_cycles
        | random_graph
        | {999: None}
    )


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_roots_matches_brute_force(spark, parents):
    def get_expected_row(node):
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        if next_parent in parents:
            return node, None, None, "cyclic"
        return (
            node,
            path[-1],
            len(path) - 1,
            "rooted" if next_parent is None else "orphaned",
        )

    nodes = create_materialised_df(
        spark, list(parents.items()), "node long, parent long"
    )
    assert values(resolve_roots(nodes)) == [
        get_expected_row(node) for node in sorted(parents)
    ]


def test_subtree_totals_match_brute_force(spark, parents):
    subtree_depths = defaultdict(dict)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, node)):
            subtree_depths[ancestor][node] = distance
    expected = [
        (node, len(subtree), sum(subtree), max(subtree.values()), max(subtree))
        for node, subtree in sorted(subtree_depths.items())
        if len(subtree) > 1
    ]
    rows = [(node, parent, node, node) for node, parent in parents.items()]
    nodes = create_materialised_df(
        spark, rows, "node long, parent long, amount long, peak long"
    )
    totals = subtree_totals(nodes, sums=["amount"], maxima=["peak"])
    assert values(totals, "node", "size", "amount", "height", "peak") == expected


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = random.Random(7).sample(range(200), 200)
    expected = [set(chain), set(range(300, 400)), {500, 501}, {-1, -2}]
    edges = [
        *zip(chain, chain[1:]),
        *((350, n) for n in range(300, 400)),
        (500, 501),
        (-1, -2),
    ]
    actual = defaultdict(set)
    for node, component in values(
        connected_components(create_materialised_df(spark, edges, "a long, b long"))
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_repeated_pairs_match_brute_force(spark, at_any_size):
    rng = random.Random(11)
    sizes = [
        SLICE_SIZE + 40,
        SLICE_SIZE + 40,
        SLICE_SIZE + 5,
        *rng.choices([1, 2, 3, 8], k=300),
    ]
    baskets = [sorted({0, *rng.sample(range(800), size - 1)}) for size in sizes]
    member_counts = Counter(member for basket in baskets for member in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]
    rows = [(key, member) for key, basket in enumerate(baskets) for member in basket]
    assert (
        values(
            repeated_pairs(
                create_materialised_df(spark, rows, "basket long, member long")
            )
        )
        == expected
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    # Enumerating every pair in this basket would produce 20 billion rows.
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS member")
    small_df = create_materialised_df(
        spark, [(1, 5), (1, 6), (1, -1)], "basket long, member long"
    )
    assert values(repeated_pairs(large_df.union(small_df))) == [(5, 6, 2, 2, 2)]
