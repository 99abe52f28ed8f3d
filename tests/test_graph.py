"""Tests for graph path algorithms: results against brute force, and checkpoint sizes."""

import random
from functools import cache

import pytest

from martflow.operators import graph
from tests.support import row_multiset, create_df


def random_parents(seed, size=14):
    """Generate a random mapping from each node to its parents.

    Most parents have slightly lower IDs, producing long paths. A few have higher IDs,
    which can introduce cycles.
    """
    rng = random.Random(seed)
    offsets = [1, 2, 2, 3, 3, 4, 4, 5, -1]
    return {
        node: [node - rng.choice(offsets) for _ in range(rng.randrange(4))]
        for node in range(size)
    }


GRAPHS = {seed: random_parents(seed) for seed in range(12)} | {
    99: {0: [0], 1: [0], 2: []}
}
EDGES = [
    (g, node, parent)
    for g in GRAPHS
    for node in GRAPHS[g]
    for parent in GRAPHS[g][node]
]
EDGE_SCHEMA = "graph int, origin int, target int"
NODE_SCHEMA = "graph int, node int, parents array<int>, weight bigint"


@pytest.fixture
def stored_sizes(spark, monkeypatch):
    """Record the row count of each checkpoint written during a graph search."""
    row_counts = []
    original_checkpoint = graph.checkpoint_counted

    def checkpoint_spy(*args):
        checkpointed_df, count = original_checkpoint(*args)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df, count

    monkeypatch.setattr(graph, "checkpoint_counted", checkpoint_spy)
    return row_counts


def reference_bfs(parents, origin):
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for parent in parents.get(node, []):
            if parent not in hops:
                hops[parent] = hops[node] + 1
                queue.append(parent)
    return [(origin, target, count) for target, count in hops.items() if count]


@pytest.mark.parametrize("origins", [None, (3, 12, 13)], ids=["all", "some"])
def test_shortest_paths(spark, origins):
    start_nodes = [
        (g, node) for g, nodes in GRAPHS.items() for node in origins or nodes
    ]
    paths_df = graph.shortest_paths(
        create_df(EDGES, EDGE_SCHEMA),
        ["graph"],
        origins and create_df(start_nodes, "graph int, origin int"),
    )
    expected = [
        (g, *path) for g, node in start_nodes for path in reference_bfs(GRAPHS[g], node)
    ]
    assert row_multiset(paths_df) == row_multiset(expected)


def test_longest_paths(spark):
    @cache
    def max_path_weight(g, node, remaining_depth):
        if not remaining_depth:
            return None
        parent_weights = [
            max_path_weight(g, parent, remaining_depth - 1)
            for parent in GRAPHS[g][node]
            if parent in GRAPHS[g]
        ]
        return (
            None
            if None in parent_weights
            else node % 4 + max(parent_weights, default=0)
        )

    nodes = [
        (g, node, [*parents, None], node % 4)
        for g in GRAPHS
        for node, parents in GRAPHS[g].items()
    ]
    paths_df = graph.longest_paths(create_df(nodes, NODE_SCHEMA), ["graph"])
    assert row_multiset(paths_df) == row_multiset(
        (g, node, max_path_weight(g, node, 20)) for g, node, _, _ in nodes
    )


def test_shortest_paths_bounds_checkpoint_count_and_size_on_long_chain(stored_sizes):
    edges_df = create_df([(0, node, node + 1) for node in range(1500)], EDGE_SCHEMA)
    paths_df = graph.shortest_paths(edges_df, origins=create_df([(0,)], "origin int"))
    assert row_multiset(paths_df) == row_multiset(
        (0, hops, hops) for hops in range(1, 1501)
    )
    assert max(stored_sizes) <= 1500 and len(stored_sizes) < 30


def test_shortest_paths_corrects_overestimated_shortcut_distances(spark):
    parents = {node: [node + 1, node + 3] for node in range(20)}
    edges_df = create_df(
        [(0, node, parent) for node in parents for parent in parents[node]], EDGE_SCHEMA
    )
    paths_df = graph.shortest_paths(edges_df, origins=create_df([(0,)], "origin int"))
    assert row_multiset(paths_df) == row_multiset(reference_bfs(parents, 0))


def test_longest_paths_bounds_checkpoint_count_and_size_on_deep_dense_graph(
    stored_sizes,
):
    nodes_df = create_df(
        [(0, n, [n - 1, n - 2, n - 3], 1) for n in range(1500)], NODE_SCHEMA
    )
    assert row_multiset(graph.longest_paths(nodes_df)) == row_multiset(
        (node, node + 1) for node in range(1500)
    )
    assert max(stored_sizes) <= 1500 and len(stored_sizes) < 30
