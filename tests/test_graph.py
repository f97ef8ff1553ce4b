"""Tests for the graph algorithms against a reference breadth-first search in plain Python."""

from collections import defaultdict
from random import Random

import pytest

from termlake.operators import graph
from tests.building import make_df
from tests.comparing import bag

CHAIN = Random(0).sample(range(1000, 2000), 150)


def generate_random_graphs(seed: int) -> set[tuple[int, int]]:
    """Generate the edges of many small, disjoint random graphs, from sparse to dense, with cycles and self-loops."""
    rng = Random(seed)

    def sample_node(graph_id: int) -> int:
        return 20 * graph_id + rng.randrange(14)

    return {
        (sample_node(graph_id), sample_node(graph_id))
        for graph_id in range(30)
        for _ in range(graph_id + 4)
    }


def make_chain_with_cycles() -> set[tuple[int, int]]:
    """Build a chain of 150 randomly ordered nodes that passes through one 40-node cycle and ends in another."""
    return {*zip(CHAIN, CHAIN[1:]), (CHAIN[69], CHAIN[30]), (CHAIN[149], CHAIN[110])}


def compute_shortest_paths(edges: set[tuple[int, int]]) -> dict[int, dict[int, tuple]]:
    """Return the shortest path from each node to every reachable node, reversed, with ties broken lexicographically."""
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    result = {}
    for start in {node for edge in edges for node in edge}:
        visited = frontier = {start: (start,)}
        while frontier:
            candidate_paths = sorted(
                (
                    (dst, *path)
                    for node, path in frontier.items()
                    for dst in successors[node]
                    if dst not in visited
                ),
                reverse=True,
            )
            frontier = {path[0]: path for path in candidate_paths}
            visited = visited | frontier
        result[start] = visited
    return result


@pytest.fixture(params=["doubling", "without room to double"])
def links(request, monkeypatch) -> set[tuple[int, int]]:
    if request.param == "doubling":
        monkeypatch.setattr(graph, "MAX_WALKS_PER_LINK", 100)
        return generate_random_graphs(1) | make_chain_with_cycles()
    monkeypatch.setattr(graph, "MAX_WALKS_PER_LINK", 2)
    monkeypatch.setattr(graph, "MAX_LAYERS", 2)
    return generate_random_graphs(2)


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", edges)


def test_shortest_paths(spark):
    edges = generate_random_graphs(1) | make_chain_with_cycles()
    expected = [
        (src, dst, len(path) - 1)
        for src, paths in compute_shortest_paths(edges).items()
        for dst, path in paths.items()
        if src != dst
    ]
    assert bag(graph.shortest_paths(make_edges_df(spark, edges))) == bag(expected)


@pytest.mark.parametrize("with_paths", [False, True])
def test_nearest_targets_keep_all_ties_or_the_smallest_path(spark, links, with_paths):
    paths = compute_shortest_paths(links)
    targets = {
        node for node in paths if node == CHAIN[-1] or node < 1000 and node % 9 == 0
    }
    expected = []
    for node, reachable in paths.items():
        target_paths = [reachable[target] for target in targets & reachable.keys()]
        nearest = sorted(
            (node, path[0], len(path) - 1, path)
            for path in target_paths
            if len(path) == min(map(len, target_paths))
        )
        expected += nearest[:1] if with_paths else [row[:3] for row in nearest]
    targets_df = make_df(spark, "node bigint", [(target,) for target in targets])
    assert bag(
        graph.find_nearest_targets(make_edges_df(spark, links), targets_df, with_paths)
    ) == bag(expected)


def test_strongly_connected_components(spark, links):
    paths = compute_shortest_paths(links)
    components = {
        node: [other for other in reachable if node in paths[other]]
        for node, reachable in paths.items()
    }
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert bag(graph.strongly_connected_components(make_edges_df(spark, links))) == bag(
        expected
    )


def test_connected_components(spark):
    edges = (
        generate_random_graphs(3)
        | make_chain_with_cycles()
        | {(5000, leaf) for leaf in range(3000, 3100)}
    )
    paths = compute_shortest_paths(edges | {(dst, src) for src, dst in edges})
    expected = [
        (node, min(reachable))
        for node, reachable in paths.items()
        if node != min(reachable)
    ]
    assert bag(graph.connected_components(make_edges_df(spark, edges))) == bag(expected)


def test_shortest_paths_with_frontier_too_large_to_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_ROWS", 0)
    edges = generate_random_graphs(3)
    distances = (
        (src, dst, len(path) - 1)
        for src, paths in compute_shortest_paths(edges).items()
        for dst, path in paths.items()
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert bag(graph.shortest_paths(make_edges_df(spark, edges))) == bag(
            row for row in distances if row[2]
        )


def test_shortest_paths_from_selected_sources(spark, links):
    paths_by_source = {
        src: paths
        for src, paths in compute_shortest_paths(links).items()
        if src % 5 == 0
    }
    expected = [
        (src, dst, len(path) - 1)
        for src, paths in paths_by_source.items()
        for dst, path in paths.items()
    ]
    sources_df = make_df(
        spark,
        "node bigint",
        [(src,) for src in (*paths_by_source, *paths_by_source, -1)],
    )
    assert bag(
        graph.shortest_paths_from(make_edges_df(spark, links), sources_df)
    ) == bag([*expected, (-1, -1, 0)])
