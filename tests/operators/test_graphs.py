import random
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest
from clientela.operators import graph
from clientela.operators.graph import connected_components, lineage_impact, reachable
from tests.comparison import assert_same_rows, rows

EDGE_SCHEMA = "a string, b string"
VISIT_SCHEMA = "person int, store int, day date, hour int"


def bfs_distances(edges, start):
    """Return the shortest distance from `start` to each reachable node, using breadth-first search."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def test_connected_components_handle_chains_cycles_and_hubs(frame):
    rng = random.Random(1)
    cycle_nodes = rng.sample([f"s{i}" for i in range(150)], 150)
    edges = [
        *pairwise(f"c{i:03}" for i in range(300)),
        *pairwise([*cycle_nodes, cycle_nodes[0]]),
        *((f"h{i}", "hub") for i in range(200)),
        *((f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)),
        *[("7", "07"), ("07", "7"), ("7", "07"), ("alone", "alone")],
    ]
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    component_by_node = {
        node: bfs_distances(undirected_edges, node) for node in dict(undirected_edges)
    }
    assert_same_rows(
        connected_components(frame(edges, EDGE_SCHEMA), "a", "b").collect(),
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


def test_converged_components_are_excluded_from_later_iterations(frame, monkeypatch):
    original_join = graph._join_lower_neighbours
    row_counts = []

    def join_and_record_count(tree_df):
        row_counts.append(tree_df.count())
        return original_join(tree_df)

    monkeypatch.setattr(graph, "_join_lower_neighbours", join_and_record_count)
    small_component_edges = [
        (f"f{component}-{node}", f"f{component}-{node + 1}")
        for component in range(500)
        for node in range(2)
    ]
    chain_edges = list(pairwise(f"c{i:02}" for i in range(33)))
    components_df = connected_components(
        frame(small_component_edges + chain_edges, EDGE_SCHEMA), "a", "b"
    )
    assert_same_rows(
        components_df.groupBy("size").count().collect(), [(3, 1500), (33, 33)]
    )
    assert row_counts == [1032, 1032, 32, 32, 32, 32]


def test_graph_with_only_self_loops_has_no_components(frame):
    assert connected_components(frame([("a", "a")], EDGE_SCHEMA), "a", "b").isEmpty()


def test_lineage_impact_returns_shortest_depths_in_both_directions_up_to_max_depth(
    frame,
):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(60)]
    downstream = [
        (source, target, depth)
        for source in dict(edges)
        for target, depth in bfs_distances(edges, source).items()
        if 1 <= depth <= 4
    ]
    expected = [
        (source, "downstream", target, depth) for source, target, depth in downstream
    ]
    expected += [
        (target, "upstream", source, depth) for source, target, depth in downstream
    ]
    assert_same_rows(
        lineage_impact(frame(edges * 2, EDGE_SCHEMA), "a", "b", max_depth=4).collect(),
        expected,
    )


def test_reachable_starts_from_seed_nodes(frame):
    edges_df = frame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "a")], EDGE_SCHEMA)
    reachable_df = reachable(
        edges_df, "a", "b", 10, seeds=frame([("b",)], "node string")
    )
    assert rows(reachable_df) == [("b", "a", 2), ("b", "c", 1)]


def brute_force_covisits(visits, min_days):
    slots_by_person = defaultdict(set)
    for person, *slot in visits:
        if None not in slot:
            slots_by_person[person].add(tuple(slot))
    for a, b in combinations(sorted(slots_by_person), 2):
        shared_slots = slots_by_person[a] & slots_by_person[b]
        days = {day for _, day, _ in shared_slots}
        if len(days) >= min_days:
            yield a, b, len(shared_slots), len(days), len(
                {store for store, _, _ in shared_slots}
            ), max(days)
