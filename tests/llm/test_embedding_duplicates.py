"""Test NN-descent against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from clientela.llm import bridges, embedding_duplicates
from clientela.llm.embedding_duplicates import find_embedding_duplicates
from clientela.llm.jobs import embedding_near_duplicates
from clientela.llm.neighbour_graph import NNDescentSettings, refine_graph
from clientela.sources.workspace import StagingArea
from tests.llm.corpus import find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def compute_degrees_and_components(adjacency):
    components = find_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), component_id)
        for node, component_id in components.items()
    ]


def collect_degrees_and_components(result):
    return sorted(
        map(tuple, result.vectors.select("vec_id", "n_links", "component_id").collect())
    )


def generate_clusters(centres, size):
    vectors = np.repeat(
        np.pad(centres, ((0, 0), (0, 16 - centres.shape[1]))), size, axis=0
    )
    return vectors + 0.001 * np.random.default_rng(3).normal(size=vectors.shape)


def chained_crowds():
    """Generate four chained clusters; the middle two fill their neighbour lists with weaker edges to the outer two."""
    angles = np.cumsum(np.arccos([1, 0.94, 0.96, 0.94]))
    return generate_clusters(np.column_stack([np.cos(angles), np.sin(angles)]), 40)


def variant_crowds(size=40):
    """Generate four clusters where all pairs are edges, but each fills its neighbour lists with the opposite cluster."""
    return generate_clusters(
        np.column_stack([np.ones(4), 0.15 * np.vstack([np.eye(2), -np.eye(2)])]), size
    )


def test_edges_and_components_match_brute_force(frame):
    rng = np.random.default_rng(0)
    cluster_specs = [
        (150, 0.03),
        (120, 0.27),
        (120, 0.18),
        (20, 0.1),
        (5, 0.0),
        *[(2, 0.25)] * 40,
        *[(1, 0.0)] * 300,
    ]
    vectors = [
        rng.normal(size=32) + spread * rng.normal(size=(count, 32))
        for count, spread in cluster_specs
    ]
    chain = np.cumsum(
        rng.normal(size=(30, 32)) * np.append(1, np.full(29, 0.3))[:, None], axis=0
    )
    vectors = np.concatenate([*vectors, chain, vectors[0][:10], vectors[1][:10]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = frame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDING_SCHEMA,
    )
    result = find_embedding_duplicates(df, "label", tile_size=50)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum(), component_id, node == component_id)
        for node, component_id in components.items()
    ]
    assert (
        sorted(map(tuple, result.vectors.drop("representative").collect())) == expected
    )
    assert all(adjacency[edge.first, edge.second] for edge in result.edges.collect())
    assert result.recall == 1


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    frame, tile_rows
):
    vectors = 1 + 0.05 * np.random.default_rng(2).normal(size=(3000, 16))
    tile_row_counts = tile_rows(embedding_duplicates)
    result = find_embedding_duplicates(
        frame(enumerate(vectors.tolist()), "vec_id long, embedding array<double>")
    )
    assert result.vectors.select("n_links", "component_id").distinct().collect() == [
        (2999, 0)
    ]
    assert tile_row_counts == [0] and result.edges.count() <= 32 * 3000


@pytest.mark.parametrize("crowds", [chained_crowds, variant_crowds])
def test_clusters_are_merged_when_neighbour_lists_are_full(frame, crowds):
    vectors = crowds()
    df = frame(enumerate(vectors.tolist()), "vec_id long, embedding array<double>")
    result = find_embedding_duplicates(df, tile_size=50)
    adjacency = build_adjacency_matrix(vectors)
    assert collect_degrees_and_components(result) == compute_degrees_and_components(
        adjacency
    )
    edges = [(edge.first, edge.second) for edge in result.edges.collect()]
    assert all(adjacency[edge] for edge in edges)
    assert set(find_connected_components(range(len(vectors)), edges).values()) == {0}


def test_nearby_clusters_are_merged_without_pairwise_comparison(frame, tile_rows):
    bridge_row_counts = tile_rows(bridges)
    degree_row_counts = tile_rows(embedding_duplicates)
    df = frame(
        enumerate(variant_crowds(300).tolist()), "vec_id long, embedding array<double>"
    )
    assert collect_degrees_and_components(
        find_embedding_duplicates(df, tile_size=50)
    ) == [(node, 1199, 0) for node in range(1200)]
    assert sum(bridge_row_counts) < 2 * 1200 and degree_row_counts == [0]


def test_bridges_connect_exactly_the_components_linked_by_saturated_nodes(spark, frame):
    rng = np.random.default_rng(4)
    unit_vectors = rng.normal(size=(600, 4))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    components = np.where(
        rng.random(600) < 0.1, 100 + np.arange(600), (unit_vectors > 0) @ [1, 2, 4, 8]
    )
    components[unit_vectors[:, 0] < 0.4] = 16
    is_saturated = rng.random(600) < 0.8
    rows = zip(
        range(600),
        unit_vectors.tolist(),
        components.tolist(),
        is_saturated.tolist(),
        strict=True,
    )
    vectors_df = frame(
        rows, "node long, vector array<double>, component long, crowded boolean"
    )
    with StagingArea(spark) as staging:
        bridge_rows = bridges.find_bridges(
            vectors_df.selectExpr("*", "0L AS group"), 0.93, 50, staging
        ).collect()
    adjacency = (
        build_adjacency_matrix(unit_vectors)
        & (is_saturated[:, None] | is_saturated)
        & (components[:, None] != components)
    )
    assert all(adjacency[bridge.node, bridge.neighbour] for bridge in bridge_rows)
    component_pairs = {
        frozenset((bridge.component, bridge.other)) for bridge in bridge_rows
    }
    assert component_pairs == set(
        map(frozenset, components[np.argwhere(adjacency)].tolist())
    )


def run_single_iteration_search(frame, target_recall):
    """Run one iteration on a dense cluster, scattered vectors, exact duplicates of both and a pair with another label."""
    scattered = np.pad(
        np.random.default_rng(5).normal(size=(300, 5)), ((0, 0), (0, 11))
    )
    vectors = np.concatenate([generate_clusters(np.ones((1, 16)), 300), scattered])
    vectors = np.concatenate([vectors, vectors[280:320], vectors[:2]])
    labels = (np.arange(len(vectors)) >= 640).astype(int)
    df = frame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDING_SCHEMA,
    )
    settings = NNDescentSettings(
        trees=1, leaf_size=64, max_iterations=1, target_recall=target_recall
    )
    with pytest.warns(UserWarning, match="not settled"):
        result = find_embedding_duplicates(df, "label", settings, tile_size=200)
    return result, build_adjacency_matrix(vectors) & (labels[:, None] == labels)


def test_recall_compares_final_degrees_with_brute_force(frame):
    result, adjacency = run_single_iteration_search(frame, target_recall=0)
    degrees = dict(
        result.vectors.filter("vec_id = representative")
        .select("vec_id", "n_links")
        .collect()
    )
    assert result.recall == pytest.approx(
        sum(degrees.values()) / adjacency[list(degrees)].sum()
    )
    assert result.recall < 1


def test_label_below_target_recall_falls_back_to_exact_search(frame):
    result, adjacency = run_single_iteration_search(frame, target_recall=0.99)
    assert collect_degrees_and_components(result) == compute_degrees_and_components(
        adjacency
    )
    assert result.recall == 1


def test_refinement_recovers_neighbours_missed_by_small_leaves(spark, frame):
    vectors = np.random.default_rng(1).normal(size=(1500, 5))
    nodes_df = frame(
        enumerate(vectors.tolist()), "node long, vector array<double>"
    ).selectExpr("*", "0L AS group")
    with StagingArea(spark) as staging:
        with pytest.warns(UserWarning, match="not settled"):
            unconverged = refine_graph(
                nodes_df,
                NNDescentSettings(trees=2, leaf_size=4, max_iterations=1),
                staging,
            )
        converged = refine_graph(
            nodes_df, NNDescentSettings(trees=2, leaf_size=4, tolerance=0.01), staging
        )
    assert (
        unconverged.recall < 0.9
        and converged.recall >= 0.99
        and converged.iterations <= 6
    )


def test_handles_edge_case_rows_and_conflicting_column_names(frame, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    valid = [[1.0, 0.0], [1e200, 1e198], [1e-200, 0.0]]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*valid, *invalid, [1.0, 0.0, 0.0]])
    ]
    rows += [
        rows[0],
        (20, valid[0], None),
        (21, valid[0], None),
        (22, valid[0], 2),
        (None, valid[0], 1),
    ]
    df = frame(
        [(*row, "x", "y") for row in rows],
        f"{EMBEDDING_SCHEMA}, node string, group string",
    )
    result_df = find_embedding_duplicates(df, "label").vectors.select(
        "vec_id", "n_links", "component_id"
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(3, 16), 20, 21, 22)]
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        *singletons,
    ]


def test_empty_table(frame):
    assert find_embedding_duplicates(frame([], EMBEDDING_SCHEMA)).vectors.count() == 0


def generate_duplicate_pairs(count):
    """Generate vectors where each even-indexed vector is a near-duplicate of the next one only."""
    rng = np.random.default_rng(6)
    return np.repeat(rng.normal(size=(count // 2, 48)), 2, axis=0) + 0.05 * rng.normal(
        size=(count, 48)
    )


@pytest.mark.parametrize(
    ("step", "audited_links", "recall"), [(1, 60, 1), (2, 0, None)]
)
def test_audit_samples_every_fiftieth_id_and_reports_no_recall_without_edges(
    frame, step, audited_links, recall
):
    rows = [
        (1 + step * i, vector, 0)
        for i, vector in enumerate(generate_duplicate_pairs(3000).tolist())
    ]
    result = find_embedding_duplicates(
        frame(rows, EMBEDDING_SCHEMA), settings=NNDescentSettings(extra_audited=0)
    )
    assert (result.audited_links, result.recall) == (audited_links, recall)


def test_large_label_below_target_recall_retries_refinement_before_exact_search(
    frame, tile_rows
):
    vectors = np.random.default_rng(5).normal(size=(600, 5))
    tile_row_counts = tile_rows(embedding_duplicates)
    settings = NNDescentSettings(
        trees=2, leaf_size=8, max_iterations=1, target_recall=0.97
    )
    df = frame(enumerate(vectors.tolist()), "vec_id long, embedding array<double>")
    with pytest.warns(UserWarning, match="not settled"):
        result = find_embedding_duplicates(df, settings=settings, tile_size=30)
    assert result.recall >= 0.97 and tile_row_counts == [0, 0]


def test_cosine_threshold_is_inclusive(frame):
    rows = [
        (0, [1.0, 0.0, 0.0, 0.0], 0),
        (1, [1.0, 1.0, 1.0, 1.0], 0),
        (2, [0.999, -1.0, -1.0, -1.0], 0),
    ]
    result = find_embedding_duplicates(
        frame(rows, EMBEDDING_SCHEMA), settings=NNDescentSettings(threshold=0.5)
    )
    assert collect_degrees_and_components(result) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_job_matches_duplicate_pairs_only_within_label(spark, frame, tmp_path):
    rows = [
        (vec_id, vector, int(vec_id % 4 == 3))
        for vec_id, vector in enumerate(generate_duplicate_pairs(200).tolist())
    ]
    frame(rows, EMBEDDING_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = embedding_near_duplicates(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(row.n_links, row.kept) for row in actual] == [
        (1, True),
        (1, False),
        (0, True),
        (0, True),
    ] * 50
    assert (actual[0].audited_links, actual[0].audited_recall) == (100, 1)
