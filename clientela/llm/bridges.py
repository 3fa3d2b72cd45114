"""Recover edges between components of a neighbour graph that were dropped because neighbour lists were full."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import iter_key_runs
from clientela.llm.neighbour_graph import UnitVectors
from clientela.llm.tiles import TILE_KEYS, deal_into_tiles
from clientela.operators.joins import skew_join, with_group_totals
from clientela.sources.workspace import StagingArea

_PAIR_SCHEMA = "node long, neighbour long, cosine double, component long, other long"
# Angular tolerance in radians, well above any floating-point rounding error.
_TOLERANCE = 1e-5


def dot_product(first: str, second: str) -> Column:
    """Compute the dot product of two vector columns."""
    return F.aggregate(
        F.zip_with(first, second, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def find_bridges(
    vectors_df: DataFrame, threshold: float, tile_size: int, staging: StagingArea
) -> DataFrame:
    """Return at least one edge for each pair of components connected by an edge with a ``crowded`` endpoint.

    ``vectors_df`` has ``node``, ``group``, a unit ``vector``, ``component`` and ``crowded`` (its neighbour list is full).
    Each bridge links a ``node`` in ``component`` to a ``neighbour`` in ``other`` and includes their ``cosine`` similarity.

    A component's crowded vectors form a *cluster*, with one of them as its center. By the triangle inequality, a vector
    can have an edge to the cluster only if its angle to the center is at most the cluster radius plus the threshold
    angle. All vectors are therefore compared with the centers in their group, and only candidates within that bound
    that are not already connected by an edge to the center are compared with the full cluster.
    """
    clusters_df = vectors_df.filter("crowded").select(
        "group", "node", "vector", "component"
    )
    vectors_df = vectors_df.select(*clusters_df.columns)
    centers_df = staging.keep(
        _compute_cluster_centers(clusters_df, threshold)
    ).withColumn("probing", F.lit(True))
    search_df = centers_df.unionByName(
        vectors_df.withColumn("probing", F.lit(False)), allowMissingColumns=True
    )
    near_pairs_df = staging.keep(_find_near_pairs(search_df, threshold, tile_size))
    is_edge = F.col("cosine") >= threshold
    candidates_df = near_pairs_df.filter(~is_edge).select(
        *alias_columns(group="component", node="neighbour", guest=F.lit(True))
    )
    if candidates_df.isEmpty():
        return near_pairs_df

    members_df = clusters_df.withColumns(
        {"group": F.col("component"), "guest": F.lit(False)}
    )
    members_df = skew_join(
        members_df, candidates_df.select("group").distinct(), ["group"], "left_semi"
    )
    search_df = staging.keep(
        members_df.unionByName(
            skew_join(candidates_df, vectors_df.drop("group"), ["node"], "inner")
        )
    )
    search_df = with_group_totals(
        search_df, ["group"], few_guests=2 * F.count_if("guest") <= F.count("*")
    )
    search_df = search_df.withColumns(
        {"probing": F.col("guest") == F.col("few_guests"), "reach": F.lit(threshold)}
    )
    return near_pairs_df.filter(is_edge).union(
        staging.keep(_find_near_pairs(search_df, threshold, tile_size))
    )


def _compute_cluster_centers(clusters_df: DataFrame, threshold: float) -> DataFrame:
    """Return each cluster's center and ``reach``, the minimum cosine to the center needed for an edge to any member."""

    def to_angle(cosine: Column) -> Column:
        return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))

    center = F.min_by("vector", "node")
    with_center_df = skew_join(
        clusters_df,
        clusters_df.groupBy("component").agg(center.alias("centre")),
        ["component"],
    )
    max_angle = (
        to_angle(F.min(dot_product("vector", "centre")))
        + to_angle(F.lit(threshold))
        + _TOLERANCE
    )
    min_cosine = F.when(max_angle < np.pi, F.cos(max_angle)).otherwise(-np.inf)
    return with_center_df.groupBy("group", "component").agg(
        *alias_columns(node=F.min("node"), vector=center, reach=min_cosine)
    )


def _find_near_pairs(
    search_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compare each group's ``probing`` vectors with the rest to find cross-component pairs with cosine >= ``reach``."""
    tiles = deal_into_tiles(search_df.withColumn("size", F.lit(1)), tile_size).groupBy(
        *TILE_KEYS
    )
    return tiles.applyInArrow(
        lambda tile: _find_near_pairs_in_tile(tile, threshold), _PAIR_SCHEMA
    )


def _find_near_pairs_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return one edge per component pair if the tile has any, else each target within ``reach`` and its nearest probe."""
    tile = tile.sort_by("component")
    vectors = UnitVectors(tile["vector"])[0 : len(tile)]
    nodes, components, min_cosines, probing, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("node", "component", "reach", "probing", "is_probe", "is_target")
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target & ~probing)
    cosines = vectors[probes] @ vectors[targets].T
    target_components = components[targets]
    is_near = (cosines >= min_cosines[probes, None]) & (
        components[probes, None] != target_components
    )
    matched_rows = np.flatnonzero(is_near.any(axis=1))
    output_mask = np.zeros_like(is_near)
    for run in iter_key_runs(components[probes[matched_rows]]):
        columns = np.flatnonzero(is_near[matched_rows[run]].any(axis=0))
        rows = matched_rows[run][
            cosines[np.ix_(matched_rows[run], columns)].argmax(axis=0)
        ]
        edges = np.flatnonzero(cosines[rows, columns] >= threshold)
        linked_components, first_indices = np.unique(
            target_components[columns[edges]], return_index=True
        )
        keep_mask = ~np.isin(target_components[columns], linked_components)
        keep_mask[edges[first_indices]] = True
        output_mask[rows, columns] = keep_mask
    rows, columns = np.nonzero(output_mask)
    pairs = {
        "node": nodes[probes[rows]],
        "neighbour": nodes[targets[columns]],
        "cosine": cosines[rows, columns],
    }
    return pa.table(
        pairs
        | {"component": components[probes[rows]], "other": target_components[columns]}
    )
