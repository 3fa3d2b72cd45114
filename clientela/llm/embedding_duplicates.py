"""Near-duplicate detection for embeddings, using the connected components of a nearest-neighbour graph."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column, alias_columns
from clientela.functions.numbers import holds
from clientela.llm.bridges import dot_product, find_bridges
from clientela.llm.neighbour_graph import (
    NNDescentSettings,
    NeighbourGraph,
    UnitVectors,
    audit_links,
    is_audited,
    refine_graph,
    link_recall,
)
from clientela.llm.staging import lean_staging
from clientela.llm.tiles import TILE_KEYS, deal_into_tiles
from clientela.operators.graph import connected_components
from clientela.operators.joins import skew_join, with_group_totals
from clientela.operators.rows import keep_latest
from clientela.sources.workspace import StagingArea, materialize

# For groups spanning up to this many tiles, an all-pairs comparison is cheaper than another refinement pass.
_MAX_EXACT_TILES = 16


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Result of a near-duplicate search, with its audited ``recall`` and number of ``iterations``.

    ``recall`` compares the final link counts of the audited vectors with brute force, excluding their own exact
    duplicates. It is based on ``audited_links`` ground-truth links, and is ``None`` if there are none.

    ``vectors`` has one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected
    component), ``kept`` and ``representative`` (the smallest id among its exact duplicates). ``edges`` has ``first``,
    ``second`` and ``cosine`` for links between representatives. Links resolved by exact search are all counted, but
    ``edges`` only lists enough of them to connect each component.
    """

    vectors: DataFrame
    edges: DataFrame
    recall: float | None
    audited_links: int
    iterations: int


def find_embedding_duplicates(
    embeddings: DataFrame,
    within: ColumnOrName | None = None,
    settings: NNDescentSettings = NNDescentSettings(),
    tile_size: int = 2048,
) -> EmbeddingDuplicates:
    """Link ``vec_id``/``embedding`` rows whose double-precision cosine similarity is at or above the threshold.

    Vectors are compared only if they have the same dimension and, when ``within`` is given, the same non-null value for
    it. A vector that is null, empty or zero, or has a null or non-finite element, gets no links. Rows with a null id
    are dropped, and duplicate ids keep the greatest vector. Other columns may have any name, and empty input gives
    empty output.

    Exact duplicates are collapsed into one vector before the search. Crowded vectors, which have more links than fit in
    a neighbour list, are resolved exactly afterwards. The components they connect are merged first, then their links
    are counted: geometrically within a component's core, and otherwise in ``tile_size`` by ``tile_size`` blocks.

    The counts are then audited. Groups below ``target_recall`` are refined again with longer neighbour lists. Exact
    search is the fallback for groups that still miss the target, and is used directly if all failing groups are small.
    """
    with lean_staging(embeddings.sparkSession) as staging:
        prepared = staging.keep(
            _prepare_vectors(
                embeddings, F.lit(0) if within is None else as_column(within)
            )
        )
        audited = F.bool_or(is_audited("vec_id", prepared.count(), settings))
        nodes = prepared.dropna().groupBy("group", "vector")
        nodes = staging.keep(
            nodes.agg(
                *alias_columns(
                    node=F.min("vec_id"), copies=F.count("*"), audited=audited
                )
            )
        )
        audit = staging.keep(
            audit_links(nodes, settings, F.col("copies"), F.col("audited"))
        )
        graph = refine_graph(nodes, settings, staging, audit)
        links, counts = _repair_low_recall_groups(
            nodes, graph, settings, tile_size, staging
        )
        metrics = link_recall(F.col("linked"), "true_rows"), F.zeroifnull(
            F.sum("true_rows")
        )
        recall, audited_links = (
            audit.join(counts.select("node", "linked"), "node", "left")
            .agg(*metrics)
            .first()
        )

        joined = skew_join(
            prepared,
            nodes.join(counts.drop("group"), "node", "left"),
            ["group", "vector"],
        )
        component = F.coalesce("component", "node", "vec_id")
        output_columns = alias_columns(
            n_links=F.coalesce("linked", F.lit(0))
            + F.coalesce(F.col("copies") - 1, F.lit(0)),
            component_id=component,
            kept=F.col("vec_id") == component,
            representative=F.coalesce("node", "vec_id"),
        )
        vectors = materialize(joined.select("vec_id", *output_columns))
    endpoints = alias_columns(
        first=F.least("node", "neighbour"), second=F.greatest("node", "neighbour")
    )
    edges = links.groupBy(*endpoints).agg(F.max("cosine").alias("cosine"))
    return EmbeddingDuplicates(vectors, edges, recall, audited_links, graph.iterations)


def _prepare_vectors(embeddings: DataFrame, within: ColumnOrName) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector`` and comparison ``group`` (null if it cannot be compared)."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull(within) & is_finite & F.exists(vector, lambda value: value != 0)
    )
    group = F.when(is_valid, F.xxhash64(within, F.size(vector)))
    vectors = embeddings.select(
        *alias_columns(vec_id=F.col("vec_id").cast("long"), group=group, vector=vector)
    )
    return keep_latest(vectors.dropna(subset=["vec_id"]), ["vec_id"], ["vector"])


def _build_links_and_counts(
    neighbour_lists: DataFrame, threshold: float, tile_size: int, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return links that connect each component, and counts of all links that are listed or have a crowded endpoint."""
    links = materialize(
        neighbour_lists.select("node", "copies", "crowded", F.inline("links"))
    )
    components = connected_components(links, "node", "neighbour").drop("size")
    columns = ("node", "group", _l2_normalize("vector"), "copies", "crowded")
    is_isolated = (F.size("links") == 0) & ~F.col("crowded")
    isolated_nodes = neighbour_lists.filter(is_isolated).select(
        *columns, F.col("node").alias("component")
    )
    members = (
        neighbour_lists.filter(~is_isolated)
        .select(*columns)
        .join(components, "node", "left")
    )
    members = staging.keep(
        members.withColumn("component", F.coalesce("component", "node"))
    )

    connecting_links = links.select("node", "neighbour", "cosine")
    bridges = find_bridges(
        members.unionByName(isolated_nodes), threshold, tile_size, staging
    )
    if not bridges.isEmpty():
        connecting_links = connecting_links.union(
            materialize(bridges.select(*connecting_links.columns))
        )
        merged_ids = connected_components(bridges, "component", "other").select(
            *alias_columns(component="node", merged="component")
        )
        members = skew_join(members, merged_ids, ["component"]).unionByName(
            skew_join(isolated_nodes, merged_ids, ["component"], "inner")
        )
        members = staging.keep(
            members.withColumn("component", F.coalesce("merged", "component")).drop(
                "merged"
            )
        )
    members = staging.keep(_assign_roles(members, threshold))
    return connecting_links, staging.keep(
        _count_links(links, members, threshold, tile_size)
    )


def _find_low_recall_groups(
    target_recall: float,
    audit: DataFrame,
    neighbour_lists: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Return each ``group`` whose recall is below ``target_recall``.

    Crowded vectors are evaluated separately so that their many links cannot mask low recall among the rest.
    """
    audited = audit.join(neighbour_lists.select("node", "crowded"), "node").join(
        counts.select("node", "linked"), "node", "left"
    )
    recalls = audited.groupBy("group", "crowded").agg(
        link_recall(F.col("linked"), "true_rows").alias("recall")
    )
    return recalls.filter(F.col("recall") < target_recall).select("group").distinct()


def _repair_low_recall_groups(
    nodes: DataFrame,
    graph: NeighbourGraph,
    settings: NNDescentSettings,
    tile_size: int,
    staging: StagingArea,
) -> tuple[DataFrame, DataFrame]:
    """Return the graph's links and counts, recomputing them for groups that fail the recall audit."""
    neighbour_lists, can_refine = graph.lists, True
    links, counts = _build_links_and_counts(
        neighbour_lists, settings.threshold, tile_size, staging
    )
    while not (
        failed_groups := staging.keep(
            _find_low_recall_groups(
                settings.target_recall, graph.audit, neighbour_lists, counts
            )
        )
    ).isEmpty():
        failed_nodes = staging.keep(
            skew_join(nodes, failed_groups, ["group"], "left_semi")
        )
        max_group_size = (
            failed_nodes.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        use_exact_search = (
            not can_refine or max_group_size <= _MAX_EXACT_TILES * tile_size
        )
        if use_exact_search:
            neighbour_lists = skew_join(
                neighbour_lists, failed_groups, ["group"], "left_semi"
            ).withColumn("crowded", F.lit(True))
        else:
            overrides = {
                name: 2 * getattr(settings, name)
                for name in ("list_size", "join_size", "trees", "leaf_size")
            }
            neighbour_lists = refine_graph(
                failed_nodes, replace(settings, **overrides), staging, graph.audit
            ).lists
        new_links, new_counts = _build_links_and_counts(
            neighbour_lists, settings.threshold, tile_size, staging
        )
        links = links.union(new_links)
        counts = skew_join(counts, failed_groups, ["group"], "left_anti").union(
            new_counts
        )
        if use_exact_search:
            break
        can_refine = False
    return links, counts


def _l2_normalize(vector: str) -> Column:
    def normalize_batch(vectors: pa.Array) -> pa.Array:
        return UnitVectors(vectors).as_lists()

    return F.arrow_udf(normalize_batch, "array<double>")(vector).alias(vector)


def _assign_roles(members: DataFrame, threshold: float) -> DataFrame:
    """Flag the ``probing`` members, and set ``core_copies`` for components whose core is counted in bulk.

    The core is the set of vectors within half the threshold angle of the crowded vectors' centroid, so every pair in it
    is linked. The probes are either the non-core vectors or the crowded vectors, whichever set is smaller. A tight
    cluster of near duplicates lies entirely in the core, so it is counted in linear time regardless of its size.
    """
    elements = members.filter("crowded").select("component", F.posexplode("vector"))
    dimension_sums = (
        elements.groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("component")
    )
    centroids = dimension_sums.agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre"),
        F.sqrt(F.sum(F.col("sum") ** 2) * ((1 + threshold) / 2 + 1e-9)).alias("reach"),
    )
    similarity = dot_product("vector", "centre")
    flagged = skew_join(members, centroids, ["component"]).withColumn(
        "core", holds(similarity > F.col("reach"))
    )
    is_core = F.col("core")
    core_copies = F.when(
        F.count_if(~is_core) < F.count_if("crowded"),
        F.sum(F.when(is_core, F.col("copies"))),
    )
    flagged = with_group_totals(
        flagged.select(*members.columns, "core"), ["component"], core_copies=core_copies
    )
    return flagged.withColumn(
        "probing", F.when(F.isnull("core_copies"), F.col("crowded")).otherwise(~is_core)
    )


def _count_links(
    links: DataFrame, members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and ``linked`` row count, excluding its own exact duplicates.

    Links with a probing endpoint are counted in tiles. All others lie within a core or appear in the neighbour lists of
    both endpoints.
    """
    tile_input = members.withColumns({"group": F.col("component"), "size": F.lit(1)})
    tiles = deal_into_tiles(tile_input, tile_size).groupBy(*TILE_KEYS)
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_links_in_tile(tile, threshold), "node long, tiled long"
    )
    list_counts = links.filter(~F.col("crowded")).select(
        *alias_columns(node="neighbour", listed="copies")
    )
    by_node = list_counts.unionByName(tile_counts, allowMissingColumns=True).groupBy(
        "node"
    )
    counts = members.join(
        by_node.agg(*alias_columns(tiled=F.sum("tiled"), listed=F.sum("listed"))),
        "node",
        "left",
    )
    untiled_count = F.when(
        ~F.col("probing"), F.coalesce(F.col("core_copies") - F.col("copies"), "listed")
    )
    return counts.select(
        "node",
        "group",
        "component",
        (F.zeroifnull("tiled") + F.zeroifnull(untiled_count)).alias("linked"),
    )


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = UnitVectors(tile["vector"])[0 : len(tile)]
    nodes, copies, probing, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("node", "copies", "probing", "is_probe", "is_target")
    )
    adjacency = (vectors[is_probe] @ vectors[is_target].T >= threshold) & (
        nodes[is_probe, None] != nodes[is_target]
    )
    counts = np.zeros(len(nodes), np.int64)
    counts[is_probe] += adjacency @ copies[is_target]
    counts[is_target] += (copies[is_probe] @ adjacency) * ~probing[is_target]
    return pa.table({"node": nodes, "tiled": counts})
