"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a list of its best neighbours so far. Each iteration compares vectors that share a neighbour, and
vectors in the same leaf of a new random-projection tree. The trees initialize the graph and prevent premature
convergence. A neighbour whose cosine similarity meets the threshold is a *link*.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import (
    iter_key_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from clientela.llm.staging import get_shuffle_partitions
from clientela.llm.tiles import TILE_KEYS, deal_into_tiles
from clientela.operators.graph import both_directions
from clientela.operators.joins import skew_join
from clientela.operators.ranking import top_k_per_group
from clientela.sources.workspace import StagingArea

_CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"
_MEMBER_COLUMNS = ("node", "vector", "floor", "ceiling")
_COSINE_SENTINEL = 2.0
_TREE_DEPTH = 48
_MIN_LEAVES_PER_TASK = 32
_AUDIT_TILE_SIZE = 2048
_AUDIT_SCHEMA = "node long, group long, true_links long, true_rows long"


@dataclass(frozen=True)
class NNDescentSettings:
    """Refinement parameters and stopping criteria for NN-descent.

    A neighbour list starts with capacity ``list_size`` and doubles whenever links fill more than half of it. A vector
    with ``most_links`` links is ``crowded``: its list stops growing and keeps the weakest links, which reach furthest.

    Each iteration compares up to ``join_size`` neighbours per vector, new ones first, and builds ``trees`` trees with
    leaves of ``leaf_size``. Refinement stops when the fraction of new links is within ``tolerance`` and the audited
    recall is at least ``target_recall``, or with a warning after ``max_iterations``. Both criteria exclude crowded
    vectors: further iterations cannot complete a full list, so their links must be resolved by exact comparison
    afterwards.

    The audit compares each vector whose id is divisible by ``audit_every`` with all others, so its cost is quadratic in
    the group size. About ``extra_audited`` random vectors are added so that recall can be estimated on small tables.
    """

    threshold: float = 0.93
    list_size: int = 8
    most_links: int = 32
    join_size: int = 16
    trees: int = 6
    leaf_size: int = 128
    tolerance: float = 0.001
    audit_every: int = 50
    extra_audited: int = 1024
    target_recall: float = 0.99
    max_iterations: int = 20
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """NN-descent result. ``lists`` holds each ``node``'s ``links`` and ``crowded`` flag.

    ``audit`` is the output of ``audit_links``. ``recall`` is measured on the audited vectors that are not crowded, and
    is ``None`` if they have no true links.
    """

    lists: DataFrame
    audit: DataFrame
    recall: float | None
    iterations: int


class UnitVectors:
    """A column of finite, non-zero vectors, L2-normalized in double precision."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self._offsets = lengths_to_offsets(pc.list_value_length(column).to_numpy())
        values = pc.list_flatten(column).to_numpy().astype(np.float64)
        lengths = np.diff(self._offsets)
        # Scale by the largest component first to avoid overflow or underflow when squaring.
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self._offsets[:-1]), lengths
        )
        self._values = values / np.repeat(
            np.sqrt(segment_sums(values * values, self._offsets)), lengths
        )

    def __getitem__(self, rows: slice) -> np.ndarray:
        """Return a slice of vectors as a matrix. They must all have the same dimension."""
        return self._values[
            self._offsets[rows.start] : self._offsets[rows.stop]
        ].reshape(rows.stop - rows.start, -1)

    def as_lists(self) -> pa.Array:
        """Return all vectors as an Arrow list array."""
        return pa.ListArray.from_arrays(self._offsets, self._values)


def is_audited(id_column: str, rows: int, settings: NNDescentSettings) -> Column:
    """Return whether each id is in the audit sample of a table with ``rows`` rows."""
    is_sampled = (
        F.pmod(F.xxhash64(id_column, F.lit(settings.seed)), max(rows, 1))
        < settings.extra_audited
    )
    return (F.col(id_column) % settings.audit_every == 0) | is_sampled


def refine_graph(
    nodes: DataFrame,
    settings: NNDescentSettings,
    staging: StagingArea,
    audit: DataFrame | None = None,
) -> NeighbourGraph:
    """Build the neighbour graph of ``nodes``, a materialized table of unique ``node`` ids, ``vector`` and ``group``.

    Vectors are compared within their group and must have the same dimension there. Other columns of ``nodes`` are
    passed through to the neighbour lists. If no materialized ``audit`` of these nodes is given, one is computed.
    """
    num_nodes = nodes.count()
    if audit is None:
        audit = staging.keep(
            audit_links(
                nodes, settings, F.lit(1), is_audited("node", num_nodes, settings)
            )
        )
    # Every partition boundary truncates a leaf, so use fewer partitions for small tables.
    num_leaves = max(num_nodes, 1) * settings.trees / settings.leaf_size
    num_partitions = min(
        math.ceil(num_leaves / _MIN_LEAVES_PER_TASK),
        get_shuffle_partitions(nodes.sparkSession),
    )
    initial_nodes = nodes.withColumns(
        {"floor": F.lit(-_COSINE_SENTINEL), "ceiling": F.lit(_COSINE_SENTINEL)}
    )
    candidates = _generate_leaf_candidates(
        initial_nodes, settings, 0, num_partitions
    ).withColumn("fresh", F.lit(True))
    neighbour_lists = staging.keep(_select_top_neighbours(nodes, candidates, settings))
    for iteration in range(1, settings.max_iterations + 1):
        edges = neighbour_lists.select("node", F.inline(F.concat("links", "others")))
        candidates = _generate_neighbour_candidates(
            neighbour_lists, edges, settings, iteration
        )
        candidates = candidates.union(
            _generate_leaf_candidates(
                neighbour_lists, settings, iteration, num_partitions
            )
        ).withColumn("fresh", F.lit(True))
        neighbour_lists, metrics = staging.keep_and_measure(
            _select_top_neighbours(
                nodes,
                candidates.unionByName(edges.withColumn("fresh", F.lit(False))),
                settings,
            ),
            links=F.sum(F.when(~F.col("crowded"), F.size("links"))),
            fresh=F.sum(
                F.when(~F.col("crowded"), F.size(F.array_remove("links.fresh", False)))
            ),
        )
        audited = audit.join(
            neighbour_lists.filter(~F.col("crowded")).select(
                "node", F.size("links").alias("found")
            ),
            "node",
        )
        recall = audited.agg(link_recall(F.col("found"), "true_links")).first()[0]
        converged = (metrics["fresh"] or 0) <= settings.tolerance * (
            metrics["links"] or 0
        )
        if converged and (recall is None or recall >= settings.target_recall):
            break
    else:
        warnings.warn(
            f"the neighbour graph has not settled; its lists' recall is {recall}",
            stacklevel=2,
        )
    return NeighbourGraph(neighbour_lists, audit, recall, iteration)


def _select_top_neighbours(
    nodes: DataFrame, candidates: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Select each node's ``links`` and ``others``, and the ``floor`` and ``ceiling`` on new candidates' cosines."""
    pairs = candidates.groupBy("node", "neighbour").agg(
        *alias_columns(cosine=F.max("cosine"), fresh=F.min("fresh"))
    )
    pairs = pairs.withColumn("linked", F.col("cosine") >= settings.threshold)
    order_by = [F.abs(F.col("cosine") - settings.threshold), "neighbour"]
    pairs = top_k_per_group(
        pairs,
        ["node", "linked"],
        order_by,
        max(settings.most_links, settings.list_size),
        "place",
    )

    def collect_sorted(condition: Column, ascending: bool) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("cosine", "neighbour", "fresh"))),
            ascending,
        )

    list_columns = alias_columns(
        links=collect_sorted(F.col("linked"), ascending=True),
        others=collect_sorted(~F.col("linked"), ascending=False),
    )
    neighbour_lists = nodes.join(
        pairs.groupBy("node").agg(*list_columns), "node", "left"
    )
    neighbour_lists = neighbour_lists.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("links", "others")}
    )
    num_links = F.size("links")
    doublings = F.ceil(
        F.log2(F.greatest(2 * num_links / settings.list_size, F.lit(1)))
    ).cast("int")
    remaining_slots = F.least(
        (settings.list_size * F.pow(2, doublings)).cast("int") - num_links,
        F.lit(settings.most_links),
    )
    is_crowded = num_links >= settings.most_links
    limit_columns = alias_columns(
        others=F.slice("others", 1, remaining_slots),
        crowded=is_crowded,
        floor=F.coalesce(
            F.try_element_at("others.cosine", remaining_slots), F.lit(-_COSINE_SENTINEL)
        ),
        ceiling=F.when(is_crowded, F.array_max("links.cosine")).otherwise(
            _COSINE_SENTINEL
        ),
    )
    return neighbour_lists.select(*nodes.columns, "links", *limit_columns)


def _generate_neighbour_candidates(
    neighbour_lists: DataFrame,
    edges: DataFrame,
    settings: NNDescentSettings,
    iteration: int,
) -> DataFrame:
    """Generate neighbour-of-neighbour candidates. Each vector is shuffled once per neighbour, not once per pair."""
    adjacency = both_directions(
        edges.withColumnsRenamed({"node": "first", "neighbour": "second"}),
        "first",
        "second",
    )
    order_by = [
        F.desc("fresh"),
        F.xxhash64("node", "neighbour", F.lit(settings.seed), F.lit(iteration)),
    ]
    adjacency = top_k_per_group(
        adjacency, ["node"], order_by, settings.join_size, "place"
    )
    cells = skew_join(
        adjacency.select(*alias_columns(cell="node", node="neighbour")),
        neighbour_lists.select(*_MEMBER_COLUMNS),
        ["node"],
        "inner",
    )
    cells = cells.groupBy("cell").agg(
        F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("members")
    )
    return cells.select("members").mapInArrow(
        partial(_compare_cells, settings), _CANDIDATE_SCHEMA
    )


def _generate_leaf_candidates(
    neighbour_lists: DataFrame,
    settings: NNDescentSettings,
    iteration: int,
    num_partitions: int,
) -> DataFrame:
    """Generate candidates from new trees. Leaves are row ranges in path order, so data skew cannot unbalance them."""
    members = neighbour_lists.select("group", *_MEMBER_COLUMNS)
    with_paths = members.mapInArrow(
        partial(_compute_tree_paths, settings, iteration),
        f"{members.schema.toDDL()}, tree long, path long",
    )
    sort_keys = ["tree", "group", "path", F.xxhash64("node", "tree")]
    with_paths = with_paths.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return with_paths.mapInArrow(partial(_compare_leaves, settings), _CANDIDATE_SCHEMA)


def _compute_tree_paths(
    settings: NNDescentSettings, iteration: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per tree with its ``path``, a bitmask of which side of each hyperplane it lies on."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            members = batch.filter(dims == dim)
            vectors = UnitVectors(members["vector"])[0 : len(members)]
            for tree in range(
                iteration * settings.trees, (iteration + 1) * settings.trees
            ):
                hyperplanes = np.random.default_rng([settings.seed, tree]).normal(
                    size=(dim, _TREE_DEPTH)
                )
                paths = (vectors @ hyperplanes > 0) @ (1 << np.arange(_TREE_DEPTH))
                yield members.append_column(
                    "tree", pa.repeat(tree, len(paths))
                ).append_column("path", pa.array(paths))


def _compare_leaves(
    settings: NNDescentSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = iter_key_runs(batch["group"].to_numpy() ^ batch["tree"].to_numpy())
        # Overlap leaves slightly so that a cluster of near-duplicates spanning many leaves stays connected.
        stride = settings.leaf_size - settings.leaf_size // 8
        bounds = (
            (start, run.stop)
            for run in runs
            for start in range(run.start, run.stop, stride)
        )
        yield _score_candidates(
            batch,
            [
                slice(start, min(start + settings.leaf_size, stop))
                for start, stop in bounds
            ],
            settings,
        )


def _compare_cells(
    settings: NNDescentSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            cells = batch["members"].slice(start, 1024)
            members = pa.RecordBatch.from_struct_array(cells.flatten())
            yield _score_candidates(
                members,
                list(
                    iter_key_runs(offsets_to_parent_indices(cells.offsets.to_numpy()))
                ),
                settings,
            )


def _score_candidates(
    members: pa.RecordBatch, cells: list[slice], settings: NNDescentSettings
) -> pa.RecordBatch:
    """Compute pairwise cosines within each cell and return the candidates eligible for each member's neighbour list."""
    vectors = UnitVectors(members["vector"])
    nodes, floors, ceilings = (
        members[name].to_numpy()[:, None] for name in ("node", "floor", "ceiling")
    )
    candidates = []
    for cell in cells:
        cosines = vectors[cell] @ vectors[cell].T
        is_eligible = (
            (cosines > floors[cell])
            & (cosines < ceilings[cell])
            & (nodes[cell] != nodes[cell].T)
        )
        is_link = cosines >= settings.threshold
        selected_links = _top_k_mask(
            -cosines, is_eligible & is_link, settings.most_links
        )
        node_idx, neighbour_idx = np.nonzero(
            selected_links
            | _top_k_mask(cosines, is_eligible & ~is_link, settings.list_size)
        )
        candidates.append(
            (
                nodes[cell][node_idx, 0],
                nodes[cell][neighbour_idx, 0],
                cosines[node_idx, neighbour_idx],
            )
        )
    return pa.record_batch(
        [np.concatenate(chunks) for chunks in zip(*candidates, strict=True)],
        ["node", "neighbour", "cosine"],
    )


def _top_k_mask(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    if mask.sum(axis=1).max() <= k:
        return mask
    scores = np.where(mask, scores, -np.inf)
    return mask & (scores >= np.partition(scores, -k, axis=1)[:, [-k]])


def audit_links(
    nodes: DataFrame,
    settings: NNDescentSettings,
    copy_count: Column,
    audit_condition: Column,
) -> DataFrame:
    """Compute ground-truth link counts for nodes matching ``audit_condition``, omitting those with no links.

    Each is compared with every vector in its group, in tiles. Returns ``node``, ``group``, ``true_links`` and
    ``true_rows``, which weights each link by the neighbour's ``copy_count``.
    """
    members = nodes.select(
        "node",
        "group",
        "vector",
        *alias_columns(copies=copy_count, probing=audit_condition, size=F.lit(1)),
    )
    tiles = deal_into_tiles(members, _AUDIT_TILE_SIZE).groupBy(*TILE_KEYS)
    counts = tiles.applyInArrow(
        lambda tile: _audit_tile(tile, settings.threshold), _AUDIT_SCHEMA
    )
    return counts.groupBy("node", "group").agg(
        *(F.sum(name).alias(name) for name in ("true_links", "true_rows"))
    )


def _audit_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = UnitVectors(tile["vector"])[0 : len(tile)]
    nodes, copy_counts, is_probe, is_target = (
        tile[name].to_numpy() for name in ("node", "copies", "is_probe", "is_target")
    )
    is_link = (vectors[is_probe] @ vectors[is_target].T >= threshold) & (
        nodes[is_probe, None] != nodes[is_target]
    )
    counts = {
        "true_links": is_link.sum(axis=1),
        "true_rows": is_link @ copy_counts[is_target].astype(np.int64),
    }
    result = pa.table(
        {"node": nodes[is_probe], "group": tile["group"].filter(is_probe), **counts}
    )
    return result.filter(counts["true_links"] > 0)


def link_recall(found_count: Column, true_count_column: str) -> Column:
    """Aggregate link recall, or null with no true links. Counts are capped per row so extras cannot offset misses."""
    return F.sum(F.least(F.zeroifnull(found_count), true_count_column)) / F.sum(
        true_count_column
    )
