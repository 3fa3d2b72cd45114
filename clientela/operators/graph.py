"""Graph algorithms on edge tables. High-degree nodes are only aggregated or joined, never collected into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.operators.joins import skew_join
from clientela.operators.rows import union_all
from clientela.sources.workspace import StagingArea, materialize


def both_directions(edges: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour`` in a single scan, dropping self-loops."""
    pairs = [
        F.struct(*alias_columns(node=node, neighbour=other))
        for node, other in ((first, second), (second, first))
    ]
    without_self_loops = edges.filter(F.col(first) != F.col(second))
    return without_self_loops.select(F.inline(F.array(*pairs)), "*").drop(first, second)


def normalize_edges(edges: DataFrame, first: str, second: str) -> DataFrame:
    """Order each edge's endpoints as ``low`` and ``high``, flag whether it was ``ascending``, and drop self-loops."""
    cols = alias_columns(
        low=F.least(first, second),
        high=F.greatest(first, second),
        ascending=F.col(first) < F.col(second),
    )
    return (
        edges.filter(F.col(first) != F.col(second))
        .select(*cols, "*")
        .drop(first, second)
    )


def degrees(
    edges: DataFrame, first: str, second: str, **conditions: Column
) -> DataFrame:
    """Count each ``node``'s distinct neighbours as ``links`` and, per named condition, those with a matching edge."""
    neighbours = both_directions(edges, first, second).groupBy("node", "neighbour")
    conditions = {"links": F.lit(True), **conditions}
    neighbours = neighbours.agg(
        *(F.bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    return neighbours.groupBy("node").agg(
        *(F.count_if(name).alias(name) for name in conditions)
    )


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (identified by its smallest node) and the component ``size``.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", SoCC 2014), which rewires edges until each component is a star around its smallest node. The edge count
    never grows, and a chain of length n takes about log2(n) iterations. Converged stars leave the working set, so
    the many small components are not reprocessed in the iterations that the longest one needs.
    """
    with StagingArea(edges.sparkSession) as staging:
        pairs = normalize_edges(edges.select(first, second), first, second)
        tree = staging.keep(
            pairs.select("high", "low").distinct().withColumn("moved", F.lit(True))
        )
        converged, changed = [], True
        while changed:
            large_star_edges = staging.keep(_large_star(tree))
            converged.append(large_star_edges.filter("finished"))
            small_star_edges = _join_lower_neighbours(
                large_star_edges.filter(~F.col("finished"))
            )
            tree, metrics = staging.keep_and_measure(
                small_star_edges, moved=F.count_if("moved")
            )
            changed = metrics["moved"] > 0
        members = union_all(
            stars.select(*alias_columns(node="high", component="low"))
            for stars in (*converged, tree)
        )
        sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
        roots = sizes.withColumn("node", F.col("component"))
        return materialize(skew_join(members, sizes, ["component"]).unionByName(roots))


def _large_star(tree: DataFrame) -> DataFrame:
    """Run the large-star step: replace each edge's low endpoint with that node's smallest neighbour, if smaller.

    An edge is ``finished`` if no edge that moved in the last iteration touches its low endpoint. Any other edge of
    that node or its neighbours would have been rewired to it, so it is the root of a complete component.
    """
    by_node = both_directions(tree, "high", "low").groupBy(F.col("node").alias("low"))
    nodes = by_node.agg(
        *alias_columns(lowest=F.min("neighbour"), finished=~F.bool_or("moved"))
    )
    rewired_cols = alias_columns(
        low=F.least("low", "lowest"), moved=F.col("lowest") < F.col("low")
    )
    return skew_join(tree, nodes, ["low"]).select("high", *rewired_cols, "finished")


def _join_lower_neighbours(tree: DataFrame) -> DataFrame:
    """Run the small-star step: link each node and its other lower neighbours to its smallest neighbour."""
    edges = skew_join(
        tree, tree.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    needs_rewiring = F.col("low") != F.col("lowest")
    high = F.when(needs_rewiring, F.col("low")).otherwise(F.col("high"))
    rewired = edges.select(
        *alias_columns(high=high, low="lowest", moved=F.col("moved") | needs_rewiring)
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def reachable(
    edges: DataFrame,
    source: str,
    target: str,
    max_depth: int,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each ``node``, every other node ``reached`` from it, and the ``depth`` of the shortest path.

    If ``seeds`` (a table of ``node``) is given, only paths from those nodes are followed. The search is
    breadth-first and expands only the current frontier, so cycles and parallel paths add no work.
    """
    pair_cols = ["node", "reached"]
    with StagingArea(edges.sparkSession) as staging:
        without_self_loops = edges.filter(F.col(source) != F.col(target))
        hops = staging.keep(
            without_self_loops.select(
                *alias_columns(node=source, reached=target)
            ).distinct()
        )
        next_hops = hops.toDF("reached", "next")
        levels = [
            (
                hops
                if seeds is None
                else skew_join(hops, seeds.select("node"), ["node"], "left_semi")
            )
        ]
        while len(levels) < max_depth:
            expanded = (
                skew_join(levels[-1], next_hops, ["reached"], "inner")
                .select("node", "next")
                .toDF(*pair_cols)
            )
            candidates = expanded.filter(F.col("node") != F.col("reached")).distinct()
            frontier, metrics = staging.keep_and_measure(
                candidates.join(union_all(levels), pair_cols, "left_anti"),
                pairs=F.count("*"),
            )
            if not metrics["pairs"]:
                break
            levels.append(frontier)
        by_depth = (
            level.withColumn("depth", F.lit(depth))
            for depth, level in enumerate(levels, start=1)
        )
        return materialize(union_all(by_depth))


def lineage_impact(
    edges: DataFrame, source: str, target: str, max_depth: int = 10
) -> DataFrame:
    """Return the ``downstream`` and ``upstream`` nodes of every node in a lineage graph, with their ``depth``."""
    direction_structs = [
        F.struct(
            *alias_columns(node_id=node, direction=F.lit(direction), reached_id=other)
        )
        for direction, node, other in (
            ("downstream", "node", "reached"),
            ("upstream", "reached", "node"),
        )
    ]
    return reachable(edges, source, target, max_depth).select(
        F.inline(F.array(*direction_structs)), "depth"
    )
