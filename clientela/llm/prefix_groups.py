"""Prefix filtering: split hot buckets of texts by their rarest shingles without losing any similar pair.

All texts use the same global shingle order, rarest first. Two texts with similarity of at least ``t`` overlap in at
least ``t`` of either text's weight, and in ``2t / (1 + t)`` of the lower-weight text's. The suffix starting at their
first shared shingle must carry at least that much weight, so the shingle lies in both *prefixes*, and in the short
prefix of the lower-weight text (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
Template boilerplate is frequent and sorts last, so pages whose unique content makes them dissimilar share no such
shingle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import offsets_to_parent_indices, unpack_lists
from clientela.operators.joins import skew_join
from clientela.sources.workspace import StagingArea

# Well above the floating-point rounding error in a fraction of a text's weight.
_TOLERANCE = 1e-6


def regroup_by_prefixes(
    buckets: DataFrame, vectors: DataFrame, threshold: float, staging: StagingArea
) -> DataFrame:
    """Regroup the staged ``buckets`` by prefix, preserving all candidate pairs of similar texts with different labels.

    Input and output have one row per ``group`` and ``node``, with its ``size`` and ``label``. Two nodes in a group form
    a candidate pair if either is ``probing``. A bucket is left unchanged unless prefix filtering needs fewer
    comparisons, which is not the case for a large cluster of true near-duplicates.
    """
    nodes = staging.keep(
        buckets.groupBy("node", "size", "label").agg(F.count("*").alias("buckets"))
    )
    prefix_entries = vectors.join(nodes, "node").mapInArrow(
        partial(_extract_prefixes, threshold),
        "node long, size long, label long, group long, short boolean",
    )
    prefix_groups = staging.keep(_assign_probes(staging.keep(prefix_entries)))

    node_costs = nodes.join(
        prefix_groups.groupBy("node").agg(F.sum("probes").alias("meetings")),
        "node",
        "left",
    )
    node_costs = node_costs.select(
        "node", (F.zeroifnull("meetings") / F.col("buckets")).alias("work")
    )
    should_split = F.avg("work") < F.count_if("probing")
    split_buckets = (
        skew_join(buckets, node_costs, ["node"])
        .groupBy("group")
        .agg(should_split.alias("split"))
        .filter("split")
    )
    split_buckets = staging.keep(split_buckets.select("group"))
    reassigned_nodes = (
        skew_join(buckets, split_buckets, ["group"], "left_semi")
        .select("node")
        .distinct()
    )
    regrouped = skew_join(
        prefix_groups, reassigned_nodes, ["node"], "left_semi"
    ).select(*buckets.columns)
    return skew_join(buckets, split_buckets, ["group"], "left_anti").union(regrouped)


def _extract_prefixes(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (shingles, offsets), (weights, _) = unpack_lists(
            batch["shingles"], np.int64
        ), unpack_lists(batch["weights"], np.float32)
        rows = offsets_to_parent_indices(offsets)
        cumulative_weights = np.append(0, np.cumsum(weights, dtype=np.float64))
        suffix_fraction = (
            cumulative_weights[offsets[rows + 1]] - cumulative_weights[:-1]
        ) / batch["total"].to_numpy()[rows] + _TOLERANCE
        in_prefix = suffix_fraction >= threshold
        entries = batch.select(["node", "size", "label"]).take(rows[in_prefix])
        entries = entries.append_column("group", pa.array(shingles[in_prefix]))
        yield entries.append_column(
            "short",
            pa.array(suffix_fraction[in_prefix] >= 2 * threshold / (1 + threshold)),
        )


def _assign_probes(entries: DataFrame) -> DataFrame:
    """Mark the probing nodes, drop groups with no ``probes``, and deduplicate groups with identical members and roles.

    It is sufficient to probe with either the nodes that have the shingle in their short prefix or the nodes outside
    the group's most frequent label, so the smaller set is used.
    """
    label_stats = entries.groupBy("group", "label").agg(
        *alias_columns(
            texts=F.count("*"),
            short=F.count_if("short"),
            members=F.bit_xor(F.xxhash64("node", "short")),
        )
    )
    top_label = F.max(F.struct("texts", "label"))
    other_label_count = F.sum("texts") - top_label["texts"]
    short_prefix_count = F.sum("short")
    probe_plans = label_stats.groupBy("group").agg(
        *alias_columns(
            probes=F.least(other_label_count, short_prefix_count),
            members=F.bit_xor("members"),
        ),
        F.when(other_label_count <= short_prefix_count, top_label["label"]).alias(
            "largest"
        ),
    )
    joined = skew_join(
        entries, probe_plans.filter(F.col("probes") > 0), ["group"], "inner"
    )
    is_probing = F.coalesce(F.col("label") != F.col("largest"), "short")
    return joined.select(
        "node",
        "size",
        "label",
        "probes",
        *alias_columns(group="members", probing=is_probing),
    ).distinct()
