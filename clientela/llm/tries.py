"""Assign trie node IDs for a vocabulary too large for a single task.

The words are range-partitioned, and each range assigns IDs to the nodes of its own words. A prefix shared by several
ranges is a prefix of the first or last word in each of them. The trie of these few boundary words is therefore built
first, and its IDs override the range-local ones. Prefixes are never materialized or hashed: the work is linear in the
number of letters, and distinct prefixes always get distinct IDs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from clientela.sources.workspace import StagingArea

ROOT_NODE = 0

_PATH_SCHEMA = "range int, word string, word_no long, nodes array<long>"


def build_trie_paths(
    words: DataFrame, num_ranges: int, staging: StagingArea
) -> DataFrame:
    """Return the trie path (``nodes``) from the root to each ``word``. Words must be distinct and non-empty.

    ``word_no`` is unique and increases in code point order. The words are split into about ``num_ranges`` equally sized
    partitions, regardless of prefix skew; one additional task processes the two boundary words of every range.
    """
    partitioned = words.select("word").repartitionByRange(num_ranges, "word")
    partitioned = staging.keep(
        partitioned.select(F.spark_partition_id().alias("range"), "word")
    )
    boundaries = partitioned.groupBy("range").agg(
        F.explode(F.array(F.min("word"), F.max("word"))).alias("word")
    )
    boundaries = staging.keep(
        boundaries.groupBy().applyInArrow(_build_boundary_paths, _PATH_SCHEMA)
    )
    grouped = (
        df.repartition(num_ranges, "range").groupBy("range")
        for df in (partitioned, boundaries)
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(_build_range_paths, _PATH_SCHEMA)
        .drop("range")
    )


def assign_node_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based trie node ID for each letter of the sorted ``words``, along with the word offsets."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(word) for word in words])
    word_indices = offsets_to_parent_indices(offsets)
    depths = np.arange(len(code_points)) - offsets[word_indices]
    prev_word_positions = offsets[np.maximum(word_indices - 1, 0)] + depths
    cum_mismatches = lengths_to_offsets(
        (prev_word_positions >= offsets[word_indices])
        | (code_points[prev_word_positions] != code_points)
    )
    # A word reuses the previous word's nodes along their common prefix, and creates new ones from the first mismatch on.
    is_new = cum_mismatches[1:] > cum_mismatches[offsets[word_indices]]
    depth_order = np.argsort(depths, kind="stable")
    nodes = np.empty(len(code_points), np.int64)
    nodes[depth_order] = np.cumsum(is_new[depth_order])
    return nodes, offsets


def _build_boundary_paths(borders: pa.Table) -> pa.Table:
    borders = borders.sort_by("word")
    return _append_path_columns(
        borders, *assign_node_ids(borders["word"].to_pylist()), first_number=0
    )


def _build_range_paths(words: pa.Table, borders: pa.Table) -> pa.Table:
    words, first_number = words.sort_by("word"), (words["range"][0].as_py() + 1) << 32
    nodes, offsets = assign_node_ids(words["word"].to_pylist())
    global_ids = first_number + np.arange(len(nodes) + 1)
    first_path, last_path = borders.sort_by("word")["nodes"].to_pylist()
    global_ids[nodes[: offsets[1]]], global_ids[nodes[offsets[-2] :]] = (
        first_path[1:],
        last_path[1:],
    )
    return _append_path_columns(words, global_ids[nodes], offsets, first_number)


def _append_path_columns(
    words: pa.Table, nodes: np.ndarray, offsets: np.ndarray, first_number: int
) -> pa.Table:
    paths = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), np.insert(nodes, offsets[:-1], ROOT_NODE)
    )
    return words.append_column(
        "word_no", pa.array(first_number + np.arange(len(words)))
    ).append_column("nodes", paths)
