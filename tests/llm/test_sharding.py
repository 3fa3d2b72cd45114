"""Tests for shard assignment against the optimal contiguous partitioning, computed by dynamic programming."""

import random
from collections import Counter

import numpy as np
import pytest

from clientela.llm import sharding
from clientela.llm.jobs import document_shards
from clientela.llm.sharding import (
    assign_shards,
    document_size,
    text_group_key,
    write_shards,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS


def min_largest_shard_size(sizes, num_shards):
    prefix_sums = best = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(
                    best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return best[-1]


def compute_shard_sizes(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (8, 0), (8, 400), (37, 10)])
def test_minimizes_largest_shard_size(frame, monkeypatch, set_conf, shards, hot_rows):
    monkeypatch.setattr(sharding, "_FIRST_RUN_BITS", 3)
    monkeypatch.setattr(sharding, "_SPLIT_BITS", 3)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(shards)
    groups = [rng.randrange(600) for _ in range(800)] + [300] * hot_rows
    rows = [
        (doc_id, group, rng.randint(1, 30) ** 2) for doc_id, group in enumerate(groups)
    ]
    sharded = assign_shards(
        frame(rows, "doc_id long, group int, size long"), shards, "size", "group"
    )
    sharded = sharded.orderBy("shard", "slot").collect()

    group_sizes = [
        sum(size for _, row_group, size in rows if row_group == group)
        for group in sorted(set(groups))
    ]
    assert max(compute_shard_sizes(sharded).values()) == min_largest_shard_size(
        group_sizes, shards
    )
    assert [(row.group, row.doc_id) for row in sharded] == sorted(
        (group, doc_id) for doc_id, group, _ in rows
    )
    assert len({(row.group, row.shard) for row in sharded}) == len(group_sizes)
    assert len(compute_shard_sizes(sharded)) == shards
    assert_contiguous_slots(sharded)


def test_handles_edge_cases_and_column_name_collisions(frame):
    rows = [
        (doc_id, text, "x", "y") for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS
    ]
    docs = frame(rows, f"{DOCUMENT_SCHEMA}, position string, shard string")
    sharded = assign_shards(docs, 20, document_size(), text_group_key()).collect()
    assert Counter(row[:3] for row in sharded) == Counter(row[:3] for row in rows)
    assert len({(row.text, row.shard) for row in sharded}) == len(EDGE_CASE_TEXTS)
    assert_contiguous_slots(sharded)
    assert (
        assign_shards(
            frame([], DOCUMENT_SCHEMA), 8, document_size(), text_group_key()
        ).count()
        == 0
    )


def test_written_shards_contain_every_document(spark, frame, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(10, 50)]
    write_shards(frame(rows, DOCUMENT_SCHEMA), str(tmp_path / "shards"), 4)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row[:2] for row in written_rows) == rows
    assert Counter(row.shard for row in written_rows) == dict.fromkeys(range(4), 10)


def test_job_balances_shards_by_byte_size(spark, corpus_dir):
    sharded = document_shards(spark, corpus_dir).collect()
    assert sorted(compute_shard_sizes(sharded)) == list(range(8))
    assert max(compute_shard_sizes(sharded).values()) < 1.1 * min(
        compute_shard_sizes(sharded).values()
    )
    assert len({(row.text_crc32, row.shard) for row in sharded}) == len(
        {row.text_crc32 for row in sharded}
    )
    assert_contiguous_slots(sharded)
