"""Tests that cached per-partition counts match counts from a full table scan."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from clientela.operators import quality
from clientela.operators.partition_counts import PartitionCountCache
from tests.comparison import rows

SCHEMA = "key int, value int, day date, company string"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
STORED_ROWS = [
    (1, None, MONDAY, "000"),
    (1, 5, MONDAY, "000"),
    (1, 5, TUESDAY, "000"),
    (2, None, None, "1000"),
]

PARTITION_LEVEL_RULES = [
    quality.not_null("filled", "value"),
    quality.unique("once a day", ["company", "day", "key"]),
    quality.sql_rule(
        "small",
        "",
        "SELECT day, company, sum(value) AS n FROM {table} GROUP BY ALL HAVING n > 4",
        ["day", "company"],
    ),
]
TABLE_LEVEL_RULES = [
    quality.unique("once ever", ["key"]),
    quality.sql_rule("values", "", "SELECT DISTINCT value FROM {table}"),
    quality.invalid_when("future", "", "day > current_date()"),
    quality.foreign_key("known", ["key"], "parents"),
]


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table("readings", partition_by=["day", "company"])
    table.replace_partitions(frame(STORED_ROWS, SCHEMA))
    return table


def score_in_new_run(table, cache_table, rules):
    cache = PartitionCountCache(table, cache_table)
    totals = rows(cache.totals(rules))
    cache.save()
    return totals


def test_splits_by_identifies_partition_level_rules(table):
    assert [
        rule
        for rule in PARTITION_LEVEL_RULES + TABLE_LEVEL_RULES
        if rule.splits_by(table.partition_by)
    ] == PARTITION_LEVEL_RULES


def test_cached_counts_match_full_scan_for_all_write_modes_and_rule_types(
    warehouse, table, frame
):
    rules = PARTITION_LEVEL_RULES + TABLE_LEVEL_RULES
    related = {"parents": frame([(1,)], "key int")}
    cache = PartitionCountCache(table, warehouse.table("counts"))
    writes = [
        lambda: table.append(frame(STORED_ROWS[2:], SCHEMA)),
        lambda: table.replace_partitions(
            frame([(3, 3, MONDAY, "000")], SCHEMA), scope=[(TUESDAY, "000")]
        ),
        lambda: table.replace(frame(STORED_ROWS, SCHEMA)),
        lambda: table.replace(frame([], SCHEMA)),
    ]
    for write in writes:
        write()
        assert rows(cache.totals(rules, related)) == rows(
            quality.count_violations(table.read(), rules, (), related)
        )


def test_next_run_scans_only_replaced_partitions(warehouse, table, frame):
    score_in_new_run(table, warehouse.table("counts"), PARTITION_LEVEL_RULES)
    original_files = set(table.read().inputFiles())
    table.replace_partitions(frame([(7, None, TUESDAY, "000")] * 3, SCHEMA))
    expected = rows(quality.count_violations(table.read(), PARTITION_LEVEL_RULES))
    for file in original_files & set(table.read().inputFiles()):
        Path(urlparse(file).path).write_text(
            "Damage made up for the test: opening this file fails."
        )
    assert (
        score_in_new_run(table, warehouse.table("counts"), PARTITION_LEVEL_RULES)
        == expected
    )
    assert warehouse.table("counts").read().count() == 4 * len(PARTITION_LEVEL_RULES)


def test_expression_change_invalidates_cache_but_threshold_change_does_not(
    warehouse, table
):
    cache_table, (not_null_rule, *_) = warehouse.table("counts"), PARTITION_LEVEL_RULES
    for rule, invalid_count, cache_row_count in [
        (not_null_rule, 2, 3),
        (replace(not_null_rule, threshold_pct=50.0), 2, 3),
        (replace(not_null_rule, expression="key = 1"), 3, 6),
    ]:
        assert score_in_new_run(table, cache_table, [rule]) == [
            ("filled", 4, invalid_count)
        ]
        assert cache_table.read().count() == cache_row_count


def test_only_changed_partitions_are_listed_when_specified(warehouse, table, frame):
    cache = PartitionCountCache(table, warehouse.table("counts"))
    friday = date(2026, 3, 6)
    cache.totals(PARTITION_LEVEL_RULES, changed=[])
    changed = [(TUESDAY, "000"), (None, "1000"), (friday, "000")]
    table.replace_partitions(
        frame([(3, 9, None, "1000"), (4, None, friday, "000")], SCHEMA), scope=changed
    )
    assert table.versions(changed).keys() == {(None, "1000"), ("2026-03-06", "000")}
    assert table.versions([]) == {}
    expected = rows(quality.count_violations(table.read(), PARTITION_LEVEL_RULES))
    assert (
        rows(cache.totals(PARTITION_LEVEL_RULES, changed=changed))
        == rows(cache.totals(PARTITION_LEVEL_RULES, changed=[]))
        == expected
    )


def test_compaction_bounds_cache_table_size_across_loads(warehouse, table, frame):
    cache_table = warehouse.table("counts")
    rules = PARTITION_LEVEL_RULES[:1]
    cache_sizes = []
    for num_rows in range(1, 5):
        table.replace_partitions(frame([(7, None, TUESDAY, "000")] * num_rows, SCHEMA))
        cache = PartitionCountCache(table, cache_table, most_files=2)
        cache.totals(rules)
        cache.save()
        cache_sizes.append(
            (len(cache_table.read().inputFiles()), cache_table.read().count())
        )
    assert cache_sizes == [(1, 3), (2, 4), (1, 3), (2, 4)]
    for file in table.read().inputFiles():
        Path(urlparse(file).path).write_text(
            "Damage made up for the test: opening this file fails."
        )
    assert score_in_new_run(table, cache_table, rules) == [("filled", 7, 6)]
