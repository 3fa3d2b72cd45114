from datetime import date

import pytest

from clientela.operators.merges import (
    OPEN_END_DATE,
    LoadCounts,
    DuplicateKeyError,
    append_versions,
    update_columns,
    upsert,
    with_validity_period,
)
from tests.comparison import rows

SCHEMA = "key string, value string, since int, part int"


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table("things", partition_by=["part"])
    table.append(
        frame(
            [
                ("a", "old", 1, 1),
                ("b", "old", 1, 2),
                (None, "old", 1, 2),
                ("c", "old", 1, 3),
            ],
            SCHEMA,
        )
    )
    return table


def test_upsert_updates_moves_and_inserts_rows_idempotently(table, frame):
    unaffected_files = rows(table.read([(3,)]), "_metadata.file_path")
    batch_df = frame(
        [("a", None, 2, 4), (None, "new", 2, 2), ("d", "new", 2, 4)], SCHEMA
    )
    for _ in range(2):
        upsert(table, batch_df, ["key"], insert_only=["since"])
        assert rows(table.read()) == [
            (None, "new", 1, 2),
            ("a", None, 1, 4),
            ("b", "old", 1, 2),
            ("c", "old", 1, 3),
            ("d", "new", 2, 4),
        ]
    assert rows(table.read([(3,)]), "_metadata.file_path") == unaffected_files


def test_upsert_recovers_from_interrupted_cross_partition_move(table, frame):
    batch_df = frame([("a", "new", 1, 4)], SCHEMA)
    table.append(batch_df)
    upsert(table, batch_df, ["key"])
    assert rows(table.read().filter("key = 'a'")) == [("a", "new", 1, 4)]


def test_upsert_rejects_duplicate_keys_before_writing(table, frame):
    rows_before = rows(table.read())
    with pytest.raises(DuplicateKeyError):
        upsert(table, frame([("a", "x", 2, 1), ("a", "y", 2, 1)], SCHEMA), ["key"])
    assert rows(table.read()) == rows_before


def test_update_columns_writes_nulls_without_inserting_or_deleting_rows(table, frame):
    updates_df = frame(
        [("b", 2, None), ("a", 2, "elsewhere"), ("z", 9, "absent")],
        "key string, part int, value string",
    )
    update_columns(table, updates_df, ["key", "part"])
    assert rows(table.read(), "key", "value") == [
        (None, "old"),
        ("a", "old"),
        ("b", None),
        ("c", "old"),
    ]


SNAPSHOTS = {
    1: [
        ("moves", "ab", "c"),
        ("blank", None, "x"),
        ("back", "1", "x"),
        ("gap", "1", "x"),
    ],
    2: [
        ("moves", "a", "bc"),
        ("blank", "", "x"),
        ("back", "2", "x"),
        ("back", "2", "x"),
    ],
    3: [
        ("moves", "a", "bc"),
        ("blank", "", "x"),
        ("back", "1", "x"),
        ("gap", "1", "x"),
        ("late", None, None),
    ],
}


@pytest.mark.parametrize("batches", [[[1], [2], [3]], [[1, 2, 3]], [[1, 2], [1, 2, 3]]])
def test_scd2_history_is_independent_of_snapshot_batching(warehouse, frame, batches):
    master_table = warehouse.table("master", partition_by=["start_date"])

    def load_snapshots(days):
        snapshots = [
            (date(2026, 3, day), *row) for day in days for row in SNAPSHOTS[day]
        ]
        schema = "start_date date, key string, name string, brand string"
        return append_versions(
            master_table, frame(snapshots, schema), ["key"], ["name", "brand"]
        )

    for days in batches:
        load_snapshots(days)
    assert load_snapshots([3]) == LoadCounts(read=5, written=0)

    versions = rows(
        with_validity_period(master_table.read(), ["key"]),
        "key",
        "start_date",
        "change_type",
        "end_date",
    )
    assert [
        (key, start.day, change_type, end != OPEN_END_DATE and end.day)
        for key, start, change_type, end in versions
    ] == [
        ("back", 1, "NEW", 2),
        ("back", 2, "MODIFIED", 3),
        ("back", 3, "MODIFIED", False),
        ("blank", 1, "NEW", 2),
        ("blank", 2, "MODIFIED", False),
        ("gap", 1, "NEW", False),
        ("late", 3, "NEW", False),
        ("moves", 1, "NEW", 2),
        ("moves", 2, "MODIFIED", False),
    ]
