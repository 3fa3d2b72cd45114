"""Inject edge-case rows into copies of the sample tables. All values are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns that are never null in the source data.
NON_NULL_COLUMNS = {
    "consent_feed": ("file_date",),
    "party_identity": (),
    "ticket_lines": ("company_id", "id", "process_date", "transaction_date"),
    "ticket_payments": (
        "payment_id",
        "payment_amount",
        "payment_date",
        "payment_tender_class",
    ),
    "terminal_snapshots": ("id", "snapshot_date"),
    "product_snapshots": ("company_id", "process_date", "product_item_id"),
    "place_snapshots": ("company_id", "place_id", "process_date"),
    "person_snapshots": ("id", "process_date"),
    "contact_points": ("process_date",),
    "customer_links": (
        "person_1",
        "person_2",
        "relation_type",
        "intensity",
        "last_seen",
    ),
    "contract_reports": ("report_date",),
    "browsing_events": ("event_id", "process_date"),
    "income_declarations": ("declaration_id", "declared_date"),
    "code_lists": ("code", "list_name"),
    "events": ("event_id",),
}

# In these tables the non-null columns form a key, and rows with the same key are exact duplicates.
SNAPSHOT_TABLES = ("product_snapshots", "place_snapshots", "person_snapshots")

EDGE_CASES_BY_TYPE = {
    pa.string(): ["", " ", "-", " ñandú ", "TOTAL", "OTROS", 'a"b|c\\d\n%_(', "😀"],
    pa.float64(): [float("nan"), float("inf"), 1e9, 0.0, -2.675, 1.005],
    pa.int64(): [0, -1, 200],
    pa.binary(): [b"", b"\xff\x00"],
}

_EDGE_CASE_NUMBERS = [
    "0",
    "-0.5",
    " 12.30 ",
    "1e3",
    "+4",
    ".5",
    "7.",
    "1.234",
    "1234567890",
    "5\n",
    "٣",
    "25000",
]
_EDGE_CASE_DATES = [
    "2026-2-3",
    "2026-02-30",
    "0000-01-01",
    "1500-02-28",
    "9999-12-31",
    " 2026-03-01",
    "2026-03-01 10:00",
]
EDGE_CASES_BY_COLUMN = {
    ("ticket_lines", "product_item_amount"): _EDGE_CASE_NUMBERS,
    ("ticket_lines", "product_item_gross_amount"): _EDGE_CASE_NUMBERS,
    ("ticket_lines", "transaction_datetime"): [
        "31/02/2026 10:00:00",
        "01/02/2026 24:00:00",
        "01/02/2026 23:59:60",
        "1/2/2026 10:00:00",
        "08/03/2026 02:30:00",
    ],
    ("ticket_lines", "transaction_date"): [
        date(2023, 11, 30),
        date(2025, 2, 28),
        date(2026, 2, 28),
    ],
    ("consent_feed", "consent_date"): _EDGE_CASE_DATES,
    ("consent_feed", "process_date"): _EDGE_CASE_DATES,
    ("contract_reports", "id"): ["1" * 16],
}


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, adding a few rows per column and edge-case value, then duplicating 5% of all rows."""
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        rng = random.Random(table_name)
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        records = table.to_pylist()
        original_records = list(records)
        for field in table.schema:
            edge_cases = [
                *EDGE_CASES_BY_TYPE.get(field.type, ()),
                *EDGE_CASES_BY_COLUMN.get((table_name, field.name), ()),
            ]
            for value in (
                edge_cases if field.name in non_null_columns else [*edge_cases, None]
            ):
                records += [
                    {**record, field.name: value}
                    for record in rng.sample(original_records, 3)
                ]
        if table_name in SNAPSHOT_TABLES:
            records = list(
                {
                    tuple(record[column] for column in non_null_columns): record
                    for record in records
                }.values()
            )
        records += rng.sample(records, len(records) // 20)
        if table_name == "ticket_payments":
            records = [
                {**record, "payment_id": f"Y{i}"} for i, record in enumerate(records)
            ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema),
            target_dir / f"{table_name}.parquet",
        )
