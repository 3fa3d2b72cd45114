"""Test WARC round trips, standard library gzip compatibility and corruption handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from clientela.llm.warc import ArchiveSettings, read_warc, resolve_revisits, write_warc
from clientela.llm.warc_records import format_record, gzip_member, read_records
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def round_trip(spark, tmp_path):
    def write_and_read(pages, archive_settings=ArchiveSettings(), **options):
        write_warc(pages, str(tmp_path / "web archive"), CAPTURED_AT, archive_settings)
        return resolve_revisits(read_warc(spark, str(tmp_path), **options))

    return write_and_read


def resource(payload, **fields):
    return format_record({"WARC-Type": "resource", **fields}, payload)


def read(data, with_payload=True):
    return list(read_records(io.BytesIO(data), with_payload))


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(
    frame, round_trip
):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (page_id, "http://a.test/", text)
        for page_id, text in enumerate([*EDGE_CASE_TEXTS, framing])
    ]
    pages += [
        (None, None, "z" * 200),
        *[(20, "http://a.test/é\r\nPage-ID: 7", "z" * 200)] * 2,
        (21, "", "z" * 200),
    ]
    records = round_trip(
        frame(
            [(*page, 1, 2) for page in pages], f"{PAGE_SCHEMA}, digest int, payload int"
        )
    )

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_same_rows(
        rows(records, "page_id", "payload", "payload_bytes", "payload_digest", "error"),
        [
            (page_id, data, len(data), hashlib.sha256(data).hexdigest(), None)
            for page_id, data in payloads
        ],
    )
    assert rows(
        records.filter("payload_bytes = 200"),
        "page_id",
        "url",
        "record_type",
        "refers_to",
    ) == [
        (None, "about:blank", "response", None),
        *[(20, "http://a.test/%C3%A9%0D%0APage-ID:%207", "response", None)] * 2,
        (21, "", "revisit", 20),
    ]


def test_duplicates_of_at_least_100_bytes_refer_to_lowest_page_id(frame, round_trip):
    texts = {9: "é" * 50, 3: "é" * 50, 5: "é" * 50, 1: "x" * 99, 2: "x" * 99}
    records = round_trip(
        frame(
            [(page_id, None, text) for page_id, text in texts.items()], PAGE_SCHEMA
        ).repartition(3)
    )
    assert rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (5, 3),
        (9, 3),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_file_size_is_bounded_and_records_support_random_access(
    frame, round_trip, tmp_path, whole_file_bytes
):
    pages = frame(
        [
            (n, f"http://a.test/{n}", generate_prose(200, n if n % 3 else 0))
            for n in range(300)
        ],
        PAGE_SCHEMA,
    ).coalesce(2)
    records = round_trip(
        pages, ArchiveSettings(file_bytes=20_000), whole_file_bytes=whole_file_bytes
    ).collect()
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*/*.warc.gz")}
    assert len(files) > 10 and max(map(len, files.values())) < 22_000
    assert sorted(record.page_id for record in records) == list(range(300))
    assert sum(record.length for record in records) == sum(map(len, files.values()))
    for record in records:
        member = gzip.decompress(
            files[record.file.rpartition("/")[2]][record.offset :][: record.length]
        )
        assert (
            member.startswith(b"WARC/1.1\r\n")
            and f"\r\nPage-ID: {record.page_id}\r\n".encode() in member
        )
        assert (record.payload in member) == (record.record_type == "response")


def test_record_over_16_mib_produces_valid_file(frame, round_trip, tmp_path):
    pages = frame(
        [(1, None, "ab" * (9 << 20)), (2, None, "small")], PAGE_SCHEMA
    ).coalesce(1)
    records = round_trip(pages, ArchiveSettings(file_bytes=1000), with_payload=False)
    assert rows(records, "page_id", "payload_bytes") == [(1, 18 << 20), (2, 5)]
    assert all(
        gzip.decompress(path.read_bytes()).endswith(b"\r\n\r\n")
        for path in tmp_path.glob("*/*.warc.gz")
    )


def test_empty_table(frame, round_trip):
    assert round_trip(frame([], PAGE_SCHEMA)).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary()
        | st.sampled_from([b"\r\n\r\n", b"\x1f\x8b\x08", bytes(range(256)) * 2000])
    )
)
def test_arbitrary_payloads_are_framed_by_content_length(payloads):
    assert [
        record.payload
        for record in read(b"".join(map(gzip_member, map(resource, payloads))))
    ] == payloads


def test_large_payload_is_verified_in_bounded_memory():
    data = gzip_member(resource(bytes(50 << 20)))
    tracemalloc.start()
    (record,) = read(data, with_payload=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (record.payload_bytes, record.error) == (
        50 << 20,
        None,
    ) and peak_bytes < 2 << 20


def test_headerless_content_is_read_in_bounded_memory():
    headerless_content = bytes(50 << 20)
    data = gzip_member(
        resource(headerless_content, **{"Content-Type": "application/http"})
    ) + gzip_member(headerless_content)
    tracemalloc.start()
    response, invalid_record = read(data, with_payload=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (response.http_header, response.payload_bytes, response.error) == (
        None,
        50 << 20,
        None,
    )
    assert "not a WARC record" in invalid_record.error and peak_bytes < 4 << 20


def test_reads_records_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    block = b"HTTP/1.0 200 OK\n\nbody"
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Payload-Digest: SHA-1:{digest}\r\n"
        f"Content-Type: application/http;\r\n  msgtype=response\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    )
    (record,) = read(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    assert (record.payload, record.error) == (b"body", None)
    assert record.fields["content-type"] == "application/http; msgtype=response"


# Synthetic corrupt records, keyed by a fragment of the expected error message.
VALID_RECORD = resource(b"0123456789")
CORRUPT_RECORDS = {
    "block does not match": gzip_member(
        VALID_RECORD.replace(b"0123456789", b"0123456780")
    ),
    "payload does not match": gzip_member(
        resource(b"x", **{"WARC-Payload-Digest": "sha256:00"})
    ),
    "algorithm crc is unknown": gzip_member(
        resource(b"x", **{"WARC-Payload-Digest": "crc:00"})
    ),
    "shorter than": gzip_member(VALID_RECORD.replace(b"Length: 10", b"Length: 99")),
    "does not end where": gzip_member(
        VALID_RECORD.replace(b"Length: 10", b"Length: 9")
    ),
    "no valid Content-Length": gzip_member(
        VALID_RECORD.replace(b"Length: 10", b"Length: -1")
    ),
    "goes on after": gzip_member(VALID_RECORD * 2),
    "not a WARC record": gzip_member(b"plain text"),
    "incorrect data check": gzip_member(VALID_RECORD)[:-8] + bytes(8),
    "incorrect header check": b"stray bytes" * 5000,
}


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_reports_corruption_and_resumes_at_next_record(fault):
    before, corrupt, after = read(
        gzip_member(resource(b"before"))
        + CORRUPT_RECORDS[fault]
        + gzip_member(resource(b"after"))
    )
    assert (before.payload, corrupt.payload, after.payload) == (
        b"before",
        None,
        b"after",
    )
    assert fault in corrupt.error and corrupt.length == len(CORRUPT_RECORDS[fault])


def test_reports_truncation_at_any_offset():
    member = gzip_member(VALID_RECORD)
    for end in range(1, len(member)):
        assert [record.error for record in read(member + member[:end])] == [
            None,
            "the file ends inside a record",
        ]


def test_corrupt_response_fails_job_or_flags_revisits_in_permissive_mode(
    spark, frame, tmp_path
):
    pages = frame(
        [
            (1, None, generate_prose(900, 0)),
            (2, None, generate_prose(900, 0)),
            (3, None, "other"),
        ],
        PAGE_SCHEMA,
    )
    write_warc(pages.coalesce(1), str(tmp_path / "archive"), CAPTURED_AT)
    data = bytearray(next(tmp_path.glob("archive/*.warc.gz")).read_bytes())
    data[2000] ^= 1
    (path := tmp_path / "damaged.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="damaged.warc.gz, byte 0"):
        read_warc(spark, str(path)).collect()
    records = resolve_revisits(read_warc(spark, str(path), permissive=True))
    assert rows(records.selectExpr("page_id", "error IS NULL", "payload_bytes"))[
        1:
    ] == [(2, False, None), (3, True, 5)]
