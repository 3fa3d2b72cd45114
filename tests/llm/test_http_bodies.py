"""Tests for decoding raw HTTP responses into pages. All responses, including the corrupt ones, are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

from clientela.llm.http_bodies import decode_responses
from clientela.llm.warc import read_warc, resolve_revisits, write_warc
from clientela.llm.warc_records import format_record, gzip_member
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT = "<p>Año 5 €</p>"
BODY = TEXT.encode()
TAGGED = '<META charset="koi8-r">мир'


def encode_chunked(body):
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return b"".join(
        b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


# Each case is (headers, body, expected text, expected error).
RESPONSES = [
    ("Server: plain", BODY, TEXT, None),
    (
        "Transfer-Encoding: chunked\r\nCONTENT-ENCODING: GZIP",
        encode_chunked(gzip.compress(BODY)),
        TEXT,
        None,
    ),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", BODY, TEXT, None),
    ("Content-Encoding: deflate, gzip", gzip.compress(zlib.compress(BODY)), TEXT, None),
    ("Content-Encoding: deflate", zlib.compress(BODY, wbits=-15), TEXT, None),
    (
        'Content-Type: text/html; charset="ISO-8859-1"',
        TEXT.encode("cp1252"),
        TEXT,
        None,
    ),
    ("Content-Type: text/html; charset=latin1", TEXT.encode("utf-16"), TEXT, None),
    (
        "Content-Type: application/xhtml+xml; charset=unheard-of",
        TAGGED.encode("koi8-r"),
        TAGGED,
        None,
    ),
    ("Content-Type: text/plain; charset=hex", b"a\xff", "a\ufffd", None),
    ("Content-Type: text/plain; charset=utf-7", b"+2AA-", "+2AA-", None),
    ("Content-Type: image/png", BODY, None, None),
    ("Content-Encoding: gzip", b"", "", None),
    ("Content-Encoding: br", BODY, None, "the content coding br is unknown"),
    (
        "Content-Encoding: gzip",
        gzip.compress(BODY)[:-9],
        None,
        "the compressed body breaks off",
    ),
    (
        "Content-Encoding: gzip",
        gzip.compress(bytes(1001)),
        None,
        "the body inflates to over 1000 bytes",
    ),
    (
        "Transfer-Encoding: chunked",
        encode_chunked(BODY)[:25],
        None,
        "the body ends before its last chunk",
    ),
]


def test_decodes_transfer_encodings_content_encodings_and_charsets(spark, tmp_path):
    records = [format_record({"WARC-Type": "warcinfo"}, b"not a page")]
    for page_id, (header, body, *_) in enumerate(RESPONSES):
        fields = {
            "WARC-Type": "response",
            "Page-ID": page_id,
            "Content-Type": "application/http",
        }
        records.append(
            format_record(
                fields, f"HTTP/1.1 203 Fine\r\n{header}\r\n\r\n".encode() + body
            )
        )
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip_member, records)))
    pages = decode_responses(read_warc(spark, str(tmp_path)), most_inflated_bytes=1000)
    assert rows(pages, "page_id", "status", "html", "error") == [
        (n, 203, *row[2:]) for n, row in enumerate(RESPONSES)
    ]


def test_edge_case_and_duplicate_pages_round_trip(spark, frame, tmp_path):
    pages = [
        (page_id, "http://a.test/", text)
        for page_id in (None, 1, 2, 2)
        for text in EDGE_CASE_TEXTS
    ]
    warc_dir = str(tmp_path / "archives")
    write_warc(
        frame(pages, "page_id long, url string, html string"),
        warc_dir,
        datetime(2026, 3, 1, tzinfo=UTC),
    )
    records = resolve_revisits(read_warc(spark, warc_dir)).selectExpr(
        "*", "1 AS html", "2 AS status"
    )
    actual = rows(decode_responses(records), "page_id", "url", "html", "error")
    assert_same_rows(
        actual, [(page_id, url, text or "", None) for page_id, url, text in pages]
    )
    assert decode_responses(records.limit(0)).collect() == []
