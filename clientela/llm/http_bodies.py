"""Decode the bodies of archived HTTP responses into page text.

Archives store responses in wire format, so a body may be chunked, compressed and in any charset.
"""

import codecs
import re
import zlib
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.warc import RESPONSE, REVISIT

_TEXT_MEDIA_TYPE_PATTERN = r"^text/|[/+](xml|json)$"
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_META_CHARSET = re.compile(
    rb"<meta[^>]*charset\s*=\s*[\"']?\s*([\w.:-]+)", re.IGNORECASE
)
# The HTML spec requires the charset to be declared within this many bytes.
_META_SCAN_BYTES = 1024
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode as a superset, keyed by Python codec name.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_DECODED_BODY_TYPE = pa.struct([("html", pa.string()), ("error", pa.string())])


def decode_responses(
    records: DataFrame, most_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Decode responses and resolved revisits into their ids, ``url``, ``status``, ``media_type``, ``html`` and ``error``.

    ``records`` comes from ``read_warc`` or ``resolve_revisits``. Extra columns are ignored, and empty input gives empty
    output. The charset is taken from the byte order mark, the HTTP header or a ``meta`` tag, in that order, and
    defaults to UTF-8. Undecodable bytes become U+FFFD. Payloads that the crawler already dechunked or gunzipped are
    accepted as is.

    Text is never truncated. ``html`` is null if the payload is null or not text. It is also null, with ``error`` set,
    if the payload is incomplete, has an unknown content coding or decompresses to more than ``most_inflated_bytes``.
    Duplicate rows are preserved.
    """

    def decode_batch(
        payloads: pa.Array,
        transfer_encodings: pa.Array,
        codings: pa.Array,
        charsets: pa.Array,
    ) -> pa.Array:
        columns = (
            column.to_pylist()
            for column in (payloads, transfer_encodings, codings, charsets)
        )
        return pa.array(
            map(partial(_decode_body, most_inflated_bytes), *columns),
            _DECODED_BODY_TYPE,
        )

    content_type = _get_header("content-type")
    media_type = F.nullif(F.trim(F.substring_index(content_type, ";", 1)), F.lit(""))
    payload = F.when(
        media_type.isNull() | media_type.rlike(_TEXT_MEDIA_TYPE_PATTERN),
        F.col("payload"),
    )
    charset = F.regexp_extract(content_type, r"charset\s*=\s*[\"']?([\w.:-]+)", 1)
    body = F.arrow_udf(decode_batch, "html string, error string")(
        payload,
        _get_header("transfer-encoding"),
        _get_header("content-encoding"),
        charset,
    )
    status = F.regexp_extract("http_header", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    page_columns = (
        "record_id",
        "page_id",
        "url",
        *alias_columns(status=status, media_type=media_type, html=body),
        "error",
    )
    pages = records.filter(F.col("record_type").isin(RESPONSE, REVISIT)).select(
        *page_columns
    )
    return pages.withColumns(
        {"html": F.col("html.html"), "error": F.coalesce("error", "html.error")}
    )


def _get_header(name: str) -> Column:
    """Return the first value of an HTTP header in lowercase, or an empty string if it is missing."""
    return F.regexp_extract(
        F.lower(F.coalesce("http_header", F.lit(""))), rf"\n{name}:[ \t]*([^\r\n]*)", 1
    )


def _decode_body(
    limit: int, payload: bytes | None, transfer: str, codings: str, charset: str
) -> dict[str, str]:
    if payload is None:
        return {}
    try:
        body = _dechunk(payload) if "chunked" in transfer else payload
        for coding in reversed(codings.replace(",", " ").split()):
            body = _decompress(body, coding, limit)
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}
    return {"html": _decode_text(body, charset)}


def _dechunk(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(payload, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(payload[header.end() : offset])
    if chunks:
        raise ValueError("the body ends before its last chunk")
    return payload


def _decompress(body: bytes, coding: str, limit: int) -> bytes:
    is_gzip = coding in ("gzip", "x-gzip")
    if (
        not body
        or coding == "identity"
        or (is_gzip and not body.startswith(b"\x1f\x8b"))
    ):
        return body
    if not is_gzip and coding != "deflate":
        raise ValueError(f"the content coding {coding:.20} is unknown")
    # Some servers send raw deflate without the two-byte zlib header, which encodes the method and is a multiple of 31.
    has_header = is_gzip or (
        body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, limit + 1)
    if len(decompressed) > limit:
        raise ValueError(f"the body inflates to over {limit} bytes")
    if not decompressor.eof:
        raise ValueError("the compressed body breaks off")
    return decompressed


def _decode_text(body: bytes, header_charset: str) -> str:
    bom_charsets = [
        name for bom, name in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    meta_charsets = [
        name.decode() for name in _META_CHARSET.findall(body, 0, _META_SCAN_BYTES)
    ]
    for name in (*bom_charsets, header_charset, *meta_charsets):
        with suppress(LookupError, UnicodeError):
            # The UTF-8 round trip rejects the lone surrogates that a few codecs let through.
            return (
                body.decode(
                    _CHARSET_SUPERSETS.get(codecs.lookup(name).name, name), "replace"
                )
                .encode()
                .decode()
            )
    return body.decode(errors="replace")
