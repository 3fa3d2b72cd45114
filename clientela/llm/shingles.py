"""TF-IDF vectors of word shingles, with exact document frequencies.

A corpus has nearly as many distinct shingles as words, so they are shuffled as packed lists rather than one per row:

1. Each corpus segment hash-partitions its distinct shingles, with their local document counts, into buckets.
2. Each bucket sums the counts and returns the shingles that occur in multiple documents to their source segments.
3. Each segment builds its documents' vectors from these document frequencies.

A shingle is shuffled to its bucket once per segment, however frequent it is. A shingle unique to one document never
contributes to an overlap, so it is omitted from the vector and only counts towards the total weight.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    hash_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    concat_ranges,
    segment_sums,
    unpack_lists,
)
from clientela.llm.staging import repartition_and_group, get_shuffle_partitions
from clientela.llm.text import Texts, to_utf8_bytes, byte_length, segments
from clientela.sources.workspace import StagingArea

_SEGMENT_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 4 << 20

_SHUFFLE_BLOCK_SCHEMA = """
    bucket long, segment long, shingles binary, rows binary, repeats binary, documents binary,
    members array<struct<doc_id: long, fingerprint: binary, plain_weight: double>>"""
_VECTOR_SCHEMA = (
    "doc_id long, fingerprint binary, shingles binary, weights binary, total double"
)


class _ShingleEntries(NamedTuple):
    """Parallel arrays of shingle hash, row index within the segment, term frequency in that row, and document count."""

    shingles: np.ndarray
    rows: np.ndarray
    repeats: np.ndarray
    documents: np.ndarray


_ENTRY_DTYPES = _ShingleEntries(np.uint64, np.uint16, np.uint32, np.float32)
_MEMBER_TYPE = pa.struct(
    {"doc_id": pa.int64(), "fingerprint": pa.binary(), "plain_weight": pa.float64()}
)


def compute_tfidf_vectors(
    docs: DataFrame,
    size: int,
    idf_floor: float,
    min_shared_ratio: float,
    staging: StagingArea,
) -> DataFrame:
    """Return a sparse TF-IDF vector of ``size``-word shingles per row of ``docs``. A shorter text is one shingle.

    A shingle that occurs ``tf`` times in a text and in ``df`` of the ``n`` rows has weight ``1 + ln(tf)`` times
    ``idf_floor + (1 - idf_floor) * ln((n + 1) / df) / ln(n + 1)``.

    The result has ``doc_id``; ``fingerprint``, equal for texts with the same word sequence; the packed hashes and
    ``weights`` of the ``shingles`` shared with other rows, in one global order, rarest first; and the ``total`` weight
    of all the row's shingles. The lists are left empty if they account for less than ``min_shared_ratio`` of the total,
    since the text then cannot reach that similarity with any other.
    """
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(byte_length("text"))).first()
    buckets = max(
        math.ceil((text_bytes or 0) / _BUCKET_TEXT_BYTES),
        2 * get_shuffle_partitions(docs.sparkSession),
    )
    # Sort so that a task retried after executor loss produces the same segments, regardless of input order.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    blocks = sorted_docs.mapInArrow(
        partial(_partition_shingles, size, buckets), _SHUFFLE_BLOCK_SCHEMA
    )
    doc_freqs = staging.keep(
        repartition_and_group(blocks, "bucket", buckets).applyInArrow(
            _count_document_frequencies, _SHUFFLE_BLOCK_SCHEMA
        )
    )
    return doc_freqs.groupBy("segment").applyInArrow(
        lambda table: _compute_tfidf_weights(
            table, num_docs, idf_floor, min_shared_ratio
        ),
        _VECTOR_SCHEMA,
    )


def _select_entries(entries: _ShingleEntries, selection: np.ndarray) -> _ShingleEntries:
    return _ShingleEntries(*(column[selection] for column in entries))


def _build_shuffle_blocks(
    buckets: np.ndarray,
    segment_ids: np.ndarray,
    entries: _ShingleEntries,
    offsets: np.ndarray,
    doc_metadata: pa.Array | None = None,
) -> pa.RecordBatch:
    packed_columns = (
        pack_lists(column.astype(dtype, copy=False), offsets)
        for column, dtype in zip(entries, _ENTRY_DTYPES, strict=True)
    )
    doc_metadata = (
        pa.nulls(len(buckets), pa.list_(_MEMBER_TYPE))
        if doc_metadata is None
        else doc_metadata
    )
    return pa.record_batch(
        [buckets, segment_ids, *packed_columns, doc_metadata],
        ["bucket", "segment", *_ShingleEntries._fields, "members"],
    )


def _entries(parcels: pa.Table) -> tuple[_ShingleEntries, np.ndarray]:
    columns = [
        unpack_lists(parcels[name], dtype)
        for name, dtype in _ENTRY_DTYPES._asdict().items()
    ]
    return _ShingleEntries(*(values for values, _ in columns)), columns[0][1]


def _extract_shingles(
    texts: pa.Array, size: int
) -> tuple[_ShingleEntries, list[bytes]]:
    """Return each text's distinct shingles, sorted by hash and row, along with the text fingerprints."""
    words = Texts.of(texts).words_in_any_script()
    word_hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    rows = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = hash_ranges(
        word_hashes, starts, np.minimum(starts + size, words.offsets[rows + 1])
    )
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    run_starts = np.flatnonzero(
        (shingles != np.roll(shingles, 1)) | (np.diff(rows, prepend=-1) != 0)
    )
    entries = _ShingleEntries(
        shingles[run_starts],
        rows[run_starts],
        np.diff(run_starts, append=len(rows)),
        np.zeros(len(run_starts)),
    )
    spans_and_texts = zip(pairwise(words.offsets), to_utf8_bytes(texts), strict=True)
    return entries, [
        xxhash.xxh3_128_digest(word_hashes[start:end].tobytes() or text)
        for (start, end), text in spans_and_texts
    ]


def _partition_shingles(
    size: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, docs in segments(batches, _SEGMENT_BYTES):
        yield from _partition_segment(segment_id, docs, size, buckets)


def _partition_segment(
    segment_id: int, docs: pa.RecordBatch, size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    entries, fingerprints = _extract_shingles(docs["text"], size)
    is_first = np.diff(entries.shingles, prepend=~entries.shingles[:1]) != 0
    distinct_entries = _select_entries(entries, is_first)._replace(
        documents=np.diff(np.flatnonzero(is_first), append=len(is_first))
    )
    bucket_ids, lengths = np.unique(
        (distinct_entries.shingles >> 32) * np.uint64(buckets) >> 32, return_counts=True
    )
    yield _build_shuffle_blocks(
        bucket_ids.astype(np.int64),
        np.full(len(bucket_ids), segment_id),
        distinct_entries,
        lengths_to_offsets(lengths),
    )

    # Data only this segment needs, such as the remaining rows containing each shingle, goes to a pass-through bucket.
    tf_totals = np.bincount(
        entries.rows, 1 + np.log(entries.repeats), len(docs)
    ).astype(np.float64)
    doc_metadata = pa.StructArray.from_arrays(
        [docs["doc_id"], fingerprints, tf_totals], fields=list(_MEMBER_TYPE)
    )
    local_entries = _select_entries(entries, ~is_first)
    local_block_args = (
        np.array([~segment_id]),
        np.array([segment_id]),
        local_entries,
        np.array([0, len(local_entries.rows)]),
    )
    yield _build_shuffle_blocks(
        *local_block_args, pa.ListArray.from_arrays([0, len(docs)], doc_metadata)
    )


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    entries, offsets = _entries(parcels)
    inverse = np.unique(entries.shingles, return_inverse=True)[1]
    entries = entries._replace(
        documents=np.bincount(inverse, entries.documents)[inverse]
    )
    is_shared = entries.documents > 1
    lengths = segment_sums(is_shared, offsets)
    block_keys = (parcels[key].to_numpy()[lengths > 0] for key in ("bucket", "segment"))
    return pa.table(
        _build_shuffle_blocks(
            *block_keys,
            _select_entries(entries, is_shared),
            lengths_to_offsets(lengths[lengths > 0])
        )
    )


def _compute_tfidf_weights(
    parcels: pa.Table, num_docs: int, idf_floor: float, min_shared_ratio: float
) -> pa.Table:
    doc_ids, fingerprints, tf_totals = pc.list_flatten(parcels["members"]).flatten()
    entries = _entries(parcels)[0]
    tf_totals = tf_totals.to_numpy()
    inverse = np.unique(entries.shingles, return_inverse=True)[1]
    entries = entries._replace(
        documents=np.bincount(inverse, entries.documents)[inverse]
    )
    entries = _select_entries(
        entries, np.lexsort((entries.shingles, entries.documents, entries.rows))
    )
    offsets = np.searchsorted(entries.rows, np.arange(len(doc_ids) + 1))

    tf = 1 + np.log(entries.repeats)
    weights = (
        tf * (1 - (1 - idf_floor) * np.log(entries.documents) / np.log(num_docs + 1))
    ).astype(np.float32)
    shared_weights = segment_sums(weights, offsets)
    totals = shared_weights + tf_totals - segment_sums(tf, offsets)
    is_candidate = shared_weights >= min_shared_ratio * totals * (1 - 1e-9)
    output_offsets = lengths_to_offsets(np.diff(offsets) * is_candidate)
    return pa.table(
        {
            "doc_id": doc_ids,
            "fingerprint": fingerprints,
            "shingles": pack_lists(
                entries.shingles[is_candidate[entries.rows]], output_offsets
            ),
            "weights": pack_lists(weights[is_candidate[entries.rows]], output_offsets),
            "total": totals,
        }
    )
