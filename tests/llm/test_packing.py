"""Tests for sequence packing via tokenizer round trips, and for first-fit bin packing against a linear scan."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientela.llm.encoding import Encoder, resolve_tokenizer_path
from clientela.llm.jobs import packed_pieces
from clientela.llm.packing import (
    PackingSettings,
    assemble_sequences,
    first_fit,
    first_fit_with_splitting,
    pack_documents,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "ll",
    "<|endoftext|>",
]
FRAGMENTS += ["the", "É", "漢", "🙂", "12", ".", ",", "!", "|", "<"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(tokenizer_path.read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_chunked_encoding_matches_tokenizer_ids(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_unchunked_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["It's  A Test.\n", ""]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(Encoder(path.read_text(encoding="utf-8")), texts) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20), strict=True)) == expected


def test_documents_round_trip_through_packed_sequences(
    frame, tokenizer, tokenizer_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed * 3, seed) for seed in range(40))]
    docs = frame(
        [(doc_id, text, -1) for doc_id, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, length long",
    )
    pieces = pack_documents(
        docs, tokenizer_path, PackingSettings(capacity=100, group_bytes=20_000)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 100, pad_id=-1).collect()
    }
    restored = {}
    for piece in pieces.orderBy("start").collect():
        tokens = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert piece.start == len(restored.setdefault(piece.doc_id, []))
        restored[piece.doc_id] += tokens
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, restored.values())
    )
    for row in sequences.values():
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        )


def test_handles_duplicate_rows_invalid_utf8_and_empty_table(frame, tokenizer_path):
    docs = frame(
        [(None, b"a"), (1, b"a"), (1, b"a"), (2, b"\xff")], "doc_id long, text binary"
    )
    pieces = pack_documents(
        docs.withColumn("text", F.col("text").cast("string")), tokenizer_path
    ).collect()
    assert sorted(piece.offset for piece in pieces) == [0, 2, 4, 6]
    assert pack_documents(frame([], DOCUMENT_SCHEMA), tokenizer_path).count() == 0


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_is_distributed_evenly_across_groups(frame, tokenizer_path, hot_id):
    """The capacity is large enough that each group produces exactly one sequence."""
    docs = frame(
        [(i, f"page {i}") if i % 3 else (hot_id, "same") for i in range(9000)],
        DOCUMENT_SCHEMA,
    )
    pieces = pack_documents(
        docs.repartition(3),
        tokenizer_path,
        PackingSettings(capacity=50_000, group_bytes=30_000),
    )
    group_sizes = Counter(piece.sequence_id for piece in pieces.collect())
    assert group_sizes.total() == 9000 and len(group_sizes) > 20
    assert max(group_sizes.values()) < 1.25 * 9000 / len(group_sizes)


def test_job_packs_sequences_contiguously_with_little_padding(
    spark, corpus_dir, tokenizer
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs
    }
    sequence_lengths = {}
    for piece in packed_pieces(spark, corpus_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths.get(piece.sequence_id, 0),
            len(token_ids[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1), st.sampled_from([0.0, 0.1, 1.0]))
def test_first_fit_with_splitting_preserves_tokens_and_bounds_padding(
    lengths, max_padding
):
    parts = first_fit_with_splitting(lengths, 20, max_padding)
    packed_lengths = Counter()
    bin_loads = Counter()
    for item, start, length, _, _ in parts:
        assert start == packed_lengths[item] and length > 0
        packed_lengths[item] += length
    for _, _, length, bin_index, offset in sorted(parts, key=lambda part: part[4]):
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length
    assert list(packed_lengths.values()) == lengths and max(bin_loads.values()) <= 20
    assert len(bin_loads) == -(-sum(lengths) // 20) or sum(lengths) >= (
        1 - max_padding
    ) * 20 * len(bin_loads)
    assert max_padding < 1 or len(parts) == len(lengths)


def test_documents_just_over_half_capacity_leave_little_padding(
    frame, tokenizer, tokenizer_path
):
    texts = [" the of and" * (350 + i % 50) for i in range(300)]
    pieces = (
        pack_documents(frame(enumerate(texts), DOCUMENT_SCHEMA), tokenizer_path)
        .orderBy("start")
        .collect()
    )
    restored = {}
    for piece in pieces:
        restored.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert restored == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in enumerate(texts)
    }
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
