"""Test the array, text, tiling and sampling helpers against pure-Python equivalents."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import text
from clientela.llm.arrays import (
    KeyCounter,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from clientela.llm.examples import SampleLimits, sample_examples, text_key_columns
from clientela.llm.tiles import deal_into_tiles
from tests.llm.corpus import words_of

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-5, 5))))
def test_key_counter_tracks_occurrences_across_batches(batches):
    counter, keys = KeyCounter(), sum(batches, [])
    prior_counts = [
        count for batch in batches for count in counter.add(np.array(batch, np.int64))
    ]
    assert prior_counts == [keys[:i].count(key) for i, key in enumerate(keys)]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 1000))))
def test_packed_lists_round_trip_and_segment_sums_match(lists):
    values = np.array(sum(lists, []), np.int32)
    offsets = lengths_to_offsets(list(map(len, lists)))
    unpacked, unpacked_offsets = unpack_lists(
        pa.chunked_array([pack_lists(values, offsets)]), np.int32
    )
    assert [
        unpacked[start:end].tolist() for start, end in pairwise(unpacked_offsets)
    ] == lists
    assert segment_sums(values, offsets).tolist() == list(map(sum, lists))


@hypothesis_settings
@given(st.lists(st.none() | st.text()))
def test_tokenization_matches_word_pattern(texts):
    words = text.Texts.of(pa.array(texts, pa.string())).words()
    tokens = [words.spellings()[code].decode() for code in words.codes]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


def test_range_hash_is_position_independent():
    hashes = mix64(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64))
    first_hash, repeated_hash, reversed_hash = hash_ranges(
        hashes, np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert (
        first_hash
        == repeated_hash
        == hash_ranges(hashes[:3], np.array([0]), np.array([3]))[0]
        != reversed_hash
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    strings = ["banana", "", "a", "añaña 漢字" * 5]
    expected = [
        Counter(s[i : i + n] for n in (2, 3) for i in range(len(s) - n + 1))
        for s in strings
    ]
    for chunk_bytes in (1 << 20, 7, 1):
        monkeypatch.setattr(text, "PORTION_BYTES", chunk_bytes)
        counts = text.count_hashed_ngrams(strings, (2, 3), 20)
        actual = [
            sorted(counts.values[start:end]) for start, end in pairwise(counts.offsets)
        ]
        assert actual == [sorted(ngrams.values()) for ngrams in expected]


def test_tiles_cover_each_probe_target_pair_once_with_bounded_size(frame):
    rows = [(1, node, 1, node % 3 == 0) for node in range(90)] + [
        (2, 100, 1, True),
        (3, 200, 1, False),
    ]
    tiles = {}
    for row in deal_into_tiles(
        frame(rows, "group long, node long, size long, probing boolean"), 10
    ).collect():
        tiles.setdefault((row.group, row.tile), []).append(row)
    pairs = (pair for tile in tiles.values() for pair in product(tile, tile))
    pair_counts = Counter(
        (probe.node, target.node)
        for probe, target in pairs
        if probe.is_probe and target.is_target
    )
    assert pair_counts == Counter([*product(range(0, 90, 3), range(90)), (100, 100)])
    assert max(map(len, tiles.values())) <= 35


def test_sampling_respects_limits_without_truncating_texts(frame):
    rows = [(f"{i:010}", i % 2) for i in range(100)] + [
        ("0" * 10, 0),
        (None, 1),
        ("", 1),
        ("x", None),
    ]
    docs_df = frame(rows, "text string, label int")

    def collect_sample(limits):
        return (
            sample_examples(
                docs_df, docs_df.select("label", *text_key_columns()), limits
            )
            .select("text", "label")
            .collect()
        )

    assert sorted(map(tuple, collect_sample(SampleLimits(1000, 10_000)))) == rows[:100]
    assert len(collect_sample(SampleLimits(30, 10_000))) == 30
    assert Counter(
        row.label for row in collect_sample(SampleLimits(30, 45, per_label=True))
    ) == {0: 5, 1: 5}
