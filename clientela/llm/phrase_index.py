"""A positional inverted index, stored as a Parquet table and queried for phrases with joins.

The corpus is split into segments of a few megabytes, and the table has one row per segment and term, holding the
term's positions in that segment. Building the index therefore needs no shuffle, and even the most frequent term has no
posting list longer than a segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    segment_sums,
)
from clientela.llm.staging import select_id_and_text
from clientela.llm.text import Texts, segments
from clientela.operators.joins import skew_join
from clientela.sources.workspace import materialize

_POSTINGS_SCHEMA = "segment long, term string, occurrences int, positions array<int>, doc_ids array<long>"
_MATCH_SCHEMA = (
    "segment long, row int, doc_id long, phrase string, start long, end long, gaps long"
)

# Words are never empty, so the empty term is reserved for each segment's document start offsets and ids.
_DOCUMENT_START_TERM = ""


@dataclass(frozen=True)
class PhraseIndex:
    """The postings of a corpus. Documents are keyed by ``segment`` and ``row``, so ids may be duplicated or null."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str, segment_bytes: int = 4 << 20) -> Self:
        """Index every word of ``docs`` and write the index to the new directory ``path``. Null texts have no words."""
        select_id_and_text(docs).mapInArrow(
            partial(_build_inverted_index, segment_bytes), _POSTINGS_SCHEMA
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``row``, ``doc_id`` and ``n_words`` of every indexed row."""
        doc_offsets = F.col("positions")
        doc_structs = F.transform(
            "doc_ids",
            lambda doc_id, row: F.struct(
                *alias_columns(
                    row=row,
                    doc_id=doc_id,
                    n_words=(doc_offsets[row + 1] - doc_offsets[row]).cast("long"),
                )
            ),
        )
        return self.postings.filter(F.col("term") == _DOCUMENT_START_TERM).select(
            "segment", F.inline(doc_structs)
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_size: int = 200_000
    ) -> DataFrame:
        """Find where each phrase's words occur in order, with at most ``slop`` intervening words in total.

        A ``phrase`` is lowercase words joined by single spaces. Each match has ``segment``, ``row``, ``doc_id``,
        ``phrase``, the word offsets ``start`` (0-based) and ``end`` (exclusive) in the document, and ``gaps``, the
        number of intervening words. Each occurrence of the phrase's rarest word yields its shortest match, so every
        exact occurrence is returned, with ``gaps`` 0. Phrases are deduplicated, and null or empty ones match nothing.

        A phrase is routed only to the segments that contain its rarest word. A task searches one segment for at most
        about ``block_size`` phrases at a time; this setting does not affect the result.
        """
        phrases = materialize(
            phrases.select("phrase").filter(F.col("phrase").rlike("^[^ ]")).distinct()
        )
        num_blocks = max(1, math.ceil(phrases.count() / block_size))
        words = F.posexplode(F.array_remove(F.split("phrase", " "), "")).alias(
            "place", "term"
        )
        terms = phrases.select(
            F.pmod(F.xxhash64("phrase"), num_blocks).alias("block"), "phrase", words
        )

        lookup_terms = terms.select(
            "block",
            F.explode(F.array("term", F.lit(_DOCUMENT_START_TERM))).alias("term"),
        )
        postings = skew_join(
            self.postings,
            materialize(lookup_terms.distinct().coalesce(num_blocks)),
            ["term"],
            "inner",
        )
        term_counts = postings.groupBy("block", "term").agg(
            F.sum("occurrences").alias("total")
        )

        # A term missing from the corpus has a null total and sorts first, so its phrase is routed to no segment.
        by_frequency = F.sort_array(F.collect_list(F.struct("total", "place", "term")))
        plans = skew_join(terms, term_counts, ["block", "term"]).groupBy(
            "block", "phrase"
        )
        plans = plans.agg(
            *alias_columns(
                term=by_frequency[0]["term"],
                terms=by_frequency["term"],
                places=by_frequency["place"],
            )
        )
        segment_queries = skew_join(
            postings.select("segment", "block", "term"),
            plans,
            ["block", "term"],
            "inner",
        )
        segment_queries = segment_queries.select(
            *alias_columns(visited="segment", visiting="block"),
            "phrase",
            "terms",
            "places",
        )

        cogrouped = postings.groupBy("segment", "block").cogroup(
            segment_queries.groupBy("visited", "visiting")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_segment(left, right, slop), _MATCH_SCHEMA
        )


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _build_postings(segment, docs)
        for segment, docs in segments(batches, segment_bytes)
    )


def _build_postings(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Texts.of(docs["text"]).words()
    term_position_keys = np.sort(
        (words.codes.astype(np.int64) << 32) | np.arange(len(words.codes))
    )
    lengths = np.concatenate([[len(words.offsets)], np.bincount(words.codes)]).astype(
        np.int32
    )
    positions = np.concatenate([words.offsets, term_position_keys]).astype(np.int32)
    doc_id_offsets = np.minimum(np.arange(len(lengths) + 1), 1) * len(docs)
    return pa.record_batch(
        {
            "segment": np.full(len(lengths), segment),
            "term": pa.concat_arrays(
                [pa.array([_DOCUMENT_START_TERM]), words.vocabulary.view(pa.string())]
            ),
            "occurrences": lengths,
            "positions": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), positions
            ),
            "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, docs["doc_id"]),
        }
    )


class _PositionLists:
    """A segment's position lists, flattened into one sorted array for vectorized binary search across lists."""

    _FAR = 1 << 62

    def __init__(self, positions: pa.ChunkedArray) -> None:
        self.offsets = lengths_to_offsets(pc.list_value_length(positions).to_numpy())
        self.positions = pc.list_flatten(positions).to_numpy().astype(np.int64)
        self._keys = np.concatenate(
            [
                [-self._FAR],
                (offsets_to_parent_indices(self.offsets) << 32) + self.positions,
                [self._FAR],
            ]
        )

    def first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value past the segment's end if none."""
        return self._keys.take(
            np.searchsorted(self._keys, (list_ids << 32) + positions), mode="clip"
        ) - (list_ids << 32)

    def last_before(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's last position before the given one, or a large negative value if none."""
        return self._keys.take(
            np.searchsorted(self._keys, (list_ids << 32) + positions) - 1, mode="clip"
        ) - (list_ids << 32)


@dataclass(frozen=True)
class _QueryPlans:
    """The terms of each phrase, rarest first, with each term's position list index and its position in the phrase."""

    lists: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def _intersect(
    position_lists: _PositionLists,
    plans: _QueryPlans,
    phrase_ids: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find occurrences of each phrase's rarest term with all other terms within ``slop`` of their expected positions."""
    rarest_list_ids = plans.lists[plans.offsets[phrase_ids]]
    counts = np.diff(position_lists.offsets)[rarest_list_ids]
    phrase_ids = np.repeat(phrase_ids, counts)
    anchors = position_lists.positions[
        concat_ranges(position_lists.offsets[rarest_list_ids], counts)
    ]
    for rank in range(1, np.diff(plans.offsets)[phrase_ids].max(initial=0)):
        term_idx = np.minimum(
            plans.offsets[phrase_ids] + rank, plans.offsets[phrase_ids + 1] - 1
        )
        shift = plans.places[term_idx] - plans.places[plans.offsets[phrase_ids]]
        window_start = anchors + shift - slop * (shift < 0)
        in_window = (
            position_lists.first_from(plans.lists[term_idx], window_start)
            <= window_start + slop
        )
        phrase_ids = phrase_ids[in_window]
        anchors = anchors[in_window]
    return phrase_ids, anchors


def _find_shortest_spans(
    position_lists: _PositionLists,
    plans: _QueryPlans,
    phrase_ids: np.ndarray,
    anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the shortest span around each anchor that contains the phrase's terms in order."""
    ordered_list_ids = plans.lists[
        np.lexsort((plans.places, offsets_to_parent_indices(plans.offsets)))
    ]
    first_idx = plans.offsets[phrase_ids]
    end_idx = plans.offsets[phrase_ids + 1]
    anchor_idx = first_idx + plans.places[first_idx]
    starts, ends = anchors.copy(), anchors + 1
    for step in range(1, (end_idx - first_idx).max(initial=0)):
        has_left = anchor_idx - step >= first_idx
        has_right = anchor_idx + step < end_idx
        starts[has_left] = position_lists.last_before(
            ordered_list_ids[anchor_idx[has_left] - step], starts[has_left]
        )
        ends[has_right] = (
            position_lists.first_from(
                ordered_list_ids[anchor_idx[has_right] + step], ends[has_right]
            )
            + 1
        )
    return starts, ends


def _search_segment(postings: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    position_lists = _PositionLists(postings["positions"])
    plans = _QueryPlans(
        pc.index_in(pc.list_flatten(queries["terms"]), postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64),
        pc.list_flatten(queries["places"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(queries["terms"]).to_numpy()),
    )
    candidate_ids = np.flatnonzero(segment_sums(plans.lists < 0, plans.offsets) == 0)
    anchor_counts = np.diff(position_lists.offsets)[
        plans.lists[plans.offsets[candidate_ids]]
    ]
    chunk_results = [
        _intersect(position_lists, plans, candidate_ids[chunk], slop)
        for chunk in (slice(0), *slice_by_size(anchor_counts, 1 << 20))
    ]
    phrase_ids, anchors = (
        np.concatenate(column) for column in zip(*chunk_results, strict=True)
    )
    starts, ends = _find_shortest_spans(position_lists, plans, phrase_ids, anchors)

    doc_start_idx = pc.index(postings["term"], _DOCUMENT_START_TERM).as_py()
    doc_offsets = postings["positions"][doc_start_idx].values.to_numpy()
    rows = (np.searchsorted(doc_offsets, anchors, side="right") - 1).astype(np.int32)
    gaps = ends - starts - np.diff(plans.offsets)[phrase_ids]
    matches = {
        "segment": np.full(len(rows), postings["segment"][0].as_py()),
        "row": rows,
        "doc_id": postings["doc_ids"][doc_start_idx].values.take(rows),
        "phrase": queries["phrase"].take(phrase_ids),
        "start": starts - doc_offsets[rows],
        "end": ends - doc_offsets[rows],
        "gaps": gaps,
    }
    return pa.table(matches).filter(
        (starts >= doc_offsets[rows]) & (ends <= doc_offsets[rows + 1]) & (gaps <= slop)
    )
