"""Ranking all documents for many queries at once by BM25, sharing the work that the queries have in common.

A score is a sum over a query's terms, and what a term adds does not depend on the query. So queries are taken in
blocks, and the term sets that those of a block share are mined into a graph of sums. The corpus is read once, into
posting lists by segment. A task then meets one segment with one block: it fills an accumulator over the segment's
documents once for each shared set, combines these along the graph, and passes on each query's best documents.

With many queries, the best of every segment are more rows than the corpus has documents. So of ``S`` segments,
about ``sqrt(S)`` are ranked first, and a query's last place there is its *bar*: no document behind it is among the best
of all. The other segments pass on only what clears the bar, which is again about ``sqrt(S)`` times the places.

All but the terms' weights is in whole numbers, so a score does not depend on the order in which it is added up. No
document and no term is skipped. A list is never longer than a segment, so a term in every document is not a hot key.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import offsets_to_parent_indices, pack_lists, unpack_lists
from clientela.llm.shared_terms import build_sharing_plan
from clientela.llm.staging import (
    select_id_and_text,
    lean_staging,
    get_shuffle_partitions,
)
from clientela.llm.text import Texts, byte_length, segments
from clientela.operators.joins import skew_join
from clientela.operators.ranking import top_k_per_group
from clientela.sources.workspace import materialize

_SEGMENT_BYTES = 4 << 20
_BLOCK_SEGMENT_PAIRS_PER_TASK = 32
# A query counts as this much more than its text when blocks are sized, which bounds their number of queries.
_QUERY_OVERHEAD_BYTES = 32

# No text has the empty term. Its list has every document of the segment that has terms, with its id and length.
_MATCH_ALL_TERM = b""
_POSTINGS_SCHEMA = "segment long, term binary, documents long, occurrences long, rows binary, counts binary, doc_ids binary"
_GRAPH_SCHEMA = "shared array<array<int>>, queries array<array<int>>"
_RESULT_SCHEMA = "block long, query long, doc_id long, score long"

# A score and a document id that every positive score ranks before.
_NO_CUTOFF = 0, np.iinfo(np.int64).min


@dataclass(frozen=True)
class SearchSettings:
    """Each query gets its ``top`` documents. ``k1_tenths`` and ``b_percent`` are the two constants of BM25.

    A task meets the queries of about ``block_bytes`` of text with at most ``segment_rows`` documents at a time. These
    bound its memory. Up to ``unbarred_segments`` are ranked in a single pass, where a second would cost more than it
    saves. None of the three affects the result.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_bytes: int = 128 << 10
    segment_rows: int = 2048
    unbarred_segments: int = 64

    def __post_init__(self) -> None:
        if self.top < 1 or not 1 <= self.segment_rows <= 1 << 16:
            raise ValueError(
                "top must be positive, and a segment has between 1 and 65536 rows"
            )


class _CorpusStats(NamedTuple):
    """The documents that have terms, all their terms with repeats, and the segments in which they lie."""

    documents: int
    terms: int
    segments: int


def rank_documents(
    docs: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """For each ``item_id`` and ``text`` of ``queries``, the best documents: ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are the words of whole texts, of any length, with A to Z in lower case. Let ``N`` documents have ``L`` terms.
    A term that ``df`` of them have weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``. In a document of ``n`` terms that
    has it ``tf`` times, it adds its weight times ``10**9 tf // (1000 tf + k1_tenths m)``, where ``m`` is
    ``100 - b_percent + b_percent n N // L``. It does so once, however often the query has it. Only positive scores are
    returned, and equal ones by ascending id.

    A null or empty text has no terms, so it neither finds nor is found. A document without an id is ignored, and rows
    that share one are different documents. Queries that share an id, or lack one, are one query with all their terms.
    Other columns are ignored, and if either table is empty, so is the result.
    """
    is_roster = F.col("term") == _MATCH_ALL_TERM
    with lean_staging(docs.sparkSession) as staging:
        items = queries.select("item_id", F.col("text").cast("string")).distinct()
        item_bytes = (
            items.agg(F.sum(byte_length("text") + _QUERY_OVERHEAD_BYTES)).first()[0]
            or 1
        )
        blocks = math.ceil(item_bytes / settings.block_bytes)
        plans = staging.keep(_build_query_plans(items, blocks))
        leaves = staging.keep(
            plans.select("block", F.posexplode("terms").alias("leaf", "term"))
        )
        # A task that is run again after a lost executor must form the same segments, in whatever order its rows arrive.
        texts = select_id_and_text(docs).dropna().sortWithinPartitions("doc_id", "text")
        lists = texts.mapInArrow(
            lambda batches: _build_inverted_index(batches, settings.segment_rows),
            _POSTINGS_SCHEMA,
        )
        sizes = {
            "documents": F.col("documents"),
            "terms": F.col("occurrences"),
            "segments": F.lit(1),
        }
        lists, measured = staging.keep_and_measure(
            skew_join(lists, leaves.select("term").distinct(), ["term"], "left_semi"),
            **{
                name: F.zeroifnull(F.sum(F.when(is_roster, size)))
                for name, size in sizes.items()
            },
        )
        corpus = _CorpusStats(**measured)

        weight = F.floor(
            1000 * F.log((2 * corpus.documents + 2) / (2 * F.sum("documents") + 1))
        )
        weighted = staging.keep(
            skew_join(
                leaves,
                lists.groupBy("term").agg(weight.alias("weight")),
                ["term"],
                "inner",
            )
        )
        contenders = partial(
            _find_top_candidates,
            blocks=blocks,
            weighted=weighted,
            corpus=corpus,
            settings=settings,
        )

        def ranked(found: DataFrame) -> DataFrame:
            return top_k_per_group(
                found, ["item_id"], [F.desc("score"), "doc_id"], settings.top, "rank"
            )

        stride = (
            math.isqrt(corpus.segments)
            if corpus.segments > settings.unbarred_segments
            else 1
        )
        goes_first = F.pmod(F.xxhash64("segment"), stride) == 0
        unbarred = plans.withColumn("bars", F.lit(None).cast("array<array<long>>"))
        best = contenders(lists.filter(goes_first), corpus.segments // stride, unbarred)
        if stride > 1:
            leaders = staging.keep(ranked(best))
            bars = leaders.filter(F.col("rank") == settings.top).groupBy("block")
            bars = bars.agg(
                F.collect_list(F.array("query", "score", "doc_id")).alias("bars")
            )
            best = contenders(
                lists.filter(~goes_first),
                corpus.segments,
                plans.join(bars, "block", "left"),
            )
            best = best.unionByName(leaders.drop("rank"))
        return materialize(ranked(best).select("item_id", "rank", "doc_id", "score"))


def _find_top_candidates(
    lists: DataFrame,
    segment_count: int,
    plans: DataFrame,
    blocks: int,
    weighted: DataFrame,
    corpus: _CorpusStats,
    settings: SearchSettings,
) -> DataFrame:
    """In each segment of the lists, which are about that many, each query's best documents that clear its bar."""
    is_roster = F.col("term") == _MATCH_ALL_TERM
    tile = ["block", "segment"]
    postings = skew_join(lists.filter(~is_roster), weighted, ["term"], "inner")
    postings = postings.select(
        *(F.col(key).alias(key) for key in tile), "leaf", "weight", "rows", "counts"
    )
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("long")))
    rosters = lists.filter(is_roster).select(
        "segment", "doc_ids", *alias_columns(lengths="counts", block=each_block)
    )
    rosters = skew_join(
        rosters,
        plans.withColumn("leaves", F.size("terms")).drop("terms"),
        ["block"],
        "inner",
    )

    meetings = segment_count * blocks
    tasks = max(
        min(meetings, get_shuffle_partitions(lists.sparkSession)),
        meetings // _BLOCK_SEGMENT_PAIRS_PER_TASK + 1,
    )
    rosters, postings = (
        side.repartition(tasks, *tile).groupBy(*tile) for side in (rosters, postings)
    )
    layout = f"item_id {plans.schema['item_ids'].dataType.elementType.simpleString()}, {_RESULT_SCHEMA}"
    return rosters.cogroup(postings).applyInArrow(
        lambda one, many: _score_segment(one, many, corpus, settings), layout
    )


def _get_item_id_type(queries: DataFrame) -> str:
    return queries.schema["item_id"].dataType.simpleString()


def _build_query_plans(items: DataFrame, blocks: int) -> DataFrame:
    """Per ``block``, its ``item_ids``, its ``terms``, of which the last is the empty one, and its graph of sums."""
    layout = f"block long, item_ids array<{_get_item_id_type(items)}>, terms array<binary>, {_GRAPH_SCHEMA}"
    return (
        items.withColumn("block", F.pmod(F.xxhash64("item_id"), blocks))
        .groupBy("block")
        .applyInArrow(_build_block_plan, layout)
    )


def _build_block_plan(items: pa.Table) -> pa.Table:
    words = Texts.of(items["text"]).words()
    terms_by_item = defaultdict(set)
    for item_id, terms in zip(
        items["item_id"].to_pylist(),
        np.split(words.codes, words.offsets[1:-1]),
        strict=True,
    ):
        terms_by_item[item_id].update(terms.tolist())
    terms = [*words.spellings(), _MATCH_ALL_TERM]
    plan = build_sharing_plan(terms_by_item.values(), len(terms))
    graph = {
        name: pa.array([sums], pa.list_(pa.list_(pa.int32())))
        for name, sums in plan._asdict().items()
    }
    item_ids = pa.array([list(terms_by_item)], pa.list_(items["item_id"].type))
    return pa.table(
        {"block": items["block"][:1], "item_ids": item_ids, "terms": [terms], **graph}
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], segment_rows: int
) -> Iterator[pa.RecordBatch]:
    """Each segment's lists. The ``rows`` of a term are places in the segment's ``doc_ids``, which ascend."""
    slices = (
        batch.slice(start, segment_rows)
        for batch in batches
        for start in range(0, len(batch), segment_rows)
    )
    for segment, docs in segments(slices, _SEGMENT_BYTES):
        words = Texts.of(docs["text"]).words()
        worded = np.diff(words.offsets) > 0
        size = int(worded.sum())
        terms = len(words.vocabulary) + 1
        if not size:
            continue
        cells = words.codes.astype(np.int64) * size + offsets_to_parent_indices(
            np.unique(words.offsets)
        )
        cells, counts = np.unique(cells, return_counts=True)
        cells = np.append(cells, (terms - 1) * size + np.arange(size))
        counts = np.append(counts, np.diff(words.offsets)[worded])
        offsets = np.searchsorted(cells, np.arange(terms + 1) * size)
        yield pa.record_batch(
            {
                "segment": np.full(terms, segment),
                "term": pa.concat_arrays(
                    [words.vocabulary, pa.array([_MATCH_ALL_TERM])]
                ),
                "documents": np.diff(offsets),
                "occurrences": np.add.reduceat(counts, offsets[:-1]),
                "rows": pack_lists((cells % size).astype(np.uint16), offsets),
                "counts": pack_lists(counts.astype(np.uint32), offsets),
                "doc_ids": pack_lists(
                    docs["doc_id"].to_numpy()[worded],
                    np.append(np.zeros(terms, np.int64), size),
                ),
            }
        )


def _score_segment(
    roster: pa.Table, postings: pa.Table, corpus: _CorpusStats, settings: SearchSettings
) -> pa.Table:
    """The best documents of one segment for each query of one block."""
    doc_ids = unpack_lists(roster["doc_ids"], np.int64)[0]
    lengths = unpack_lists(roster["lengths"], np.uint32)[0]
    partials = (
        dict(_compute_term_scores(postings, lengths, corpus, settings))
        if len(postings)
        else {}
    )

    def add_up(operands: list[int]) -> np.ndarray | None:
        """The sum over all documents, or ``None`` if the segment has none of the terms."""
        present = [partials[operand] for operand in operands if operand in partials]
        accumulator = np.zeros(len(doc_ids), np.int64) if present else None
        for rows, scores in present:
            accumulator[rows] += scores
        return accumulator

    for node, operands in enumerate(
        roster["shared"][0].as_py(), start=roster["leaves"][0].as_py()
    ):
        if (accumulator := add_up(operands)) is not None:
            partials[node] = slice(None), accumulator
    bars = {
        query: (score, doc_id)
        for query, score, doc_id in roster["bars"][0].as_py() or ()
    }
    found = [np.empty((3, 0), np.int64)]
    for query, operands in enumerate(roster["queries"][0].as_py()):
        if (scores := add_up(operands)) is not None:
            best = _top_k_rows(
                scores, doc_ids, settings.top, bars.get(query, _NO_CUTOFF)
            )
            found.append([np.full(len(best), query), doc_ids[best], scores[best]])
    numbers, best_ids, best_scores = np.concatenate(found, axis=1)
    item_ids = roster["item_ids"][0].values.take(numbers)
    block = pa.repeat(roster["block"][0], len(numbers))
    return pa.table(
        {
            "item_id": item_ids,
            "block": block,
            "query": numbers,
            "doc_id": best_ids,
            "score": best_scores,
        }
    )


def _compute_term_scores(
    postings: pa.Table,
    lengths: np.ndarray,
    corpus: _CorpusStats,
    settings: SearchSettings,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Each term's leaf, with the rows that have it and what it adds to their scores."""
    (rows, offsets), counts = (
        unpack_lists(postings["rows"], np.uint16),
        unpack_lists(postings["counts"], np.uint32)[0],
    )
    rows = rows.astype(np.intp)
    counts = counts.astype(np.int64)
    # In Python's own integers, because a length times the size of a large corpus can exceed 64 bits.
    relative = [
        settings.b_percent * length * corpus.documents // corpus.terms
        for length in lengths.tolist()
    ]
    damping = settings.k1_tenths * (100 - settings.b_percent + np.array(relative))
    weights = np.repeat(postings["weight"].to_numpy(), np.diff(offsets))
    scores = weights * (10**9 * counts // (1000 * counts + damping[rows]))
    for leaf, start, end in zip(
        postings["leaf"].to_pylist(),
        offsets[:-1].tolist(),
        offsets[1:].tolist(),
        strict=True,
    ):
        yield leaf, (rows[start:end], scores[start:end])


def _top_k_rows(
    scores: np.ndarray, doc_ids: np.ndarray, count: int, bar: tuple[int, int]
) -> np.ndarray:
    """The rows of the ``count`` highest scores that rank before the bar's score and id; of equal ones, the first."""
    bar_score, bar_id = bar
    rows = np.flatnonzero(scores >= max(bar_score, 1))
    rows = rows[(scores[rows] > bar_score) | (doc_ids[rows] < bar_id)]
    if len(rows) > count:
        rows = rows[scores[rows] >= np.partition(scores[rows], -count)[-count]]
    return rows[np.argsort(-scores[rows], kind="stable")[:count]]
