"""Deduplicate passages across a corpus using a sliding window of sentences.

Each span is hashed and joined to the first document that contains it, and the sentences in any later occurrence are
removed, as in the C4 corpus (Raffel et al., 2020). Spans are compared by a 64-bit hash of their words, ignoring
punctuation, whitespace and ASCII case. In scripts written without spaces, each letter counts as a word.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import holds
from clientela.llm.arrays import hash_ranges
from clientela.llm.staging import select_id_and_text, lean_staging
from clientela.llm.text import PORTION_BYTES, WHITESPACE, Texts, segments
from clientela.operators.joins import skew_join
from clientela.sources.workspace import materialize

# ASCII terminators need whitespace after them (closing punctuation may come between); multibyte terminators do not.
_SENTENCE_TERMINATORS = b".!?"
_CLOSING_PUNCTUATION = b"\"')]"
_MULTIBYTE_TERMINATORS = tuple(map(str.encode, "؟।។。！？｡"))
_MULTIBYTE_CLOSING_PUNCTUATION = tuple(map(str.encode, "’”\u3000」』）"))
_MULTIBYTE_SENTENCE_END = re.compile(
    b"(?:%b)(?:%b)*"
    % (
        b"|".join(_MULTIBYTE_TERMINATORS),
        b"|".join(_MULTIBYTE_TERMINATORS + _MULTIBYTE_CLOSING_PUNCTUATION),
    )
)

_SPAN_SCHEMA = (
    "doc_id long, checksum int, start long, end long, span long, again boolean"
)

# The checksum prevents one text's byte ranges from being removed from a different text with the same id.
_TEXT_KEYS = ["doc_id", "checksum"]


@dataclass(frozen=True)
class SpanSettings:
    """Span size: the shortest run of ``sentences`` sentences and ``least_words`` words from or up to any sentence.

    The word minimum prevents a coincidental match of a few short sentences from counting as a duplicate passage. Fewer
    sentences qualify if they have ``enough_words`` words, so passages of one or two long sentences are also detected.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 30


def find_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return ``doc_id``, ``checksum`` and ``cuts`` (the UTF-8 byte ranges to remove) for each text with duplicate spans.

    Each range has ``start`` (0-based) and ``end`` (exclusive); ranges are sorted, disjoint and non-adjacent. A span's
    first occurrence is the earliest one in the document with the lowest id. Rows with a null id are skipped, and rows
    with the same id are not treated as duplicates of each other.
    """
    texts = select_id_and_text(docs).dropna().withColumn("checksum", F.hash("text"))
    with lean_staging(docs.sparkSession) as staging:
        spans = staging.keep(
            texts.mapInArrow(partial(_hash_spans, settings), _SPAN_SCHEMA)
        )
        first_in_doc = spans.filter(~F.col("again"))
        doc_id_bounds = first_in_doc.groupBy("span").agg(
            *alias_columns(first=F.min("doc_id"), last=F.max("doc_id"))
        )
        cross_doc_duplicates = skew_join(
            first_in_doc,
            doc_id_bounds.filter(F.col("first") < F.col("last")),
            ["span"],
            "inner",
        )
        cross_doc_duplicates = cross_doc_duplicates.filter(
            F.col("doc_id") > F.col("first")
        ).select(*spans.columns)
        return materialize(
            _merge_ranges(cross_doc_duplicates.union(spans.filter("again")))
        )


def remove_repeated_spans(
    docs: DataFrame,
    settings: SpanSettings = SpanSettings(),
    cuts: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the ranges found by ``find_repeated_spans`` from each text in ``docs``, preserving all other columns.

    A sentence is removed with its trailing whitespace, and the remaining text is unchanged. Null texts stay null. A
    fully duplicated text becomes empty, or its row is dropped if ``drop_emptied`` is set. If ``cuts`` is given, a
    column of that name lists the removed ranges. Texts are never truncated, other columns may have any name, and empty
    input gives an empty result.
    """
    duplicate_ranges = find_repeated_spans(docs, settings)
    rows = docs.select(F.struct("*").alias("row"))
    join_condition = [
        F.col("row.doc_id") == F.col("doc_id"),
        F.hash("row.text") == F.col("checksum"),
    ]
    updated_row = F.col("row").withField(
        "text",
        F.coalesce(_remove_byte_ranges(F.col("row.text"), F.col("cuts")), "row.text"),
    )
    if cuts:
        updated_row = updated_row.withField(cuts, F.coalesce("cuts", F.array()))
    joined = rows.join(duplicate_ranges, join_condition, "left")
    if drop_emptied:
        first_range = F.get("cuts", 0)
        joined = joined.filter(
            ~holds(
                first_range["end"] - first_range["start"] == F.octet_length("row.text")
            )
        )
    return joined.select(updated_row.alias("row")).select("row.*")


def _merge_ranges(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into ``cuts``. Rows are deduplicated first, so a window holds one text."""
    window = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "end")
    starts_new_range = F.col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        duplicate_spans.select(*_TEXT_KEYS, "start", "end")
        .distinct()
        .withColumn("apart", starts_new_range)
    )
    numbered = numbered.withColumn("cut", F.count_if("apart").over(window))
    merged = numbered.groupBy(*_TEXT_KEYS, "cut").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    return merged.groupBy(*_TEXT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )


def _remove_byte_ranges(text: Column, cuts: Column) -> Column:
    """Remove ``cuts`` from the text. It is encoded once and sliced by byte, so time is linear for any number of ranges."""

    def extract_retained_parts(data: Column) -> Column:
        starts = F.array_prepend(cuts["end"], F.lit(0).cast("long"))
        ends = F.array_append(cuts["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(
        F.transform(F.array(text.cast("binary")), extract_retained_parts)[0], ""
    )


def _find_sentence_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offset at which each sentence starts, followed by the end offset of the last one."""
    is_whitespace = texts.mask(WHITESPACE)
    is_terminator = texts.mask(_SENTENCE_TERMINATORS)
    is_sentence_end = is_terminator | (
        texts.mask(_CLOSING_PUNCTUATION) & np.roll(is_terminator, 1)
    )
    breaks = np.flatnonzero(
        texts.mask(b"\n") | (is_whitespace & np.roll(is_sentence_end, 1))
    )
    token_starts = np.append(
        np.flatnonzero(~is_whitespace & np.roll(is_whitespace, 1)), len(is_whitespace)
    )
    return np.union1d(
        token_starts[np.searchsorted(token_starts, breaks)], texts.offsets
    )


def _build_sentence_spans(
    word_offsets: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end sentence indices of each span, given each sentence's word offset.

    Spans are built both forward and backward, so a duplicate passage is covered from its first sentence to its last.
    """
    indices = np.arange(len(word_offsets))

    def seek_forward(num_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets + num_words)

    def seek_backward(num_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets - num_words, side="right") - 1

    min_sentences = settings.sentences
    min_words = settings.least_words
    sufficient_words = settings.enough_words
    ends = np.minimum(
        np.maximum(indices + min_sentences, seek_forward(min_words)),
        seek_forward(sufficient_words),
    )
    starts = np.maximum(
        np.minimum(indices - min_sentences, seek_backward(min_words)),
        seek_backward(sufficient_words),
    )
    span_keys = np.union1d(
        (indices * len(indices) + ends)[ends < len(indices)],
        (starts * len(indices) + indices)[starts >= 0],
    )
    return np.divmod(span_keys, len(indices))


def _hash_spans(
    settings: SpanSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, docs in segments(batches, PORTION_BYTES):
        texts = Texts.of(docs["text"])
        if any(terminator in texts.data for terminator in _MULTIBYTE_TERMINATORS):
            texts = Texts(
                _MULTIBYTE_SENTENCE_END.sub(
                    lambda match: b".".ljust(len(match[0])), texts.data
                ),
                texts.offsets,
            )
        words = texts.words_in_any_script()
        boundaries = _find_sentence_boundaries(texts)
        word_offsets = np.searchsorted(words.starts, boundaries)
        nonempty_sentences = np.flatnonzero(np.diff(word_offsets))
        word_offsets = np.append(word_offsets[nonempty_sentences], len(words.starts))

        start_sentences, end_sentences = _build_sentence_spans(word_offsets, settings)
        starts = boundaries[nonempty_sentences[start_sentences]]
        ends = boundaries[nonempty_sentences[end_sentences - 1] + 1]
        rows = np.searchsorted(texts.offsets, starts, side="right") - 1
        within_doc = ends <= texts.offsets[rows + 1]
        rows, starts, ends = rows[within_doc], starts[within_doc], ends[within_doc]
        span_hashes = hash_ranges(
            words.hashes(),
            word_offsets[start_sentences[within_doc]],
            word_offsets[end_sentences[within_doc]],
        ).view(np.int64)
        is_duplicate_in_doc = np.ones(len(span_hashes), bool)
        is_duplicate_in_doc[np.unique(span_hashes + rows, return_index=True)[1]] = False

        columns = {name: docs[name].take(rows) for name in _TEXT_KEYS}
        ends = np.minimum(ends, texts.offsets[rows + 1] - 1)
        columns |= {
            "start": starts - texts.offsets[rows],
            "end": ends - texts.offsets[rows],
        }
        yield pa.record_batch(
            {**columns, "span": span_hashes, "again": is_duplicate_in_doc}
        )
