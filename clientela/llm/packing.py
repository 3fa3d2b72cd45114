"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are initially split only where necessary: into full-length pieces and a remainder. The pieces are
hash-partitioned into groups of bounded size and each group is packed independently, so packing runs in parallel and
each sequence mixes unrelated documents. If that leaves too much padding (for example, when all pieces are just over
half a sequence), the pieces in the group's emptiest sequences are split again to fill the gaps in the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, alias_columns
from clientela.llm.arrays import (
    KeyCounter,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from clientela.llm.encoding import Encoder
from clientela.llm.staging import select_id_and_text, repartition_and_group
from clientela.llm.text import PORTION_BYTES, byte_length, segments

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"

# Per-row overhead added to the text size when sizing groups, so that many short texts do not overfill a group.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of up to ``capacity`` tokens, with ``end_id`` appended to each document.

    Each group holds about ``group_bytes`` of text. Larger groups need slightly less padding but more memory. A group's
    padding fraction is at most ``max_padding``, unless it already uses the fewest sequences possible. Setting
    ``max_padding`` to 1 disables re-splitting.
    """

    capacity: int = 2048
    end_id: int = 1
    group_bytes: int = 4 << 20
    max_padding: float = 0.005
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each to a sequence. Every token is in exactly one piece.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``, ``ids`` (packed
    little-endian uint32), ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    Every row is packed, even if its id is null or duplicated. A null or empty text yields only the end token, and
    invalid UTF-8 is replaced with U+FFFD. Equal-length pieces are placed in a pseudorandom order that is deterministic
    for the same input partitions. Duplicate rows are salted so that they spread across groups and do not cause skew.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(docs).withColumns(
        {"text": F.make_valid_utf8("text"), "key": F.xxhash64("doc_id", "text")}
    )
    total_bytes = (
        docs.agg(F.sum(byte_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_groups = math.ceil(total_bytes / settings.group_bytes)
    split_documents = partial(
        _tokenize_and_split, Path(tokenizer).read_text(encoding="utf-8"), settings
    )
    shuffle_key = F.xxhash64("doc_id", "start", "ids", "copy", F.lit(settings.seed))
    pieces = (
        texts.mapInArrow(split_documents, f"{_PIECE_SCHEMA}, copy long")
        .withColumn("lot", shuffle_key)
        .drop("copy")
    )
    grouped = repartition_and_group(
        pieces.withColumn("group", F.pmod("lot", num_groups)), "group", num_groups
    )
    return grouped.applyInArrow(
        lambda group: _pack_group(group, num_groups, settings), _PLACED_PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build one row per ``sequence_id`` with ``input_ids``, unpadded ``n_tokens``, and piece ``doc_ids``/``offsets``.

    Sequences are padded to ``capacity``, unless their length is a power of two and so fits a shorter-length batch.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    aggregations = alias_columns(
        ids=concatenated_ids,
        n_tokens=F.sum("length"),
        doc_ids=sorted_pieces["doc_id"],
        offsets=sorted_pieces["offset"],
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    input_ids = F.concat(
        unpack_token_ids("ids"), F.array_repeat(F.lit(pad_id), pad_length)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(*aggregations)
        .withColumn("input_ids", input_ids)
        .drop("ids")
    )


def unpack_token_ids(ids: ColumnOrName) -> Column:
    """Decode a binary column of packed token ids into an array of integers."""

    def as_lists(packed: pa.Array) -> pa.Array:
        values, offsets = unpack_lists(packed, "<i4")
        return pa.ListArray.from_arrays(offsets, values)

    return F.arrow_udf(as_lists, "array<int>")(ids)


class BinTree:
    """A tournament tree whose leaves are bins. Each node stores the maximum free space of any bin in its subtree."""

    def __init__(self, free_space: list[int]) -> None:
        self._leaves = 1 << len(free_space).bit_length()
        self._room = (
            [0] * self._leaves + free_space + [0] * (self._leaves - len(free_space))
        )
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    @property
    def most_room(self) -> int:
        """The maximum free space in any bin."""
        return self._room[1]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n). Return the bin index and its prior free space."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, free_space[node]
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
        return placement


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using first-fit, and return each item's bin index and offset within that bin."""
    placements = list(map(BinTree([capacity] * len(lengths)).place, lengths))
    return [bin_id for bin_id, _ in placements], [
        capacity - free for _, free in placements
    ]


def first_fit_with_splitting(
    lengths: list[int], capacity: int, max_padding: float
) -> list[tuple[int, int, int, int, int]]:
    """Run first-fit, then reduce padding as needed by dropping the emptiest bins and splitting their items to fit.

    Returns ``(item index, start within item, length, bin, offset)`` tuples, sorted by item index and start.
    """
    bins, offsets = first_fit(lengths, capacity)
    free_space = capacity - np.bincount(bins, lengths).astype(np.int64)
    total_length = sum(lengths)
    num_bins = len(free_space)
    while (
        total_length < (1 - max_padding) * num_bins * capacity
        and total_length <= (num_bins - 1) * capacity
    ):
        num_bins -= 1
    dropped_bins = set(np.argsort(free_space, kind="stable")[num_bins:].tolist())
    bin_tree = BinTree(
        [0 if i in dropped_bins else free for i, free in enumerate(free_space.tolist())]
    )
    parts = []
    for item_idx, (length, bin_id, offset) in enumerate(
        zip(lengths, bins, offsets, strict=True)
    ):
        if bin_id not in dropped_bins:
            parts.append((item_idx, 0, length, bin_id, offset))
            continue
        start = 0
        while part_length := min(length - start, bin_tree.most_room):
            bin_id, free = bin_tree.place(part_length)
            parts.append((item_idx, start, part_length, bin_id, capacity - free))
            start += part_length
    return parts


def _tokenize_and_split(
    tokenizer: str, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split a partition's documents. ``copy`` salts duplicate rows and is null for the first occurrence.

    Duplicate rows are interchangeable, so a retried task produces the same pieces regardless of input order.
    """
    encoder = None
    key_counter = KeyCounter()
    partition_prefix = TaskContext.get().partitionId() << 32
    for _, docs in segments(batches, PORTION_BYTES):
        encoder = encoder or Encoder(tokenizer)
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], settings.end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // settings.capacity)
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
        starts = (
            concat_ranges(np.zeros_like(piece_counts), piece_counts) * settings.capacity
        )
        lengths = np.minimum(doc_tokens[doc_indices] - starts, settings.capacity)
        copy_indices = key_counter.add(docs["key"].to_numpy())[doc_indices]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pack_lists(
                    ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ),
                "copy": pa.array(
                    partition_prefix + copy_indices, mask=copy_indices == 0
                ),
            }
        )


def _pack_group(
    pieces: pa.Table, num_groups: int, settings: PackingSettings
) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    parts = first_fit_with_splitting(
        pieces["length"].to_pylist(), settings.capacity, settings.max_padding
    )
    piece_indices, starts, lengths, bins, offsets = np.array(parts).T
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices] + starts,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
            "ids": pack_lists(
                unpack_lists(pieces["ids"], "<u4")[0], lengths_to_offsets(lengths)
            ),
            "sequence_id": bins * num_groups + pieces["group"][0].as_py(),
            "offset": offsets,
        }
    )
