"""Partition ordered groups of rows into shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search, checking each candidate by filling shards greedily. The search
does not collect every group size to the driver: it starts from the totals of a few thousand ranges of groups, treats
any multi-group range as splittable at any offset, and has Spark refine only the ranges that contain a split point. Once
all split points lie on group boundaries, they are feasible at a capacity that is also a lower bound, so are optimal.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column, alias_columns
from clientela.llm.text import byte_length
from clientela.sources.workspace import StagingArea, materialize

# The initial aggregation yields up to 2 ** 12 ranges, and refining a range yields up to 2 ** 8 subranges.
_FIRST_RUN_BITS = 12
_SPLIT_BITS = 8

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def document_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return byte_length("text") + 1


def text_group_key() -> Column:
    """Return a hash key that groups identical texts and orders groups pseudorandomly. Nulls form their own group."""
    return F.unhex(F.sha2("text", 256))


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: ColumnOrName,
    group: ColumnOrName,
    order: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return ``rows`` with a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    Rows are ordered by ``group``, then by ``order``, nulls first; tied rows get consecutive slots. Groups are never
    split, and the boundaries minimize the size of the largest shard. Subject to that, shards are balanced; some stay
    empty if there are too few groups. A ``size`` that is null or below 1 counts as 1. Existing ``shard`` or ``slot``
    columns are replaced, and all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    row_size = F.greatest(as_column(size).cast("long"), F.lit(1))
    with StagingArea(rows.sparkSession) as staging:
        keyed_df = rows.select(
            *alias_columns(row=F.struct("*"), size=row_size, group=group, order=order)
        )
        keyed_df, metrics = staging.keep_and_measure(keyed_df, rows=F.count("*"))
        positioned_df = _add_global_position(keyed_df)
        groups = positioned_df.groupBy("group").agg(
            *alias_columns(first=F.min("position"), size=F.sum("size"))
        )
        shard_starts = _find_shard_boundaries(
            staging.keep(groups.drop("group")), metrics["rows"], num_shards
        )
    assignment = _place(list(enumerate(shard_starts)))
    row = (
        F.col("row")
        .withField("shard", F.col("place.shard"))
        .withField("slot", F.col("place.slot"))
    )
    return (
        positioned_df.withColumn("place", assignment)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to the new directory ``path`` as Parquet partitioned by shard, colocating identical texts."""
    assign_shards(
        docs, num_shards, document_size(), text_group_key()
    ).write.partitionBy("shard").parquet(path)


def _add_global_position(keyed_df: DataFrame) -> DataFrame:
    """Add each row's ``position`` in the global sort order. A large group is numbered across several tasks."""
    sorted_df = keyed_df.repartitionByRange("group", "order").sortWithinPartitions(
        "group", "order"
    )
    # Range partition bounds come from sampling, so materialize the IDs before anything depends on them.
    numbered_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    numbered_df = numbered_df.withColumn("part", F.shiftright("number", _ROW_BITS))
    partition_stats = numbered_df.groupBy("part").agg(
        *alias_columns(rows=F.count("*"), least=F.min("number"))
    )
    offset = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("least")
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    offsets_df = F.broadcast(partition_stats.select("part", offset.alias("shift")))
    return numbered_df.join(offsets_df, "part").withColumn(
        "position", F.col("number") + F.col("shift")
    )


def _place(shard_starts: list[tuple[int, int]]) -> Column:
    """Map ``position`` to its ``shard`` and ``slot`` by binary search over (shard, start position) pairs."""
    if len(shard_starts) == 1:
        shard, start = shard_starts[0]
        return F.struct(
            *alias_columns(shard=F.lit(shard), slot=F.col("position") - start)
        )
    mid = len(shard_starts) // 2
    return F.when(
        F.col("position") < shard_starts[mid][1], _place(shard_starts[:mid])
    ).otherwise(_place(shard_starts[mid:]))


class _GroupRange(NamedTuple):
    """Consecutive groups whose start positions differ only in their lowest ``bits`` bits."""

    first: int
    size: int
    largest: int
    bits: int


class _CumulativeSizeIndex:
    """Prefix sums over sorted group ranges. An offset is the total size of everything that precedes it."""

    def __init__(self, ranges: list[_GroupRange]) -> None:
        self.runs = sorted(ranges)
        self.starts = list(
            accumulate((group_range.size for group_range in self.runs), initial=0)
        )
        self.total = self.starts[-1]

    def run_around(self, offset: int) -> _GroupRange | None:
        """Return the range that strictly contains ``offset``, if any."""
        idx = bisect_right(self.starts, offset) - 1
        return (
            self.runs[idx]
            if 0 < offset < self.total and self.starts[idx] < offset
            else None
        )

    def cut_near(self, offset: int, up: bool) -> int:
        """Round ``offset`` up or down to the nearest offset that is not known to be inside a group."""
        offset = min(max(offset, 0), self.total)
        group_range = self.run_around(offset)
        if group_range is None or group_range.size > group_range.largest:
            return offset
        return self.starts[bisect_right(self.starts, offset) - (not up)]

    def fits(self, capacity: int, num_shards: int) -> bool:
        """Return whether all the data fits when each shard is filled greedily up to ``capacity``."""
        offset = 0
        for _ in range(num_shards):
            offset = self.cut_near(offset + capacity, up=False)
        return offset == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return each shard's start offset at the minimum feasible capacity, as evenly spaced as that allows."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(size, num_shards)
        )
        lower_bounds = [self.total]
        for _ in range(1, num_shards):
            lower_bounds.append(self.cut_near(lower_bounds[-1] - capacity, up=True))
        splits = [0]
        for remaining in range(num_shards - 1, 0, -1):
            target = splits[-1] + -(-(self.total - splits[-1]) // (remaining + 1))
            below = self.cut_near(target, up=False)
            above = self.cut_near(target, up=True)
            nearest = (
                below
                if splits[-1] < below and target - below < above - target
                else above
            )
            splits.append(
                min(
                    max(nearest, lower_bounds[remaining]),
                    self.cut_near(splits[-1] + capacity, up=False),
                )
            )
        return splits


def _collect_group_ranges(groups: DataFrame, bits: int) -> list[_GroupRange]:
    totals = groups.groupBy(F.shiftright("first", bits)).agg(
        F.min("first"), F.sum("size"), F.max("size")
    )
    return [_GroupRange(*row[1:], bits) for row in totals.collect()]


def _find_shard_boundaries(groups: DataFrame, rows: int, num_shards: int) -> list[int]:
    """Return the row position at which each shard starts."""
    index = _CumulativeSizeIndex(
        _collect_group_ranges(groups, max(rows.bit_length() - _FIRST_RUN_BITS, 0))
    )
    while to_refine := {index.run_around(split) for split in index.cuts(num_shards)} - {
        None
    }:
        ranges = [r for r in index.runs if r not in to_refine]
        for bits in {r.bits for r in to_refine}:
            in_range = F.shiftright("first", bits).isin(
                [r.first >> bits for r in to_refine if r.bits == bits]
            )
            ranges += _collect_group_ranges(
                groups.filter(in_range), max(bits - _SPLIT_BITS, 0)
            )
        index = _CumulativeSizeIndex(ranges)
    positions = [*(r.first for r in index.runs), rows]
    return [
        positions[bisect_left(index.starts, split)] for split in index.cuts(num_shards)
    ]
