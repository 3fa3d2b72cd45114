"""Bloom filter that drops non-matching rows before a join's shuffle, for key sets too large to broadcast.

Keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Each key hashes to one block and sets one bit in each of that block's words. The filter is therefore a
small table of bounded size with one row per block, built with an aggregation and applied with a join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
_WORD_BITS = 64

# Gives a false positive rate of about 0.1%.
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ``keys`` columns, with ``blocks`` blocks. ``words`` has one row per non-empty block."""

    words: DataFrame
    blocks: int
    keys: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], max_bytes: int = 64 << 20) -> Self:
        """Build a filter from the keys in ``df``, which may contain duplicates and are scanned twice but never shuffled.

        The bit array is capped at ``max_bytes``; the default is enough for 33 million keys. Beyond that capacity the
        false positive rate rises, but there are never false negatives.
        """
        num_keys = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
        num_bits = min(num_keys * _BITS_PER_KEY, max_bytes * 8)
        blocks = max(math.floor(num_bits / (_WORDS_PER_BLOCK * _WORD_BITS)), 1)
        key_types = dict(df.select(*keys).dtypes)
        block, masks = _hash_positions(key_types, blocks)
        words = (F.bit_or(mask).alias(f"_word_{i}") for i, mask in enumerate(masks))
        return cls(df.groupBy(block.alias("_block")).agg(*words), blocks, key_types)

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep rows whose keys are in the filter, plus a few false positives, without a shuffle. Matching is null-safe."""
        block, masks = _hash_positions(self.keys, self.blocks)
        has_bits = [
            F.col(f"_word_{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        ]
        return df.join(
            F.broadcast(self.words), [block == F.col("_block"), *has_bits], "left_semi"
        )


def _hash_positions(
    key_types: dict[str, str], blocks: int
) -> tuple[Column, list[Column]]:
    """Return a row's block index and one bit mask per word. Keys are cast first because hashes depend on the type."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in key_types.items())
    )
    offsets = (
        F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(_WORD_BITS - 1)
        for i in range(_WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("bigint")
    return F.pmod(key_hash, blocks), [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
    ]
