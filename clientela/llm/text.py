"""Tokenize and hash texts within a task, in chunks of bounded size."""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column
from clientela.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    pack_lists,
    slice_by_size,
    concat_ranges,
)

# Matches a word in ASCII-lowercased text: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
WHITESPACE = string.whitespace.encode()

# Scripts written without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and Han.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"

# UTF-8 lead bytes, excluding those of U+00C0 to U+033F, which are all treated as Latin word characters.
_UNCOMMON_LEAD_BYTES = bytes([0xC2, *range(0xCD, 0xF5)])

PORTION_BYTES = 1 << 20

# Added to each row's text size, which also bounds the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 128
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_length(text: ColumnOrName) -> Column:
    """Return the text's length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def iter_text_chunks(
    texts: ArrowColumn, chunk_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def segments(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a task's rows into chunks of about ``chunk_bytes`` of ``text``, each with an ID unique within the stage."""
    _release_memory()
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["text"], chunk_bytes)
    )
    return enumerate(chunks, start=TaskContext.get().partitionId() << 32)


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        _release_memory()
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_chunks(texts)]
        )

    return F.arrow_udf(apply, return_type)(as_column(text).cast("string"))


def _release_memory() -> None:
    """Release unused Arrow memory in a reused worker, and switch Arrow to the system allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def to_utf8_bytes(texts: ArrowColumn) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of several texts. Token ``i`` is ``vocabulary[codes[i]]``, at byte ``starts[i]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the distinct tokens."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]


@dataclass(frozen=True)
class Texts:
    """Multiple texts concatenated into one UTF-8 buffer."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, ending: bytes = b"\n") -> "Texts":
        """Concatenate a column's texts, terminating each with ``ending`` so that no word spans two texts."""
        values = to_utf8_bytes(texts)
        return cls(
            ending.join([*values, b""]),
            lengths_to_offsets([len(value) + len(ending) for value in values]),
        )

    def mask(self, members: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``members``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in members for byte in range(256))), bool
        )

    def tokens(self, boundaries: np.ndarray, step: int) -> Tokens:
        """Split the buffer at ``boundaries``, keeping every span if ``step`` is 1 and every other span if it is 2."""
        spans = pack_lists(
            np.frombuffer(self.data, np.uint8), np.append(boundaries, len(self.data))
        )
        encoded = spans[::step].dictionary_encode()
        starts = boundaries[::step]
        return Tokens(
            starts,
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.offsets),
        )

    def runs(self, inside: np.ndarray) -> Tokens:
        """Return one token per maximal run of bytes selected by the ``inside`` mask."""
        return self.tokens(np.flatnonzero(np.diff(inside, prepend=False)), step=2)

    def words(self) -> Tokens:
        """Return the matches of ``WORD_PATTERN``, with A to Z lowercased."""
        return Texts(self.data.lower(), self.offsets).runs(self.mask(WORD_BYTES))

    def words_in_any_script(self) -> Tokens:
        """Like ``words``, but also split on Unicode spaces and punctuation, and split unspaced scripts per character."""
        char_starts = np.flatnonzero(self.mask(_UNCOMMON_LEAD_BYTES))
        padded = np.frombuffer(self.data + bytes(3), np.uint8)
        widths = 1 + np.cumprod(
            padded[char_starts[:, None] + np.arange(1, 4)] >> 6 == 2, axis=1
        ).sum(axis=1)
        spans = np.column_stack([char_starts, char_starts + widths])
        char_tokens = self.tokens(spans.ravel(), step=2)
        characters = [
            token.decode(errors="replace")[0] for token in char_tokens.spellings()
        ]
        is_delimiter = np.array(
            [unicodedata.category(character)[0] in "PZ" for character in characters],
            bool,
        )
        is_unspaced = (
            np.array(
                list(map(re.compile(f"[{UNSPACED_SCRIPT_RANGES}]").match, characters)),
                bool,
            )
            & ~is_delimiter
        )

        word_mask = self.mask(WORD_BYTES).copy()
        breaks_word = (is_delimiter | is_unspaced)[char_tokens.codes]
        word_mask[concat_ranges(char_starts[breaks_word], widths[breaks_word])] = False
        boundaries = np.append(
            np.flatnonzero(np.diff(word_mask, prepend=False)),
            spans[is_unspaced[char_tokens.codes]],
        )
        return Texts(self.data.lower(), self.offsets).tokens(
            np.sort(boundaries, kind="stable"), step=2
        )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format, where ``offsets`` delimits each row's ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def count_hashed_ngrams(
    strings: Sequence[str], ngram_sizes: Sequence[int], hash_bits: int
) -> SparseRows:
    """Count each string's character n-grams of the given sizes, feature-hashed into ``2 ** hash_bits`` columns."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    row_keys = (
        np.arange(
            len(strings) + 1,
            dtype=np.uint32 if len(strings) < 1 << (32 - hash_bits) else np.uint64,
        )
        << hash_bits
    )
    rows = np.repeat(row_keys[:-1], np.fromiter(map(len, strings), np.int64))
    windows = (
        slice(start, start + PORTION_BYTES + max(ngram_sizes))
        for start in range(0, len(code_points) + 1, PORTION_BYTES)
    )
    partial_counts = [
        _ngram_keys(code_points[window], rows[window], ngram_sizes, hash_bits)
        for window in windows
    ]
    keys, counts = (
        np.concatenate(column) for column in zip(*partial_counts, strict=True)
    )
    if len(partial_counts) > 1:
        order = np.argsort(keys, kind="stable")
        keys, run_starts = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(counts[order], run_starts)
    return SparseRows(
        (keys & ((1 << hash_bits) - 1)).astype(np.int64),
        counts,
        np.searchsorted(keys, row_keys),
    )


def _ngram_keys(
    code_points: np.ndarray,
    rows: np.ndarray,
    ngram_sizes: Sequence[int],
    hash_bits: int,
) -> tuple[np.ndarray, ...]:
    """Return packed (row, column) keys and counts for n-grams starting in the first ``PORTION_BYTES`` characters."""
    hashes, keys = np.ones_like(code_points), []
    for n in range(1, max(ngram_sizes) + 1):
        ends = slice(n - 1, n - 1 + PORTION_BYTES)
        starts = slice(len(code_points[ends]))
        hashes = (
            (hashes ^ (hashes >> 15))[starts] + code_points[ends]
        ) * _NGRAM_MULTIPLIER
        if n in ngram_sizes:
            keys.append(
                (rows[starts] | (hashes >> (32 - hash_bits)))[
                    rows[starts] == rows[ends]
                ]
            )
    return np.unique(np.concatenate(keys), return_counts=True)
