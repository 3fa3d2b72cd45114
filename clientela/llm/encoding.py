"""Encode texts as token ids using a ``tokenizers`` tokenizer file."""

import codecs
import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clientela.llm.arrays import unpack_lists
from clientela.llm.text import Texts, to_utf8_bytes

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Bytes that never start a whitespace character: visible ASCII, and UTF-8 lead bytes other than C2 and E1 to E3.
_NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 40


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as the tokenizer without added special tokens, several times faster for byte-level BPE.

    Byte-level BPE never merges across the space before a word or across the end of a word, so texts are split into
    chunks at those boundaries and each chunk's ids are cached. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        config = json.loads(tokenizer_json)
        self._in_chunks = _splits_at_word_boundaries(config)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._word_stops = "".join(
            set(string.punctuation + "\n") - set(added_token_chars)
        ).encode()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must be valid UTF-8; nulls are treated as empty."""
        if not self._in_chunks:
            return unpack_lists(
                pa.array(map(self._text_ids, to_utf8_bytes(column)), pa.binary()),
                np.uint32,
            )
        texts = Texts.of(column, ending=b"")
        is_chunk_start = texts.mask(b" ") & np.roll(
            texts.mask(_NON_WHITESPACE_BYTES), -1
        )
        is_chunk_start |= texts.mask(self._word_stops) & np.roll(
            texts.mask(string.ascii_letters.encode()), 1
        )
        text_starts = texts.offsets[texts.offsets < len(is_chunk_start)]
        is_chunk_start[text_starts - 1] = False
        is_chunk_start[text_starts] = True
        chunks = texts.tokens(np.flatnonzero(is_chunk_start), step=1)
        packed_ids = [
            self._known.get(chunk) or self._learn(chunk) for chunk in chunks.spellings()
        ]
        ids, chunk_offsets = unpack_lists(
            pa.array(packed_ids, pa.binary()).take(chunks.codes), np.uint32
        )
        return ids, chunk_offsets[chunks.offsets]

    def _text_ids(self, text: bytes) -> bytes:
        return array(
            "I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    def _learn(self, chunk: bytes) -> bytes:
        """Return the packed ids of an uncached chunk, and cache them if the chunk is short enough.

        A single word needs no pre-tokenization, so it goes straight to the BPE model.
        """
        if _LATIN_WORD.fullmatch(chunk.decode()):
            byte_level_word, _ = codecs.charmap_decode(
                chunk, "strict", BYTE_LEVEL_ALPHABET
            )
            ids = array(
                "I", [token.id for token in self._merge(byte_level_word)]
            ).tobytes()
        else:
            ids = self._text_ids(chunk)
        if len(self._known) >= _MAX_CACHED_CHUNKS:
            self._known.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._known[chunk] = ids
        return ids


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with no special token that could span a chunk boundary."""
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not any(" " in token["content"] for token in config["added_tokens"])
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
