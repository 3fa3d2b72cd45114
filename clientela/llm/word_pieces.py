"""Linear-time WordPiece token counting, without materializing the tokens.

Greedy longest-match-first tokenization is quadratic in word length if matching restarts after every piece. A trie with
failure links reads each byte once (Song et al., "Fast WordPiece Tokenization", EMNLP 2021). Their automaton stores the
pieces emitted on each failure transition; this one stores only their count.
"""

import json
import string
from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from clientela.functions import ColumnOrName
from clientela.llm.arrays import segment_sums
from clientela.llm.encoding import BYTE_LEVEL_ALPHABET
from clientela.llm.text import WHITESPACE, Texts, apply_text_udf

_WORD_START, _PIECE_START, _NOWHERE = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


@dataclass(frozen=True)
class Vocabulary:
    """The word-initial and continuation pieces of a subword vocabulary, encoded as UTF-8."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def build_wordpiece_vocabulary(
    pieces: list[str], continuation_prefix: str = "##"
) -> Vocabulary:
    """Build a vocabulary from a WordPiece list whose continuation pieces start with ``continuation_prefix``."""
    continuing = {piece for piece in pieces if piece.startswith(continuation_prefix)}
    return Vocabulary(
        frozenset(piece.encode() for piece in set(pieces) - continuing),
        frozenset(
            piece.removeprefix(continuation_prefix).encode() for piece in continuing
        ),
    )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a WordPiece file with one piece per line, or from a ``tokenizers`` JSON file.

    The JSON file may contain a WordPiece or byte-level BPE model. Any BPE token can start a word, and tokens without a
    leading space can also continue one. BPE merge order is ignored, so counts only approximate the real tokenizer's.
    """
    content = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix != ".json":
        return build_wordpiece_vocabulary(content.split("\n"))
    model = json.loads(content)["model"]
    if model["type"] == "WordPiece":
        return build_wordpiece_vocabulary(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    if (
        model["type"] != "BPE"
        or model.get("end_of_word_suffix")
        or not set(BYTE_LEVEL_ALPHABET) <= model["vocab"].keys()
    ):
        raise ValueError(
            f"{path} holds neither a WordPiece nor a plain byte-level BPE vocabulary"
        )
    tokens = {bytes(map(BYTE_LEVEL_ALPHABET.index, token)) for token in model["vocab"]}
    return Vocabulary(
        frozenset(token.removeprefix(b" ") for token in tokens),
        frozenset(token for token in tokens if not token.startswith(b" ")),
    )


class WordPieceAutomaton:
    """Two tries, one of word-initial pieces and one of continuation pieces, connected by failure links.

    When a node has no transition for the next byte, greedy matching must emit pieces from the bytes read so far. The
    node's ``_pops`` entry is the number of pieces emitted, and its ``_failure`` entry is the node in the continuation
    trie that matches the remaining bytes.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, vocabulary.initial),
            (_PIECE_START, vocabulary.continuing),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self._steps = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_NOWHERE] * len(children)
        self._pops = [0] * len(children)

        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _PIECE_START, 1
                else:
                    self._failure[node], n_popped = self._read(
                        self._failure[parent], [byte]
                    )
                    self._pops[node] = self._pops[parent] + n_popped
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        node, n_pieces = self._read(_WORD_START, word)
        while node > _PIECE_START:
            node, n_pieces = self._failure[node], n_pieces + self._pops[node]
        return n_pieces if node == _PIECE_START else 0

    def _read(self, node: int, data: bytes | list[int]) -> tuple[int, int]:
        """Consume ``data`` starting from ``node``, and return the final node and the number of pieces emitted."""
        get_transition = self._steps.get
        failure = self._failure
        pops = self._pops
        n_pieces = 0
        for byte in data:
            while (next_node := get_transition(node << 8 | byte)) is None:
                if node == _NOWHERE:
                    return _NOWHERE, 0
                node, n_pieces = failure[node], n_pieces + pops[node]
            node = next_node
        return node, n_pieces


def count_tokens(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text; all 0 if it is null or empty.

    Words are split on ASCII whitespace, each ASCII punctuation mark is its own word, and case is preserved. There is no
    word length limit, and a word that cannot be tokenized counts as a single unknown token. No shuffle is required.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_batch(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        is_space = texts.mask(WHITESPACE)
        is_punct = texts.mask(string.punctuation.encode())
        starts, ends = (
            np.flatnonzero(~is_space & (is_punct | np.roll(is_space | is_punct, shift)))
            for shift in (1, -1)
        )
        words = texts.tokens(np.column_stack([starts, ends + 1]).ravel(), step=2)
        piece_counts = np.fromiter(map(automaton.count, words.spellings()), np.int64)[
            words.codes
        ]
        n_known = segment_sums(piece_counts, words.offsets)
        n_unknown = segment_sums(piece_counts == 0, words.offsets)
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), n_known + n_unknown, n_unknown], _COUNT_COLUMNS
        )

    return apply_text_udf(
        text, count_batch, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
