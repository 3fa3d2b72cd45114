"""Synthetic test text and pure-Python reference implementations of logic shared by several operators."""

import random
import re
import string
import unicodedata
from collections.abc import Iterable

from clientela.llm.text import UNSPACED_SCRIPT_RANGES, WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string"

# Covers texts with no words, unusual characters and a single very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "Ünï çödé 漢字。🙂 \u00a0end\x00here",
    "y" * 50_000,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    count: int, seed: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_prose(
    count: int, seed: int, letters: str = "abcdefghiklmnoprstu", sentence_words: int = 8
) -> str:
    """Generate ``count`` random words grouped into sentences."""
    words = generate_words(count, seed, letters)
    sentences = (
        " ".join(words[start : start + sentence_words])
        for start in range(0, count, sentence_words)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def words_of(text: str | None) -> list[str]:
    """Tokenize ``text`` into words the same way the operators do."""
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def script_words_of(text: str | None) -> list[str]:
    """Tokenize ``text`` as the deduplication operators do, with one token per character in unspaced scripts."""
    normalized = "".join(
        " " if unicodedata.category(char)[0] in "PZ" else char for char in text or ""
    )
    return words_of(re.sub(f"[{UNSPACED_SCRIPT_RANGES}]", r" \g<0> ", normalized))


def generate_unspaced_prose(num_sentences: int, seed: int) -> str:
    """Generate sentences of 40 random Han characters with no whitespace."""
    rng = random.Random(seed)
    return "".join(
        "".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(40)) + "。"
        for _ in range(num_sentences)
    )


def hash_char_ngrams(text: str, sizes: Iterable[int], bits: int) -> list[int]:
    """Return the hashed feature index of each character n-gram."""

    def hash_ngram(ngram: str) -> int:
        hash_value = 1
        for char in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
        return hash_value >> (32 - bits)

    return [
        hash_ngram(text[start : start + size])
        for size in sizes
        for start in range(len(text) - size + 1)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components
