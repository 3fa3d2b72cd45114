"""Test the WordPiece counting automaton against a greedy longest-match reference tokenizer."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from clientela.llm.encoding import resolve_tokenizer_path
from clientela.llm.jobs import document_token_counts
from clientela.llm.word_pieces import (
    WordPieceAutomaton,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation).encode()
VOCABULARY_STRATEGY = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), min_size=4, max_size=25
)


def tokenize_greedily(word, vocabulary):
    pieces = []
    while word:
        candidates = vocabulary.continuing if pieces else vocabulary.initial
        length = next(
            (
                length
                for length in range(min(len(word), 200), 0, -1)
                if word[:length] in candidates
            ),
            0,
        )
        if not length:
            return []
        pieces.append(word[:length])
        word = word[length:]
    return pieces


def collect_piece_counts(frame, texts, vocabulary):
    rows = (
        frame(enumerate(texts), DOCUMENT_SCHEMA)
        .select("doc_id", count_tokens("text", vocabulary))
        .collect()
    )
    return [tuple(counts) for _, counts in sorted(rows)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(initial, continuing, words):
    for letters in (
        frozenset(),
        frozenset([b"a", b"b"]),
        frozenset([b"a", b"b", b"c"]),
    ):
        vocabulary = Vocabulary(initial | letters, continuing | letters)
        expected = [len(tokenize_greedily(word, vocabulary)) for word in words]
        assert list(map(WordPieceAutomaton(vocabulary).count, words)) == expected


def test_counts_document_tokens_with_byte_level_vocabulary(frame, tokenizer_path):
    vocabulary = read_vocabulary(tokenizer_path)
    texts = [
        "Hello, unbelievable world!",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(20_000, 1),
    ]
    pretokenized = [
        re.findall(
            b"[%s]|[^\\s%s]+" % (ESCAPED_PUNCTUATION, ESCAPED_PUNCTUATION),
            (text or "").encode(),
        )
        for text in texts
    ]
    expected = [
        (len(words), sum(len(tokenize_greedily(word, vocabulary)) for word in words), 0)
        for words in pretokenized
    ]
    assert collect_piece_counts(frame, texts, vocabulary) == expected
    assert expected[0] == (5, 5, 0)
    assert collect_piece_counts(frame, [], vocabulary) == []


def test_counts_match_hugging_face_word_piece_tokenizer(frame, tmp_path):
    stems = sorted(
        {
            word[:length]
            for word in generate_words(300, 0, "abcde")
            for length in (1, 2, 4)
        }
        - {"e"}
    )
    pieces = ["[UNK]", ".", *stems, *(f"##{stem}" for stem in stems)]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(pieces))
    vocabulary = read_vocabulary(tmp_path / "pieces.json")
    text = generate_prose(800, 1, "abcde")
    token_ids = tokenizer.encode(text).ids
    assert collect_piece_counts(frame, [text], vocabulary) == [
        (900, len(token_ids), token_ids.count(0))
    ]
    assert read_vocabulary(tmp_path / "pieces.txt") == vocabulary


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_handles_column_name_collisions(spark, frame, tmp_path):
    docs = frame(
        [(1, "the of", "a", "b")] * 2,
        f"{DOCUMENT_SCHEMA}, counts string, n_words string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[:3] for row in document_token_counts(spark, str(tmp_path)).collect()
    ] == [(1, 2, 2)] * 2
