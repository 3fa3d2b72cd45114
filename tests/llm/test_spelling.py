"""Test spelling variants against a brute-force pairwise comparison, and trie node IDs against their prefixes."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from clientela.llm.spelling import (
    VariantSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from clientela.llm.tries import build_trie_paths
from clientela.sources.workspace import StagingArea
from tests.comparison import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force_variants(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def generate_random_words(count, alphabet="aabÿ🙂"):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


def collect_variant_groups(frame, counts, settings=VariantSettings()):
    return rows(
        group_spelling_variants(
            frame(zip(Counter(counts).elements()), "word string"), settings
        )
    )


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_prefixes_map_one_to_one_to_trie_nodes(spark, frame, ranges):
    words = sorted(
        {
            *generate_random_words(100),
            *(f"shared{word}" for word in generate_random_words(100)),
        }
    )
    with StagingArea(spark) as staging:
        paths = (
            build_trie_paths(frame(zip(words), "word string"), ranges, staging)
            .orderBy("word_no")
            .collect()
        )
    assert [path.word for path in paths] == words
    prefix_nodes = {
        (path.word[:depth], path.nodes[depth])
        for path in paths
        for depth in range(len(path.word) + 1)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )


@pytest.mark.parametrize("range_letters", [300, 10**6])
def test_variants_match_brute_force(frame, range_letters):
    counts = Counter(generate_random_words(2500))
    expected = brute_force_variants(counts)
    assert (
        collect_variant_groups(
            frame, counts, VariantSettings(1, 1, range_letters=range_letters)
        )
        == expected
    )
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 50


def test_handles_thresholds_ties_doubled_letters_and_long_chains(frame):
    counts = {
        "carta": 6,
        "carte": 6,
        "cartÉ": 3,
        "carto": 4,
        "cart": 99,
        "carts": 2,
        "letter": 3,
        "leter": 5,
    }
    chain = {"z" * (5 + step): 3 << step for step in range(10)}
    actual = {
        word: rest for word, *rest in collect_variant_groups(frame, counts | chain)
    }
    assert actual["cartÉ"] == ["carta", "carta", 3, 3, 6] and actual["carto"] == [
        None,
        "carto",
        4,
        3,
        None,
    ]
    assert actual["letter"] == [None, "letter", 3, 1, None] and actual["leter"][3] == 1
    assert {actual[word][1] for word in chain} == {"z" * 14}
    assert not {"cart", "carts"} & actual.keys()


def test_handles_edge_case_rows_long_words_and_column_name_collisions(frame):
    texts = [*EDGE_CASE_TEXTS, "y" * 50_001, "y" * 50_001, "ÑANDÚ-Ñandú2ÑandÚ×"]
    docs = frame(
        [(doc_id, text, "a", 1) for doc_id in (None, 1, 1) for text in texts],
        f"{DOCUMENT_SCHEMA}, word string, n int",
    )
    counts = {"y" * 50_000: 3, "y" * 50_001: 6, "ÑandÚ": 3, "Ñandú": 3, "ÑandÚ×": 3}
    assert rows(
        group_spelling_variants(extract_word_occurrences(docs))
    ) == brute_force_variants(counts)


def test_null_words_and_empty_input_return_no_rows(frame):
    assert collect_variant_groups(frame, {None: 5, "": 5}) == []
    assert (
        group_spelling_variants(
            extract_word_occurrences(frame([], DOCUMENT_SCHEMA))
        ).count()
        == 0
    )


def test_dominance_must_be_greater_than_one():
    with pytest.raises(ValueError, match="dominance"):
        VariantSettings(dominance=1)
