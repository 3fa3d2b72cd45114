"""Tests that compare substring and fuzzy matching with brute-force results on random synthetic strings."""

import random

import pytest

from clientela.operators.text_match import contains_join, match_labels
from tests.comparison import assert_same_rows


def generate_random_texts(rng, alphabet, count, max_length):
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_contains_join_returns_each_matching_pair_once(frame):
    rng = random.Random(1)
    alphabet = "aAñÑ%. \n😀"
    texts = [
        *generate_random_texts(rng, alphabet, 300, 30),
        "." * 5000 + "the very end",
        None,
    ]
    names = [*generate_random_texts(rng, alphabet, 200, 6), "THE VERY END"]
    matched_df = contains_join(
        frame(enumerate(texts * 2), "row int, text string"),
        frame(zip(names), "name string"),
        "text",
        "name",
    )
    expected = [
        (row_id, text, name)
        for row_id, text in enumerate(texts * 2)
        for name in names
        if text and name and name.upper() in text.upper()
    ]
    assert_same_rows(matched_df.collect(), expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_match_labels_finds_nearest_code_by_edit_distance(frame, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abñé😀"
    codes = generate_random_texts(rng, alphabet, 80, 12)
    texts = set(generate_random_texts(rng, alphabet, 100, 12))
    for code in codes * 5:
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(code))
            code = (
                code[:position]
                + rng.choice(["", *alphabet])
                + code[position + rng.randint(0, 1) :]
            )
        texts.add(code)
    catalog_df = frame(
        [(code, label) for code in codes for label in ("z", "y", None)],
        "code string, label string",
    )
    matched_df = match_labels(
        frame(zip(texts), "text string"), catalog_df, "text", max_edits
    )

    def brute_force_match(text):
        distance, code = min((edit_distance(text, code), code) for code in codes)
        best_match = (code, "y", distance, "FUZZY" if distance else "EXACTO")
        return (text, *(best_match if distance <= max_edits else [None] * 4))

    assert_same_rows(matched_df.collect(), map(brute_force_match, texts))
