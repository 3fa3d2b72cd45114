"""Tests for shared query evaluation against brute-force scoring of every query-document pair."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import ranked_search
from clientela.llm.ranked_search import SearchSettings, rank_documents
from clientela.llm.shared_terms import build_sharing_plan
from clientela.operators.ranking import top_k_per_group
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
    words_of,
)

ITEM_SCHEMA = "item_id long, text string"
PRUNING_SETTINGS = SearchSettings(top=1, segment_rows=1, unbarred_segments=0)


def brute_force_rank(docs, items, top_k=10):
    doc_term_freqs = [
        (doc_id, Counter(words_of(text)))
        for doc_id, text in docs
        if doc_id is not None and words_of(text)
    ]
    num_docs = len(doc_term_freqs)
    total_words = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freq = Counter(term for _, tf in doc_term_freqs for term in tf)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(words_of(text))

    def compute_score(terms, tf):
        length_norm = 10 + 90 * tf.total() * num_docs // total_words
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & set(tf)
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, weight in idf.items()
        )

    for item_id, terms in queries.items():
        top_docs = sorted(
            (-compute_score(terms, tf), doc_id) for doc_id, tf in doc_term_freqs
        )[:top_k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, start=1)
            if neg_score
        )


def generate_skewed_texts(count, max_words, seed):
    rng = random.Random(seed)
    words = generate_words(300, 0)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, max_words))).title()
        for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 11))))
def test_plan_covers_each_query_term_once_and_reuses_every_shared_set(queries):
    plan = build_sharing_plan(queries, 12)
    node_terms = [[term] for term in range(12)]
    for operands in plan.shared:
        node_terms.append(
            [term for operand in operands for term in node_terms[operand]]
        )
    expanded_queries = [
        sorted(term for operand in operands for term in node_terms[operand])
        for operands in plan.queries
    ]
    assert expanded_queries == [sorted(query) for query in queries]
    assert all(
        len(shared) > 1 and sum(set(shared) <= query for query in queries) > 1
        for shared in node_terms[12:]
    )


def test_shared_sets_nest_and_reduce_additions():
    plan = build_sharing_plan([{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, {6}], 7)
    assert plan == ([[0, 1], [2, 7]], [[3, 8], [4, 8], [5, 7], [6]])

    term_ids = {word: term_id for term_id, word in enumerate(generate_words(300, 0))}
    queries = [
        {term_ids[word] for word in words_of(text)}
        for text in generate_skewed_texts(300, 40, 1)
    ]
    plan = build_sharing_plan(queries, 300)
    assert sum(
        len(operands) - 1 for operands in plan.shared + plan.queries
    ) < 0.6 * sum(len(query) - 1 for query in queries)


@pytest.mark.parametrize(
    "search",
    [SearchSettings(), SearchSettings(top=3, block_bytes=900, segment_rows=37)],
)
def test_rankings_match_brute_force(frame, set_conf, search):
    set_conf(
        {"spark.sql.autoBroadcastJoinThreshold": "10m" if search.top == 10 else "-1"}
    )
    docs = list(enumerate(generate_skewed_texts(400, 60, 2)))
    items = list(enumerate(generate_skewed_texts(60, 15, 3)))
    ranked = rank_documents(
        frame(docs, DOCUMENT_SCHEMA).repartition(3), frame(items, ITEM_SCHEMA), search
    )
    assert rows(ranked) == sorted(brute_force_rank(docs, items, search.top))


def test_breaks_ties_by_lowest_doc_id_and_ignores_zero_weight_terms(frame):
    docs = frame(
        [(-n, "all copy" if n % 3 == 0 else f"all own{n}") for n in range(1500)],
        DOCUMENT_SCHEMA,
    ).repartition(4)
    ranked = rank_documents(
        docs, frame([("a", "Copy copy"), ("b", "all")], "item_id string, text string")
    )
    assert rows(ranked, "item_id", "rank", "doc_id") == [
        ("a", rank, 3 * rank - 1500) for rank in range(1, 11)
    ]


def test_score_thresholds_preserve_rankings_and_prune_most_rows_even_with_duplicates(
    frame, monkeypatch
):
    candidate_counts = []

    def spy_top_k_per_group(candidates, *args):
        candidate_counts.append(candidates.count())
        return top_k_per_group(candidates, *args)

    monkeypatch.setattr(ranked_search, "top_k_per_group", spy_top_k_per_group)
    docs = [
        (doc_id, text if doc_id % 3 else "copy")
        for doc_id, text in enumerate(generate_skewed_texts(2400, 60, 4))
    ]
    docs = [*docs, (-1, "once")]
    items = list(enumerate([*generate_skewed_texts(20, 15, 5), *["copy"] * 20, "once"]))
    search = SearchSettings(top=3, block_bytes=1500, segment_rows=10)
    ranked = rank_documents(
        frame(docs, DOCUMENT_SCHEMA).repartition(3), frame(items, ITEM_SCHEMA), search
    )
    assert rows(ranked) == sorted(brute_force_rank(docs, items, search.top))
    assert (
        sum(candidate_counts)
        < 0.3 * len(items) * search.top * len(docs) / search.segment_rows
    )


@pytest.mark.parametrize("search", [SearchSettings(), PRUNING_SETTINGS])
def test_handles_edge_cases_and_column_name_collisions(frame, search):
    long_text = generate_prose(100_000, 0) + " x" * 70_000
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, "x y"),
        (11, "x y"),
        (None, "x"),
        (12, "nothing else"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, long_text),
        (12, "y"),
        (12, "else"),
        (None, "X"),
        (13, "absent"),
    ]
    ranked = rank_documents(
        frame(
            [(*row, 1, 2) for row in docs], f"{DOCUMENT_SCHEMA}, item_id int, score int"
        ),
        frame([(*row, 1, 2) for row in items], f"{ITEM_SCHEMA}, doc_id int, block int"),
        search,
    )
    assert_same_rows(ranked.collect(), brute_force_rank(docs, items, search.top))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "b")])]
)
def test_empty_tables_and_no_match(frame, docs, items):
    assert (
        rank_documents(frame(docs, DOCUMENT_SCHEMA), frame(items, ITEM_SCHEMA)).count()
        == 0
    )
