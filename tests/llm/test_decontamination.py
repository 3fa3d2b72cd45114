"""Test the phrase index against a brute-force scan, and the contamination rule at its boundary conditions."""

import random
from importlib import resources

import duckdb
import pytest

from clientela.llm.decontamination import drop_contaminated, find_contamination
from clientela.llm.jobs import benchmark_contamination
from clientela.llm.phrase_index import PhraseIndex
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_words, words_of

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = " ".join(generate_words(13, seed=1))


def find_min_gaps(words, phrase):
    """Yield the start position of each in-order match of ``phrase`` and its minimum number of intervening words."""
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = enumerate(words[start:])
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1 - len(phrase)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_scan(frame, tmp_path, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aAbcdé", k=rng.randint(0, 40))) for _ in range(60)]
    phrases = {" ".join(rng.choices("abcdéz", k=rng.randint(1, 6))) for _ in range(80)}
    index = PhraseIndex.build(
        frame(enumerate(texts), DOCUMENT_SCHEMA),
        str(tmp_path / "index"),
        segment_bytes=700,
    )
    queries_df = frame([(phrase,) for phrase in (*phrases, None, "")], "phrase string")
    matches = index.search(queries_df, slop, block_size=30).collect()
    scan_matches = [
        (doc_id, phrase, start, gaps)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for start, gaps in find_min_gaps(words_of(text), phrase.split())
    ]
    exact_matches = sorted(
        (m.doc_id, m.phrase, m.start, 0) for m in matches if m.gaps == 0
    )
    assert exact_matches == sorted(match for match in scan_matches if match[3] == 0)
    assert {(m.doc_id, m.phrase) for m in matches} == {
        match[:2] for match in scan_matches if match[3] <= slop
    }
    assert all(
        m.end - m.start == len(m.phrase.split()) + m.gaps and m.gaps <= slop
        for m in matches
    )


def test_contamination_rule_boundary_conditions(frame):
    words = BENCHMARK_ITEM.split()
    texts = [
        f"{BENCHMARK_ITEM.upper()} {'pad ' * 247}",
        f"{BENCHMARK_ITEM} {'pad ' * 248}",
        " ".join(words[:12]),
        " ".join([*words[:5], "slipped", *words[5:]]),
        "A short, one! and a short one",
        f"{'pad ' * 200_000}{BENCHMARK_ITEM}",
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "a short one"),
        (3, None),
        (4, "..."),
        (None, "and a"),
    ]
    report_df = find_contamination(
        frame(enumerate(texts), DOCUMENT_SCHEMA), frame(items, BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 260, 13, 13, ["10", "9"], True),
        (1, 261, 13, 13, ["10", "9"], False),
        (2, 12, 0, 0, [], False),
        (3, 14, 0, 14, [], False),
        (4, 7, 7, 7, ["2"], True),
        (5, 200_013, 13, 13, ["10", "9"], False),
    ]


def test_preserves_edge_case_rows_and_conflicting_column_names(frame):
    clean_rows = [
        (doc_id, text, "kept") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = frame(
        [
            *clean_rows,
            (50, BENCHMARK_ITEM, ""),
            (50, BENCHMARK_ITEM, ""),
            (None, BENCHMARK_ITEM, ""),
        ],
        f"{DOCUMENT_SCHEMA}, segment string",
    )
    filtered_df = drop_contaminated(
        docs_df, frame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, filtered_df.collect())) == sorted(clean_rows)


def test_empty_tables(frame):
    assert (
        find_contamination(
            frame([], DOCUMENT_SCHEMA), frame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            frame([(1, BENCHMARK_ITEM)], DOCUMENT_SCHEMA), frame([], BENCHMARK_SCHEMA)
        )
        .first()
        .n_hit
        == 0
    )


def test_job_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    query = (
        resources.files("clientela.llm") / "sql" / "benchmark_contamination.sql"
    ).read_text(encoding="utf-8")
    actual = benchmark_contamination(spark, str(data_dir)).drop("n_near").collect()
    assert sorted(map(tuple, actual)) == sorted(conn.sql(query).fetchall())
    assert any(row.contaminated for row in actual)
