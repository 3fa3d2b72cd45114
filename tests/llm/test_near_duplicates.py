"""Tests for weighted MinHash deduplication against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from importlib import resources
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from clientela.llm import near_duplicates
from clientela.llm.jobs import document_near_duplicates
from clientela.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    generate_hash_multipliers,
    weighted_minhash,
)
from clientela.llm.text import Texts
from clientela.llm.tiles import TILE_KEYS, deal_into_tiles
from tests.comparison import get_physical_plan, connect_duckdb
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    find_connected_components,
    generate_prose,
    script_words_of,
    generate_unspaced_prose,
    words_of,
)


def brute_force_classes(texts, settings):
    shingle_counts = []
    for words in map(words_of, texts):
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    scale = math.log(len(texts) + 1)
    idf = {
        shingle: 1 - (1 - settings.idf_floor) * math.log(count) / scale
        for shingle, count in doc_freq.items()
    }
    vectors = [
        Counter(
            {
                shingle: (1 + math.log(tf)) * idf[shingle]
                for shingle, tf in counts.items()
            }
        )
        for counts in shingle_counts
    ]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(vectors), 2)
        if (left & right).total() >= settings.threshold * (left | right).total()
    )
    return find_connected_components(range(len(texts)), edges)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", "of", f"typo{rng.random()}".replace(".", "")])
    return words


@pytest.mark.parametrize(
    "settings", [MinHashSettings(), MinHashSettings(idf_floor=0.0, tile_shingles=1500)]
)
def test_clusters_match_brute_force(frame, settings):
    rng, texts = random.Random(3), []
    for seed, num_copies in enumerate([90, 25, 12, 12, 6, 3, 2, 2, 1, 1]):
        texts += [
            apply_random_edits(generate_words(150, seed), rng.randint(0, 6), rng)
            for _ in range(num_copies)
        ]
    texts.append(generate_words(150, 50))
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        generate_words(60, 60) + generate_words(30, seed) * 2 for seed in range(70, 80)
    ] * 2
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    actual = cluster_near_duplicates(
        frame(enumerate(texts), DOCUMENT_SCHEMA).repartition(3), settings
    ).collect()
    expected = brute_force_classes(texts, settings)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())
    assert len(set(expected.values())) < len(set(texts)) - 20


def test_hot_bucket_of_near_duplicates_scales_linearly_despite_outlier(
    frame, tile_rows
):
    words = generate_words(100, 0)
    tile_row_counts = tile_rows(near_duplicates)
    texts = [words[:76], *([*words, f"copy{i}"] for i in range(1500))]
    docs = frame(enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA)
    actual = cluster_near_duplicates(
        docs, MinHashSettings(tile_shingles=5000)
    ).collect()
    assert Counter(row.class_id for row in actual) == {0: 1, 1: 1500}
    assert sum(tile_row_counts) < 12 * len(texts)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    multipliers = generate_hash_multipliers(4000, seed=1)
    keys = rng.integers(1 << 63, size=600).astype(np.uint64)
    left, right = rng.exponential(size=(2, 600)) + 0.01
    left[:100] = right[-100:] = 0
    signatures = [
        weighted_minhash(keys[weights > 0], weights[weights > 0], multipliers)
        for weights in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_handles_edge_cases_and_column_name_collisions(frame):
    long_text = generate_prose(100_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "?!"),
        (11, "X."),
        (12, long_text),
        (13, f"{long_text} more"),
        (14, "two"),
        (14, "two"),
    ]
    docs = frame(
        [(*row, False, 7) for row in (*rows, (None, "lost"))],
        f"{DOCUMENT_SCHEMA}, kept boolean, class_id int",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        2,
        3,
        4,
        5,
        6,
        12,
        14,
    ]


def test_filter_does_not_shuffle_text_when_ids_are_unique(frame):
    deduplicated = drop_near_duplicates(
        frame(
            [(doc_id, generate_prose(50, doc_id % 4)) for doc_id in range(9)],
            DOCUMENT_SCHEMA,
        )
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 2, 3]
    assert (
        "hashpartitioning"
        not in get_physical_plan(deduplicated).partition("Initial Plan")[0]
    )


def test_hot_key_uses_skew_join_and_is_deduplicated(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    pages = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "sha1(string(id)) AS url"
    )
    deduplicated = drop_near_duplicates(
        pages.selectExpr("*", "concat('page ', doc_id) AS text")
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *(doc_id for doc_id in range(9000) if doc_id % 3),
    ]
    assert get_physical_plan(deduplicated).count("skew=true") == 2


def test_empty_table(frame):
    assert cluster_near_duplicates(frame([], DOCUMENT_SCHEMA)).count() == 0


def collect_duplicate_classes(frame, texts, settings=MinHashSettings()):
    return dict(
        cluster_near_duplicates(frame(enumerate(texts), DOCUMENT_SCHEMA), settings)
        .drop("kept")
        .collect()
    )


@trials(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aZé 漢かไ。—\u00a0\u3000Ж🙂𠀀"), min_size=1))
def test_words_in_any_script_matches_reference_tokenization(texts):
    tokenized = Texts.of(pa.array(texts)).words_in_any_script()
    words = [
        [tokenized.spellings()[code].decode() for code in doc_codes]
        for doc_codes in np.split(tokenized.codes, tokenized.offsets[1:-1])
    ]
    assert words == list(map(script_words_of, texts))


def test_clusters_unspaced_texts_differing_by_one_character(frame):
    text = generate_unspaced_prose(50, 0)
    assert collect_duplicate_classes(
        frame, [text, f"{text[:999]}字{text[1000:]}", generate_unspaced_prose(50, 1)]
    ) == {0: 0, 1: 0, 2: 2}


def test_similarity_threshold_is_inclusive(frame):
    at_threshold = generate_words(104, 0)
    below_threshold = generate_words(104, 1)
    texts = map(
        " ".join,
        [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]],
    )
    assert collect_duplicate_classes(frame, texts, MinHashSettings(idf_floor=1.0)) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def generate_templated_pages(count, values):
    """Generate pages from a template with four randomly filled slots, plus a near-duplicate of every 40th page."""
    rng = random.Random(0)
    template = generate_words(200, 0)
    pages = [list(template) for _ in range(count)]
    for page in pages:
        page[20::50] = (f"v{rng.randrange(values)}" for _ in range(4))
    return list(map(" ".join, [*pages, *([*page, "more"] for page in pages[::40])]))


def test_templated_page_clusters_match_brute_force(frame):
    texts = generate_templated_pages(400, values=60)
    expected = brute_force_classes(texts, MinHashSettings())
    assert (
        collect_duplicate_classes(frame, texts) == expected
        and 100 < len(set(expected.values())) < 390
    )


def test_templated_pages_avoid_all_pairs_comparison(frame, monkeypatch):
    pair_counts = []

    def spy_deal_into_tiles(members, tile_size):
        tiles = deal_into_tiles(members, tile_size)
        grouped = tiles.selectExpr(
            *TILE_KEYS, "int(is_probe) AS a", "int(is_target) AS b"
        ).groupBy(*TILE_KEYS)
        pair_counts.extend(
            num_probes * num_targets
            for *_, num_probes, num_targets in grouped.sum("a", "b").collect()
        )
        return tiles

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", spy_deal_into_tiles)
    assert (
        len(
            set(
                collect_duplicate_classes(
                    frame, generate_templated_pages(2000, values=10**9)
                ).values()
            )
        )
        == 2000
    )
    assert sum(pair_counts) < 5 * 2000


def test_job_matches_exact_similarity_for_every_fiftieth_document(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    audit_sql = (
        resources.files("clientela.llm") / "sql" / "audited_similarities.sql"
    ).read_text(encoding="utf-8")
    edges = (
        connect_duckdb(data_dir).sql(audit_sql).filter("similarity >= 0.8").fetchall()
    )
    cluster_ids = dict(document_near_duplicates(spark, data_dir).drop("kept").collect())
    assert len(edges) > 20 and all(
        cluster_ids[audited_id] == cluster_ids[other_id]
        for audited_id, other_id, _ in edges
    )
    cluster_sizes = Counter(cluster_ids.values())
    matched_ids = {audited_id for audited_id, *_ in edges}
    assert {
        doc_id
        for doc_id in cluster_ids
        if doc_id % 50 == 0 and cluster_sizes[cluster_ids[doc_id]] > 1
    } == matched_ids
