"""Tests for repeated span removal against a brute-force reference and hand-computed cases."""

import random
import re
from itertools import combinations

from clientela.llm.jobs import documents_without_repeats
from clientela.llm.repeated_spans import SpanSettings, remove_repeated_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    script_words_of,
    generate_unspaced_prose,
)


def brute_force_remove_spans(texts, settings):
    seen = set()
    for text in texts:
        sentences = re.findall(r"[^.\n]+(?:[.\n]\s*|\Z)", text)

        def get_span_words(start, end):
            return tuple(script_words_of(" ".join(sentences[start:end])))

        def meets_min_length(start, end):
            min_words = (
                settings.least_words
                if end - start >= settings.sentences
                else settings.enough_words
            )
            return len(get_span_words(start, end)) >= min_words

        removed = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            if meets_min_length(start, end) and not (
                meets_min_length(start + 1, end) and meets_min_length(start, end - 1)
            ):
                removed.update(
                    range(start, end) if get_span_words(start, end) in seen else ()
                )
                seen.add(get_span_words(start, end))
        yield "".join(
            sentence for index, sentence in enumerate(sentences) if index not in removed
        )


def collect_cleaned_texts(frame, texts, settings=SpanSettings()):
    docs = frame(enumerate(texts), DOCUMENT_SCHEMA).repartition(3)
    return [
        row.text
        for row in remove_repeated_spans(docs, settings).orderBy("doc_id").collect()
    ]


def test_removal_matches_brute_force(frame):
    rng = random.Random(0)
    settings = SpanSettings(sentences=3, least_words=7, enough_words=12)
    sentence_pool = [
        generate_prose(count, count, "abcé漢", 99)[:-1]
        for count in (1, 2, 3, 4, 6, 9, 13)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([". ", ".\n\n", "\n"])
            for _ in range(n % 12)
        )
        for n in range(80)
    ]
    expected = list(brute_force_remove_spans(texts, settings))
    assert collect_cleaned_texts(frame, texts, settings) == expected != texts


def test_keeps_only_first_occurrence_of_passage(frame):
    passage = generate_prose(56, 0)
    long_sentence = generate_prose(55, 9, sentence_words=55)
    a, b, c, d = (generate_prose(16, seed) for seed in range(1, 5))
    texts = [
        f"{a} {passage} {b}",
        f"{c}\n{passage.upper()}\n{d}",
        passage,
        long_sentence,
        f"Yes. {long_sentence}",
    ]
    assert collect_cleaned_texts(frame, texts) == [
        texts[0],
        f"{c}\n{d}",
        "",
        long_sentence,
        "Yes. ",
    ]


def test_keeps_short_repeats_and_deduplicates_within_document(frame):
    passage = generate_prose(40, 0)
    cjk_passage = "".join(
        f"{generate_prose(8, seed, '漢字語文')[:-1]}。" for seed in range(3)
    )
    texts = [
        "Yes. No. Maybe so.",
        "Yes. No. Maybe so.",
        f"{passage} Again. {passage}",
        cjk_passage,
        f"初。{cjk_passage}終。",
    ]
    assert collect_cleaned_texts(frame, texts) == [
        *texts[:2],
        f"{passage} Again. ",
        cjk_passage,
        "初。終。",
    ]


def test_handles_edge_cases_and_column_name_collisions(frame):
    passage = generate_prose(40, 0)
    other_passage = generate_prose(40, 1)
    long_text = generate_prose(200_000, 2)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (None, passage),
        (11, other_passage),
        (12, long_text),
    ]
    rows = [*unchanged_rows, (11, passage), (13, f"{long_text} End.")]
    docs = frame(
        [(*row, "a", "b") for row in rows],
        f"{DOCUMENT_SCHEMA}, cuts string, checksum string",
    )
    expected = [(*row, "a", "b") for row in (*unchanged_rows, (11, ""), (13, "End."))]
    assert sorted(
        map(tuple, remove_repeated_spans(docs).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_removes_same_spans_from_duplicate_rows(frame):
    passage = generate_prose(40, 0)
    docs = frame(
        [(1, passage), *[(2, f"Own words. {passage}")] * 3000], DOCUMENT_SCHEMA
    ).repartition(3)
    row_counts = remove_repeated_spans(docs).groupBy("doc_id", "text").count()
    assert sorted(map(tuple, row_counts.collect())) == [
        (1, passage, 1),
        (2, "Own words. ", 3000),
    ]


def test_handles_long_text_with_many_repeated_spans(frame):
    passage = generate_prose(24, 0, "éßñ")
    unique_sentences = [f"Verse {i}." for i in range(20_000)]
    assert collect_cleaned_texts(
        frame, [passage, f" {passage} ".join(unique_sentences)]
    ) == [passage, " ".join(unique_sentences)]


def test_reports_removed_span_offsets_when_requested(frame):
    docs = frame(
        [(1, generate_prose(40, 0)), (2, f"É. {generate_prose(40, 0)}")],
        DOCUMENT_SCHEMA,
    )
    first, second = remove_repeated_spans(docs, cuts="cuts").orderBy("doc_id").collect()
    assert (first.cuts, second.cuts) == ([], [(4, 4 + len(first.text))])


def test_empty_table(frame):
    assert collect_cleaned_texts(frame, []) == []


def test_removes_unspaced_passages_with_closing_punctuation(frame):
    passage = generate_unspaced_prose(15, 0)
    prefix = generate_unspaced_prose(1, 1)
    suffix = generate_unspaced_prose(1, 2)
    texts = [passage, passage, f"{prefix}「{passage}」{suffix}", "好。", "好。"]
    assert collect_cleaned_texts(frame, texts) == [
        passage,
        "",
        prefix + suffix,
        "好。",
        "好。",
    ]


def test_drop_emptied_drops_only_documents_emptied_by_removal(frame):
    docs = frame(
        enumerate(
            [
                generate_prose(40, 0),
                generate_prose(40, 0),
                f"Own. {generate_prose(40, 0)}",
                "",
                None,
            ]
        ),
        DOCUMENT_SCHEMA,
    )
    assert sorted(
        row.doc_id for row in remove_repeated_spans(docs, drop_emptied=True).collect()
    ) == [0, 2, 3, 4]


def test_job_reports_removal_stats_for_known_repeats(spark, frame, tmp_path):
    passage = f"{generate_prose(56, 0)} "
    unique_texts = [f"{generate_prose(80, seed)} " for seed in (1, 2)]
    docs = frame(
        enumerate([unique_texts[0] + passage, passage + unique_texts[1] + passage]),
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(
        map(tuple, documents_without_repeats(spark, str(tmp_path)).collect())
    )
    assert actual == [
        (0, unique_texts[0] + passage, 0, 0),
        (1, unique_texts[1], 2, 2 * len(passage)),
    ]
