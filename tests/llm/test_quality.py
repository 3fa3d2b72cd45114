"""Tests for the quality classifier on held-out documents and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from clientela.llm.arrays import mix64
from clientela.llm.jobs import document_quality
from clientela.llm.model_files import load_model, save_model
from clientela.llm.quality import (
    _Features,
    filter_by_quality,
    quality_score,
    train_quality_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    hash_char_ngrams,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: uppercase words with exclamation marks, or a single repeated word."""
    words = generate_words(60, seed)
    return (
        " ".join(f"{word.upper()}!!" for word in words)
        if seed % 2
        else f"{words[0]} " * 60
    )


@pytest.fixture(scope="module")
def model(frame):
    texts = [
        *(generate_prose(60, seed) for seed in range(40)),
        *(generate_low_quality_text(seed) for seed in range(40, 60)),
        *EDGE_CASE_TEXTS[:3],
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    docs = frame(enumerate(texts), DOCUMENT_SCHEMA).withColumn("label", F.lit("x"))
    return train_quality_model(docs, frame(labels, LABEL_SCHEMA))


def test_classifies_held_out_documents_with_high_per_class_recall(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    rows = document_quality(spark, corpus_dir).join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.8
        )


def test_generalizes_to_out_of_vocabulary_words(frame, model):
    texts = [
        generate_prose(80, 100),
        generate_prose(150_000, 101),
        generate_low_quality_text(102),
        generate_low_quality_text(103),
        None,
        "",
    ]
    docs = frame(
        [(None, text, 5.0) for text in texts * 2], f"{DOCUMENT_SCHEMA}, score double"
    )
    filtered_rows = filter_by_quality(docs, model, 0.7).collect()
    assert sorted(row.text for row in filtered_rows) == sorted(texts[:2] * 2)
    assert {row.score for row in filtered_rows} == {5.0}


def test_edge_case_texts_have_valid_scores(frame, model):
    scores = dict(
        frame(enumerate(EDGE_CASE_TEXTS), DOCUMENT_SCHEMA)
        .select("doc_id", quality_score("text", model))
        .collect()
    )
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())


def test_reloaded_model_gives_same_scores(spark, frame, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    score_cols = (
        quality_score("text", version)
        for version in (model, load_model(spark, str(tmp_path / "model")))
    )
    original_score, reloaded_score = (
        frame([(1, generate_prose(30, 7))], DOCUMENT_SCHEMA).select(*score_cols).first()
    )
    assert original_score == reloaded_score


def test_scoring_and_training_use_same_embedding_rows():
    features = _Features(
        pa.array(
            [generate_prose(50, 1), generate_low_quality_text(2), *EDGE_CASE_TEXTS]
        ),
        (2, 3, 4),
        10,
    )
    embeddings = np.random.default_rng(0).normal(size=(1 << 10, 2))
    bags = [bag.rows_and_shares() for bag in features.bags()]
    assert np.allclose(
        features.means(embeddings),
        [weights @ embeddings[indices] for indices, weights in bags],
        atol=1e-5,
    )


def test_empty_tables(frame):
    untrained_model = train_quality_model(
        frame([], DOCUMENT_SCHEMA), frame([], LABEL_SCHEMA)
    )
    assert (
        frame([(1, "word")], DOCUMENT_SCHEMA)
        .select(quality_score("text", untrained_model))
        .first()[0]
        == 0.5
    )
    assert (
        filter_by_quality(frame([], DOCUMENT_SCHEMA), untrained_model, 0.7).count() == 0
    )


def test_scores_match_reference_mean_pooling_and_softmax(frame, model):
    texts = [
        generate_prose(30, 200),
        generate_low_quality_text(201),
        f"{generate_prose(20, 202)} {generate_low_quality_text(203)[:90]}",
        EDGE_CASE_TEXTS[5],
    ]

    def compute_reference_score(text):
        words = text.encode().split()
        hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
        prev_hashes = np.append(np.uint64(0), hashes[:-1])
        feature_indices = [
            int(hash_value) >> 46
            for hash_value in (
                *hashes,
                *np.where(prev_hashes == hashes, 0, mix64(mix64(prev_hashes) + hashes)),
            )
        ]
        feature_indices += [
            index
            for word in words
            for index in hash_char_ngrams(f"<{word.decode()}>", (2, 3, 4), 18)
        ]
        exp_logits = np.exp(
            model.embeddings[feature_indices].astype(float).mean(axis=0) @ model.weights
            + model.biases
        )
        return exp_logits[1] / exp_logits.sum()

    scores = dict(
        frame(enumerate(texts), DOCUMENT_SCHEMA)
        .select("doc_id", quality_score("text", model))
        .collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(map(compute_reference_score, texts))), rel=1e-3
    )


def test_held_out_labels_do_not_leak_into_scores(spark, frame, tmp_path):
    def collect_scores(flipped):
        data_dir = tmp_path / str(flipped)
        texts = [
            generate_prose(60, n) if n % 3 else generate_low_quality_text(n)
            for n in range(60)
        ]
        labels = [
            (n, int((n % 3 > 0) ^ (flipped and zlib.crc32(str(n).encode()) % 4 == 2)))
            for n in range(60)
        ]
        frame(enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        frame(labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
        return sorted(document_quality(spark, str(data_dir)).collect())

    assert collect_scores(flipped=False) == collect_scores(flipped=True)
