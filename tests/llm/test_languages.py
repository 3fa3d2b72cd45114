"""Tests for language identification on held-out documents, synthetic languages and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pytest

from clientela.llm.jobs import document_languages
from clientela.llm.languages import detect_language, train_language_model
from clientela.llm.model_files import load_model, save_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    hash_char_ngrams,
    generate_prose,
)

LABELLED_TEXT_SCHEMA = "text string, lang string, label string"

# The first language is written in two scripts.
ALPHABETS = [("aa", "abcde"), ("aa", "абвгд"), ("bb", "defgh")]


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_prose(40 + seed, seed, letters), lang, "x")
        for lang, letters in ALPHABETS
        for seed in range(30)
    ]
    rows += [
        rows[0],
        (None, "aa", "x"),
        ("", "aa", "x"),
        ("123", "digits", "x"),
        (generate_prose(50, 0, "xyz"), None, "x"),
    ]
    return train_language_model(frame(rows, LABELLED_TEXT_SCHEMA))


def predict_languages(frame, texts, model):
    rows = (
        frame(enumerate(texts), DOCUMENT_SCHEMA)
        .select("doc_id", detect_language("text", model))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, corpus_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95
    assert np.mean([row.rejected for row in rows]) < 0.05


def test_uses_per_script_centroids_and_rejects_unknown_languages(frame, model):
    texts = [
        *(generate_prose(80, 99, letters) for _, letters in ALPHABETS),
        generate_prose(300_000, 1, "defgh"),
        generate_prose(80, 1, "hwxyz"),
    ]
    actual = [
        (prediction.language, prediction.rejected)
        for prediction in predict_languages(frame, texts, model)
    ]
    assert actual == [
        ("aa", False),
        ("aa", False),
        ("bb", False),
        ("bb", False),
        ("bb", True),
    ]
    assert (
        min(
            prediction.score
            for prediction in predict_languages(frame, texts[:2], model)
        )
        > 0.85
    )


def test_texts_without_letters_are_undetermined(frame, model):
    predictions = predict_languages(frame, ["12 ½ 🙂", *EDGE_CASE_TEXTS], model)
    assert list(map(tuple, predictions[:5])) == [("und", 0.0, True)] * 5
    assert (
        {prediction.language for prediction in predictions[5:]}
        <= {"aa", "bb"}
        == set(model.languages)
    )


def test_reloaded_model_gives_same_predictions(spark, frame, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    assert predict_languages(
        frame, ["fed"], load_model(spark, str(tmp_path / "model"))
    ) == predict_languages(frame, ["fed"], model)


def test_empty_tables(frame, model):
    assert predict_languages(frame, [], model) == []
    assert predict_languages(
        frame, ["word"], train_language_model(frame([], LABELLED_TEXT_SCHEMA))
    ) == [("und", 0.0, True)]


def test_nearest_centroid_matches_reference_cosine_similarity(frame, model):
    texts = [generate_prose(30, 7, "abcdefgh"), "Fed, ДА! 12 bad", "x"]
    for text, prediction in zip(
        texts, predict_languages(frame, texts, model), strict=True
    ):
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        vector = np.zeros(len(model.idf))
        for feature_index, count in Counter(
            hash_char_ngrams(f" {' '.join(words)} ", (1, 2, 3), 15)
        ).items():
            vector[feature_index] = (1 + np.log(count)) * model.idf[feature_index]
        similarities = vector @ model.centroids / np.linalg.norm(vector)
        assert prediction.language == model.languages[similarities.argmax()]
        assert prediction.score == pytest.approx(similarities.max(), rel=1e-4)


def test_breaks_ties_alphabetically_by_language(frame):
    tied_model = train_language_model(
        frame(
            [(generate_prose(40, 0), lang, "x") for lang in ("bb", "aa")],
            LABELLED_TEXT_SCHEMA,
        )
    )
    assert (
        predict_languages(frame, [generate_prose(40, 0)], tied_model)[0].language
        == "aa"
    )
