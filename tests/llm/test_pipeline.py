"""Tests for the full pipeline on synthetic documents with known defects, and for each stage on edge cases."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, cuts string, group string"


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a synthetic corpus of 40 clean documents followed by documents with known defects.

    The defects are low-quality text, an exact duplicate, a near-duplicate, a repeated passage and a leaked benchmark item.
    """
    clean = [generate_prose(200, seed) for seed in range(40)]
    benchmark_item = generate_prose(30, 99)
    low_quality = [
        generate_prose(80, seed).upper().replace(" ", "!! ") for seed in range(40, 60)
    ]
    overlapping = [
        clean[0],
        f"Oh. {clean[1]}",
        f"{generate_prose(200, 70)} {generate_prose(64, 2)}",
        f"{generate_prose(100, 71)} {benchmark_item}",
    ]
    texts = [*clean, *low_quality, *overlapping]
    data_dir = tmp_path_factory.mktemp("planted")
    tables = {
        "documents": {
            "doc_id": list(range(len(texts))),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": list(range(60)), "quality": [1] * 40 + [0] * 20},
        "benchmark": {"item_id": [0], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, planted_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    texts = {}
    for piece in corpus_pipeline.run(spark, planted_dir).collect():
        texts[piece.doc_id] = tokenizer.decode(
            np.frombuffer(piece.ids, "<u4")[:-1].tolist()
        )
    assert texts == {
        **{seed: generate_prose(200, seed) for seed in range(40)},
        62: f"{generate_prose(200, 70)} ",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, frame, planted_dir, name, stage
):
    rows = [
        (doc_id, text, None, None, "a", "b", "c")
        for doc_id in (None, 1, 1)
        for text in EDGE_CASE_TEXTS
    ]
    docs = frame(
        [*rows, (5, generate_prose(100, 5), "en", 0, "a", "b", "c")], DOCUMENT_SCHEMA
    )
    result = stage(spark, docs, planted_dir)
    assert 5 in {row.doc_id for row in result.collect()}
    assert name == "packing" or result.dtypes == docs.dtypes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, frame, planted_dir, name, stage):
    assert stage(spark, frame([], DOCUMENT_SCHEMA), planted_dir).collect() == [], name


def test_run_cleans_up_intermediate_checkpoints_and_preserves_spark_conf(
    spark, planted_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    existing_paths = set(checkpoint_dir.glob("*"))
    result = corpus_pipeline.run(spark, planted_dir)
    (result_dir,) = set(checkpoint_dir.glob("*")) - existing_paths
    assert all(result_dir.name in file for file in result.inputFiles())
    assert original_conf.items() <= spark.conf.getAll.items()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("near_duplicates", [1, 3]),
        ("repeated_passages", [1, 1, 3, 4, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("packing", [1, 1, 2, 3, 4, None]),
        ("quality", [1, 1, 2, None]),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows_as_documented(
    spark, frame, planted_dir, name, kept
):
    text = generate_prose(100, 5)
    docs = frame(
        [(1, text), (1, text), (2, text), (3, None), (4, ""), (None, text)],
        "doc_id long, text string",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, planted_dir)
    assert sorted((row.doc_id for row in result.collect()), key=str) == kept
