"""Tests for the corpus jobs CLI."""

from clientela.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, corpus_dir, tmp_path):
    main(
        [
            "document_token_counts",
            "--data",
            corpus_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    counts = spark.read.parquet(str(tmp_path / "counts")).collect()
    assert len(counts) == spark.read.parquet(f"{corpus_dir}/documents.parquet").count()
    assert all(row.n_tokens >= row.n_words > 0 for row in counts)
