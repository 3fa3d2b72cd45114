"""Convert raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns, regardless of name. Only ``doc_id`` and the full ``text`` are inspected, so other columns
may be null. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.decontamination import drop_contaminated
from clientela.llm.encoding import resolve_tokenizer_path
from clientela.llm.jobs import (
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    train_corpus_quality_model,
)
from clientela.llm.near_duplicates import drop_near_duplicates
from clientela.llm.packing import pack_documents
from clientela.llm.quality import filter_by_quality
from clientela.llm.repeated_spans import remove_repeated_spans
from clientela.llm.staging import lean_staging, use_small_batches
from clientela.sources.tables import read_with_inferred_schema
from clientela.sources.workspace import job_folder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a quality classifier trained on the labels in ``sf_dir``.

    Null and blank texts are dropped. Each row is scored independently, even if its ID is null or duplicated.
    """
    use_small_batches(spark)
    return filter_by_quality(
        docs, train_corpus_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a lower ID or earlier in the same text, and update ``n_chars``.

    A row is dropped only if all its text is removed. Null and empty texts and rows with a null ID are unchanged.
    """
    cleaned_df = remove_repeated_spans(docs, drop_emptied=True)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``.

    Texts with no words are kept. Rows that share an ID, including a null ID, are all dropped if any is contaminated.
    """
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning their chunks with token IDs, a checksum and sequence positions.

    Every row is packed, including duplicates. A null or empty text produces only the EOS token.
    """
    use_small_batches(spark)
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized in the shared directory for the next stage. Only the final output is retained.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with lean_staging(spark) as staging:
        for stage in cleaning_stages:
            with job_folder(spark):
                docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
