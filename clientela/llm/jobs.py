"""Jobs that run each operator with production settings on the full tables of a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import RUN_DATE
from clientela.functions import alias_columns
from clientela.llm.decontamination import find_contamination
from clientela.llm.embedding_duplicates import find_embedding_duplicates
from clientela.llm.encoding import resolve_tokenizer_path
from clientela.llm.examples import assign_fold
from clientela.llm.languages import detect_language, train_language_model
from clientela.llm.near_duplicates import cluster_near_duplicates
from clientela.llm.packing import pack_documents
from clientela.llm.quality import QualityModel, quality_score, train_quality_model
from clientela.llm.ranked_search import rank_documents
from clientela.llm.repeated_spans import remove_repeated_spans
from clientela.llm.sharding import assign_shards, document_size, text_group_key
from clientela.llm.spelling import group_spelling_variants, extract_word_occurrences
from clientela.llm.staging import lean_staging
from clientela.llm.urls import UrlRule, compute_host_reputation, classify_urls, url_path
from clientela.llm.warc import read_warc, resolve_revisits, write_warc
from clientela.llm.word_pieces import count_tokens, read_vocabulary
from clientela.operators.joins import skew_join
from clientela.sources.tables import read_with_inferred_schema
from clientela.sources.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark. ``items_sha256`` is a hash of the matched item ids."""
    report = find_contamination(
        *(
            read_with_inferred_schema(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_columns = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return report.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated", "n_near"
    )


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out a quarter for evaluation."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return train_quality_model(
        read_with_inferred_schema(spark, data_dir, "documents"), labels
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag whether it meets the threshold and whether it is in the holdout set."""
    score = quality_score("text", train_corpus_quality_model(spark, data_dir))
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", *alias_columns(held_out=_is_quality_holdout(), score=score)
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings by cosine similarity within each label, and flag the one to keep in each connected component."""
    duplicates = find_embedding_duplicates(
        read_with_inferred_schema(spark, data_dir, "embeddings"), within="label"
    )
    recall = F.lit(duplicates.recall).cast("double")
    audited_links = F.lit(duplicates.audited_links).cast("long")
    return duplicates.vectors.withColumns(
        {"audited_recall": recall, "audited_links": audited_links}
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the pieces with a checksum of their token ids."""
    pieces = pack_documents(
        read_with_inferred_schema(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report how much was removed."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    bytes_removed = F.aggregate(
        "cuts",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    cleaned = remove_repeated_spans(docs, cuts="cuts")
    return cleaned.select(
        "doc_id",
        "text",
        *alias_columns(n_cuts=F.size("cuts"), bytes_removed=bytes_removed),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the metric being balanced. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    manifest = docs.select(
        "doc_id",
        *alias_columns(
            size=document_size(), text_crc32=checksum, text_key=text_group_key()
        ),
    )
    sharded = assign_shards(manifest, shards, "size", "text_key")
    sharded = sharded.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy word pieces, to budget a training mix without tokenizing it."""
    counts = count_tokens(
        "text", read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    )
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    A page inherits the labels of the document whose id ends its URL path, and is bad if that document is low quality or
    toxic. Pages with no matching document are unlabelled.
    """
    pages = read_with_inferred_schema(spark, data_dir, "pages").select("page_id", "url")
    labels_by_doc = read_with_inferred_schema(spark, data_dir, "labels").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_flags = labels_by_doc.agg(
        F.bool_or(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias("bad")
    )
    doc_id = F.regexp_extract(
        url_path("url"), r"/([0-9]+)(?:\.[a-z]+|/)?\z", 1
    ).try_cast("long")
    reputation = compute_host_reputation(
        skew_join(pages.withColumn("doc_id", doc_id), doc_flags, ["doc_id"])
    )
    return classify_urls(pages, reputation, URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    is_holdout = assign_fold(5) == 0
    prediction = detect_language("text", train_language_model(docs.filter(~is_holdout)))
    predictions = docs.select(
        "doc_id", *alias_columns(held_out=is_holdout, nearest=prediction)
    )
    return predictions.select("doc_id", "held_out", "nearest.*").withColumnRenamed(
        "language", "lang_pred"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_on: date = RUN_DATE,
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and return the records.

    The files are kept in ``archive_dir``, which must be a new directory. If it is omitted, they are deleted after
    verification.
    """
    with lean_staging(spark) as staging:
        output_dir = archive_dir or f"{staging.folder}/archives"
        write_warc(
            read_with_inferred_schema(spark, data_dir, "pages"),
            output_dir,
            datetime.combine(captured_on, time(), UTC),
        )
        records = resolve_revisits(
            staging.keep(read_warc(spark, output_dir, with_payload=False))
        )
        return materialize(
            records.select(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to its canonical spelling: a far more frequent word at edit distance 1."""
    return group_spelling_variants(
        extract_word_occurrences(
            read_with_inferred_schema(spark, data_dir, "documents")
        )
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top ten documents for each benchmark item, to surface paraphrased as well as verbatim leaks."""
    return rank_documents(
        *(
            read_with_inferred_schema(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def _is_quality_holdout() -> Column:
    return assign_fold(4) == 2


JOBS = {
    job.__name__: job
    for job in (
        benchmark_contamination,
        document_quality,
        document_near_duplicates,
        embedding_near_duplicates,
        packed_pieces,
        documents_without_repeats,
        document_shards,
        document_token_counts,
        page_verdicts,
        document_languages,
        archived_pages,
        spelling_variants,
        benchmark_search,
    )
}
