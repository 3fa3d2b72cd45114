"""Fold assignment and size-limited sampling of documents for training classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.text import byte_length
from clientela.operators.joins import with_group_totals
from clientela.sources.control import to_local_dataframe
from clientela.sources.workspace import StagingArea


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``max_texts`` whole texts and ``max_bytes``, including the text that crosses the byte limit.

    With ``per_label``, the limits apply to each label, and the total is limited to ``max_labels`` full samples.
    """

    max_texts: int
    max_bytes: int
    per_label: bool = False
    max_labels: int = 500


def assign_fold(num_folds: int) -> Column:
    """Return a document's deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def text_key_columns() -> list[Column]:
    """Return the hash (``key``) and size (``bytes``) of ``text``, used during sampling to avoid shuffling the text."""
    return alias_columns(key=F.xxhash64("text"), bytes=byte_length("text"))


def sample_examples(
    docs: DataFrame, candidates: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a reproducible random sample of the non-empty labelled texts in ``docs`` as ``key``, ``label``, ``text``.

    ``candidates`` has the ``text_key_columns`` and ``label`` of the eligible texts. Texts are deduplicated per label.
    """
    labelled = (
        candidates.filter(F.isnotnull("label") & (F.col("bytes") > 0))
        .select("key", "bytes", "label")
        .distinct()
    )
    strata, max_strata = (["label"], limits.max_labels) if limits.per_label else ([], 1)
    with StagingArea(docs.sparkSession) as staging:
        with_counts = with_group_totals(
            staging.keep(labelled), strata, texts=F.count("*")
        )
        # Keys are uniformly distributed, so a key approximates its rank. Prefilter to sort only rows that may be sampled.
        prefiltered = with_counts.filter(
            (F.col("key") / 2.0**64 + 0.5) * F.col("texts")
            < 1.2 * limits.max_texts + 100
        )
        running_window = Window.partitionBy(*strata).orderBy("key", "label")
        ranked = prefiltered.withColumns(
            {
                "place": F.count("*").over(running_window),
                "total": F.sum("bytes").over(running_window),
            }
        )
        sampled = ranked.filter(
            (F.col("place") <= limits.max_texts)
            & (F.col("total") - F.col("bytes") < limits.max_bytes)
        )
        sampled_keys = to_local_dataframe(
            sampled.select("key", "label"), limits.max_texts * max_strata, "examples"
        )
    texts = docs.select(*text_key_columns(), "text").join(
        F.broadcast(sampled_keys), "key"
    )
    return texts.select("key", "label", "text").distinct()
