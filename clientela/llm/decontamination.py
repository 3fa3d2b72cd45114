"""Detect benchmark contamination in training documents using a positional inverted index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.phrase_index import PhraseIndex
from clientela.llm.staging import lean_staging
from clientela.llm.text import WORD_PATTERN, ascii_lower
from clientela.operators.joins import skew_join
from clientela.sources.workspace import StagingArea, job_folder, materialize

_DOCUMENT_KEYS = ["segment", "row"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams of ``window`` words cover at least ``percent``% of its words.

    Proximity matches with up to ``slop`` inserted words are also reported, but do not affect the ``contaminated`` flag.
    """

    window: int = 13
    percent: int = 5
    slop: int = 2


def extract_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct word n-grams (``phrase``) per ``item_id``; an item shorter than ``ngram_size`` is one phrase."""
    items_df = benchmark_df.withColumn(
        "words", F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0)
    )
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
    )
    return (
        items_df.filter(F.size(words) > 0)
        .select("item_id", F.explode(ngrams).alias("phrase"))
        .distinct()
    )


def find_contamination_in_index(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute the overlap of every indexed row with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact n-gram matches), ``n_near`` (words covered
    by exact or proximity matches), ``item_ids`` (exactly matched items, as sorted strings) and ``contaminated``.

    Each indexed row produces one output row, even if its id is null or duplicated. Null or empty text has no words and
    is not contaminated. Benchmark items without words produce no n-grams, duplicate items count once, and items with a
    null id are matched but omitted from ``item_ids``. Text is never truncated, other columns are ignored, and an empty
    index returns an empty result.
    """
    is_exact = F.col("gaps") == 0
    with StagingArea(benchmark_df.sparkSession) as staging:
        ngrams_df = staging.keep(extract_benchmark_ngrams(benchmark_df, rule.window))
        with job_folder(benchmark_df.sparkSession):
            matches_df = staging.keep(index.search(ngrams_df, rule.slop))
        coverage_df = matches_df.withColumns(
            {
                "hit": _count_newly_covered_words(is_exact),
                "near": _count_newly_covered_words(F.lit(True)),
            }
        )
        overlaps_df = coverage_df.groupBy(*_DOCUMENT_KEYS).agg(
            *alias_columns(n_hit=F.sum("hit"), n_near=F.sum("near"))
        )
        matched_items_df = skew_join(
            matches_df.filter(is_exact).select(*_DOCUMENT_KEYS, "phrase").distinct(),
            ngrams_df,
            ["phrase"],
            "inner",
        )
        item_ids = F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
            "item_ids"
        )
        overlaps_df = overlaps_df.join(
            matched_items_df.groupBy(*_DOCUMENT_KEYS).agg(item_ids),
            _DOCUMENT_KEYS,
            "left",
        )
        report_df = (
            index.documents()
            .join(overlaps_df, _DOCUMENT_KEYS, "left")
            .fillna(0, ["n_hit", "n_near"])
        )
        result_columns = alias_columns(
            item_ids=F.coalesce("item_ids", F.array()),
            contaminated=(F.col("n_hit") > 0)
            & (F.col("n_hit") * 100 >= F.col("n_words") * rule.percent),
        )
        return materialize(
            report_df.select("doc_id", "n_words", "n_hit", "n_near", *result_columns)
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run ``find_contamination_in_index`` on a temporary index of ``docs_df`` that is deleted afterwards."""
    with lean_staging(docs_df.sparkSession) as staging:
        return find_contamination_in_index(
            PhraseIndex.build(docs_df, f"{staging.folder}/index"), benchmark_df, rule
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(slop=0),
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Rows with the same ``doc_id``, including null, are dropped together."""
    contaminated_df = (
        find_contamination(docs_df, benchmark_df, rule)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def _count_newly_covered_words(condition: Column) -> Column:
    """For each match satisfying ``condition``, count the words not covered by earlier such matches in its document."""
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max_end = F.max(F.when(condition, F.col("end"))).over(preceding_window)
    return F.when(
        condition,
        F.greatest(F.col("end") - F.greatest("start", previous_max_end), F.lit(0)),
    ).otherwise(0)
