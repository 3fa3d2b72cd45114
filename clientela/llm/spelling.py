"""Group spelling variants using a dictionary keyed by pairs of trie nodes.

Prefixes are identified by their node IDs in a trie of the words, and suffixes by those in a trie of the reversed words.
Each word is indexed under the (prefix node, suffix node) key around every letter that could be deleted and every
position where one could be inserted. Two words are at edit distance 1 if and only if they share a key: the edit is a
substitution if both skip a letter, and an insertion otherwise. Based on Brodal and Gasieniec, "Approximate Dictionary
Queries" (1996).

A key matches at most one word per letter of the alphabet, plus one, so there are no hot keys. Words are aggregated per
key and joined back, so word pairs are never enumerated.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.staging import lean_staging
from clientela.llm.text import ascii_lower
from clientela.llm.tries import build_trie_paths
from clientela.operators.joins import skew_join
from clientela.sources.workspace import StagingArea, materialize

# Matches a sequence of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_AFFIX_KEYS = ["prefix", "suffix"]


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for grouping variants. A word needs ``least_length`` code points and ``least_count`` occurrences.

    A word is a variant of a neighbour that is at least ``dominance`` times as frequent. ``range_letters`` is the
    approximate number of letters per task when assigning trie node IDs, and does not affect the result.
    """

    least_length: int = 5
    least_count: int = 3
    dominance: float = 2
    range_letters: int = 500_000

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.least_length < 1:
            raise ValueError(
                "dominance must be above 1, or forms could go round in circles, and words need a letter"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full text, lowercasing only A to Z.

    Null or empty texts yield no rows. Rows with null or duplicate IDs are included, and other columns are ignored.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    # For ASCII input, Spark's built-in lower() gives the same result and is several times faster.
    is_ascii = F.octet_length("word") == F.length("word")
    return matches.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(ascii_lower("word"))
    )


def group_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word that meets the length and count thresholds.

    ``n`` is the word's count, and ``n_near`` is its number of neighbours: words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbour, with ties broken by code point order, provided it
    meets the dominance ratio; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the word reached by
    following ``form`` transitively.

    Null words are skipped, long words are not truncated, other columns are ignored, and empty input gives an empty
    result.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Combining the length and count checks prevents a filter pushdown that would compute each word a second time.
    counts = counts.filter(
        F.when(F.col("n") >= settings.least_count, F.length("word"))
        >= settings.least_length
    )
    with lean_staging(occurrences.sparkSession) as staging:
        counts, metrics = staging.keep_and_measure(
            counts, letters=F.sum(F.length("word"))
        )
        words = staging.keep(
            _add_trie_paths(
                counts,
                math.ceil((metrics["letters"] or 1) / settings.range_letters),
                staging,
            )
        )
        neighbours = staging.keep(
            _summarize_neighbours(_entries(words), settings.dominance)
        )
        roots = _resolve_root_forms(
            neighbours.select("word_no", "form_no").dropna(), staging
        )

        variants = (
            words.select("word_no", "word", "n")
            .join(neighbours, "word_no", "left")
            .join(roots, "word_no", "left")
        )
        variants = skew_join(
            variants,
            words.select(*alias_columns(form_no="word_no", form="word", form_n="n")),
            ["form_no"],
        )
        variants = skew_join(
            variants,
            words.select(*alias_columns(root_no="word_no", root="word")),
            ["root_no"],
        )
        variants = variants.withColumns(
            {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
        )
        return materialize(
            variants.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _add_trie_paths(
    counts: DataFrame, num_ranges: int, staging: StagingArea
) -> DataFrame:
    """Add ``word_no`` and the prefix (``before``) and suffix (``after``) nodes at each position from 0 to the length."""
    reversed_word = F.reverse("word").alias("word")
    prefix_paths = build_trie_paths(counts, num_ranges, staging).withColumnRenamed(
        "nodes", "before"
    )
    suffix_paths = build_trie_paths(
        counts.select(reversed_word), num_ranges, staging
    ).select(reversed_word, F.reverse("nodes").alias("after"))
    return counts.join(prefix_paths, "word").join(suffix_paths, "word")


def _entries(words: DataFrame) -> DataFrame:
    """Explode each word into one row per (prefix, suffix) key, with ``skips`` set if the key omits a letter.

    Deleting any letter in a run of repeated letters gives the same word, so ``shortens`` is set only for the first.
    """
    length = F.size("before") - 1
    letters = F.split("word", "")
    is_run_start = F.zip_with(
        letters,
        F.array_prepend(letters, ""),
        lambda letter, previous: letter != previous,
    )
    deletion_columns = alias_columns(
        prefix=F.slice("before", 1, length),
        suffix=F.slice("after", 2, length),
        shortens=F.slice(is_run_start, 1, length),
    )
    deletions = words.select(
        "word_no",
        "n",
        F.inline(F.arrays_zip(*deletion_columns)),
        F.lit(True).alias("skips"),
    )
    insertions = words.select(
        "word_no",
        "n",
        F.inline(F.arrays_zip("before", "after")),
        F.lit(False),
        F.lit(False),
    )
    return deletions.union(insertions)


def _summarize_neighbours(entries: DataFrame, dominance: float) -> DataFrame:
    """Compute ``n_near`` and ``form_no`` for each word that has a neighbour."""
    skips = F.col("skips")
    shortens = F.col("shortens")
    # Nearly all keys have a single word, so partial aggregation would not help. The groupBy and join share this shuffle.
    entries = entries.repartition(*_AFFIX_KEYS)
    key_stats = entries.groupBy(*_AFFIX_KEYS).agg(
        *alias_columns(
            words=F.count("*"),
            skipping=F.count_if(skips),
            shortening=F.count_if(shortens),
        ),
        F.min(F.struct(*alias_columns(rarity=-F.col("n"), word_no="word_no"))).alias(
            "commonest"
        ),
    )
    num_shorter = F.when(shortens, F.col("words") - F.col("skipping")).otherwise(0)
    num_neighbours = F.when(skips, F.col("skipping") - 1 + num_shorter).otherwise(
        F.col("shortening")
    )
    # A key's most frequent word may be the word itself, in which case no other word with that key dominates it.
    most_frequent = F.min("commonest")
    form_id = F.when(
        -most_frequent["rarity"] >= F.col("n") * dominance, most_frequent["word_no"]
    )
    matches = entries.join(key_stats.filter(F.col("words") > 1), _AFFIX_KEYS)
    return (
        matches.groupBy("word_no", "n")
        .agg(*alias_columns(n_near=F.sum(num_neighbours), form_no=form_id))
        .drop("n")
    )


def _resolve_root_forms(forms: DataFrame, staging: StagingArea) -> DataFrame:
    """Find each variant's ``root_no`` by pointer jumping. Counts grow at every hop, so few iterations are needed."""
    roots = forms.toDF("word_no", "root_no")
    changed = True
    while changed:
        next_hops = skew_join(roots, roots.toDF("root_no", "further"), ["root_no"])
        next_hops, metrics = staging.keep_and_measure(
            next_hops, moved=F.count("further")
        )
        roots = next_hops.select(
            "word_no", F.coalesce("further", "root_no").alias("root_no")
        )
        changed = metrics["moved"]
    return roots
