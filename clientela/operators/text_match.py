"""Match free text to a catalog using equi-joins instead of a cross join.

Both operators generate candidates by joining on substrings that every true match must share, then verify
them against the full text. There are no false negatives, and each distinct text is matched only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.operators.joins import skew_join

EXACT, APPROXIMATE = "EXACTO", "FUZZY"


def contains_join(
    df: DataFrame, catalog: DataFrame, text_col: str, name_col: str
) -> DataFrame:
    """Join each row to every catalog row whose non-empty ``name_col`` occurs in its ``text_col``, ignoring case.

    Each name is indexed by its longest prefix whose length is a power of two. Each text is then split
    into character n-grams of only those few lengths, and the n-grams are joined to the prefixes.
    """
    entries = catalog.filter(F.col(name_col) != "").withColumn(
        "_name", F.upper(name_col)
    )
    prefix_length = F.expr("shiftleft(1, length(bin(length(_name))) - 1)")
    names = entries.select("_name", prefix_length.alias("_width")).distinct()
    prefixes = names.select("_name", F.left("_name", "_width").alias("_piece"))

    normalized_df = df.withColumn("_text", F.upper(text_col))
    texts = (
        normalized_df.select("_text")
        .distinct()
        .withColumn("_widths", names.agg(F.collect_set("_width")).scalar())
    )
    ngram_array = F.regexp_extract_all(
        "_text", F.format_string("(?s)(?=(.{%d}))", "_width")
    )
    ngrams = texts.select("_text", F.explode("_widths").alias("_width"))
    ngrams = ngrams.select(
        "_text", F.explode(F.array_distinct(ngram_array)).alias("_piece")
    )

    matched_names = skew_join(ngrams, prefixes, ["_piece"], "inner").filter(
        F.contains("_text", "_name")
    )
    matches = skew_join(matched_names, entries, ["_name"], "inner").drop(
        "_piece", "_name"
    )
    return skew_join(normalized_df, matches, ["_text"], "inner").drop("_text")


def match_labels(
    texts: DataFrame, catalog: DataFrame, text_col: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each text to the closest catalog ``code`` within a Levenshtein distance of ``max_edits``.

    Adds ``matched_code``, ``label``, ``distance`` and ``match_source``, all null if there is no match. Ties are
    broken by smallest code, then smallest label. ``texts`` must have one row per text and is scanned twice.

    Each code is split into ``max_edits + 1`` segments. By the pigeonhole principle, a matching text contains at
    least one segment unchanged, near its position in the code (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    entries = catalog.dropna(subset=["code", "label"]).groupBy(
        F.col("code").alias("matched_code")
    )
    entries = entries.agg(F.min("label").alias("label"))
    segments = range(max_edits + 1)
    index_keys = [
        _segment_join_key("matched_code", F.length("matched_code"), i, 0, max_edits)
        for i in segments
    ]
    probe_keys = [
        _segment_join_key(
            text_col, F.length(text_col) - length_diff, i, shift, max_edits
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for i in segments
        # At least one unchanged segment has no more edits than segments on each side, which bounds the shift.
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i
    ]
    candidates = skew_join(
        texts.select(
            text_col,
            F.explode(F.array_distinct(F.array(*probe_keys))).alias("_segment"),
        ),
        entries.withColumn("_segment", F.explode(F.array(*index_keys))),
        ["_segment"],
        "inner",
    )
    scored = candidates.withColumn(
        "distance", F.levenshtein(text_col, "matched_code", max_edits)
    )
    best = F.min(F.struct("distance", "matched_code", "label"))
    source = F.when(best["distance"] == 0, EXACT).otherwise(APPROXIMATE)
    nearest = scored.filter(F.col("distance") >= 0).groupBy(text_col)
    nearest = nearest.agg(
        *(best[field].alias(field) for field in ("matched_code", "label", "distance")),
        *alias_columns(match_source=source)
    )
    return texts.join(nearest, text_col, "left")


def _segment_join_key(
    column: str, code_length: Column, index: int, shift: int, max_edits: int
) -> Column:
    """Return the join key for segment ``index`` of a code of ``code_length``, read from ``column`` offset by ``shift``."""
    start, end = (
        F.floor(code_length * bound / (max_edits + 1)).cast("int")
        for bound in (index, index + 1)
    )
    return F.xxhash64(
        code_length, F.lit(index), F.substring(column, start + shift + 1, end - start)
    )
