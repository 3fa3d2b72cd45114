"""Customer preference features: top categories, habits, locations and basket statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide, total
from clientela.operators.ranking import top_label, top_k_per_group


def pivot_top_labels(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    measures: Sequence[str],
    top_n: int = 3,
) -> DataFrame:
    """Pivot each key's top labels into ``top<n>_<measure>_name`` and ``top<n>_<measure>`` columns.

    Expects one row per key and label, so the number of labels bounds each window. Labels are ranked by each
    measure descending, with ties broken by label ascending. All rankings and the pivot share one shuffle.
    """
    rank_exprs, agg_exprs = {}, {}
    for measure in measures:
        rank_col = f"_place_by_{measure}"
        rank_exprs[rank_col] = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(measure), label_col)
        )
        for rank in range(1, top_n + 1):
            agg_exprs[f"top{rank}_{measure}_name"] = F.max(
                F.when(F.col(rank_col) == rank, F.col(label_col))
            )
            agg_exprs[f"top{rank}_{measure}"] = F.max(
                F.when(F.col(rank_col) == rank, F.col(measure))
            )
    return df.withColumns(rank_exprs).groupBy(*keys).agg(*alias_columns(**agg_exprs))


def pivot_top_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[str],
    top_n: int = 3,
) -> DataFrame:
    """Pivot each key's top values into ``top<n>_by_<measure>`` columns, with ties broken by value ascending.

    Expects one row per key and value. Unlike ``pivot_top_labels``, this scales to any number of values per
    key, because each task shuffles only its local top rows.
    """
    scores_df = df.unpivot([*keys, value_col], list(measures), "_measure", "_score")
    top_df = top_k_per_group(
        scores_df, [*keys, "_measure"], [F.desc("_score"), value_col], top_n, "_place"
    )
    pivot_exprs = {
        f"top{rank}_by_{measure}": F.when(
            (F.col("_measure") == measure) & (F.col("_place") == rank), F.col(value_col)
        )
        for measure in measures
        for rank in range(1, top_n + 1)
    }
    return top_df.groupBy(*keys).agg(
        *(F.max(expr).alias(name) for name, expr in pivot_exprs.items())
    )


def _aggregate_by_trait(
    df: DataFrame, key: str, traits: Mapping[str, Column], **measures: Column
) -> DataFrame:
    """Unpivot the traits and compute the measures per key, ``_trait`` and ``_value`` in a single aggregation."""
    trait_structs = [
        F.struct(*alias_columns(_trait=F.lit(name), _value=value.cast("string")))
        for name, value in traits.items()
    ]
    return (
        df.select("*", F.inline(F.array(*trait_structs)))
        .groupBy(key, "_trait", "_value")
        .agg(*alias_columns(**measures))
    )


def top_trait_values(
    df: DataFrame, key: str, traits: Mapping[str, Column], **measures: Column
) -> DataFrame:
    """Return ``<trait>_by_<measure>`` per key: the non-null trait value that ranks highest by that measure."""
    agg_exprs = {
        f"{trait}_by_{measure}": top_label("_value", measure, F.col("_trait") == trait)
        for trait in traits
        for measure in measures
    }
    return (
        _aggregate_by_trait(df, key, traits, **measures)
        .groupBy(key)
        .agg(*alias_columns(**agg_exprs))
    )


def trait_affinity(visits_df: DataFrame, key: str, traits: Sequence[str]) -> DataFrame:
    """Return each key's most visited value per trait, ``top_<trait>``, and its share of visits, ``<trait>_share``.

    Visits where the trait is null are excluded from the share.
    """
    counts_df = _aggregate_by_trait(
        visits_df,
        key,
        {trait: F.col(trait) for trait in traits},
        _visits=F.count("_value"),
    )
    agg_exprs = {}
    for trait in traits:
        is_trait = F.col("_trait") == trait
        trait_visits = F.when(is_trait, F.col("_visits"))
        agg_exprs[f"top_{trait}"] = top_label("_value", "_visits", is_trait)
        agg_exprs[f"{trait}_share"] = safe_divide(
            F.max(trait_visits), F.sum(trait_visits)
        )
    return counts_df.groupBy(key).agg(*alias_columns(**agg_exprs))


def basket_statistics(
    df: DataFrame, keys: Sequence[str], basket_col: str, **measures: Column
) -> DataFrame:
    """Compute the number of ``baskets`` per key, and the mean, minimum and maximum basket total of each measure."""
    baskets_df = df.dropna(subset=[basket_col]).groupBy(*keys, basket_col)
    baskets_df = baskets_df.agg(
        *(total(measure).alias(name) for name, measure in measures.items())
    )
    agg_exprs = {"baskets": F.count("*")}
    for name in measures:
        agg_exprs[f"avg_{name}"] = safe_divide(F.sum(name), F.count("*"))
        agg_exprs[f"min_{name}"] = F.min(name)
        agg_exprs[f"max_{name}"] = F.max(name)
    return baskets_df.groupBy(*keys).agg(*alias_columns(**agg_exprs))
