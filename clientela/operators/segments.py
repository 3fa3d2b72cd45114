"""Customer segmentation by value, channel, behavior and score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.business import DIGITAL, IN_STORE, OMNICHANNEL
from clientela.functions import ColumnOrName, as_column, alias_columns
from clientela.functions.labels import bucketize, case_when
from clientela.functions.numbers import safe_divide
from clientela.operators.joins import join_totals
from clientela.operators.ranking import quantile_cut_points
from clientela.sources.workspace import materialize

VIP = "CLIENTE VIP"
TOP = "CLIENTE TOP"
REGULAR = "CLIENTE REGULAR"

# Yearly amounts at or above this cap get a tier, but are excluded from the means that set the tier thresholds.
TIER_CAP = 10_000

# The minimum score for each contact priority.
PRIORITY_THRESHOLDS = {0.0: "baja", 0.2: "media", 0.5: "alta"}


def with_value_tier(
    df: DataFrame, amount_col: str, group_by: Sequence[str] = (), cap: float = TIER_CAP
) -> DataFrame:
    """Add ``top_limit``, ``vip_limit`` and ``tier``. The tier is null unless the amount is positive.

    In each group, ``top_limit`` is the mean of the positive amounts below the cap, and ``vip_limit`` is the
    mean of those between ``top_limit`` and the cap. If no amounts qualify, the threshold is null and its tier
    is not assigned. Comparisons use sums and counts rather than means, so rounding cannot change a tier.
    ``df`` is scanned twice to materialize the small threshold table, and once more for the result.
    """
    amount = F.col(amount_col)

    def sum_and_count(name: str, condition: Column) -> list[Column]:
        eligible_amount = F.when(condition & (amount < cap), amount)
        return alias_columns(
            **{
                f"_{name}_sum": F.sum(eligible_amount),
                f"_{name}_count": F.count(eligible_amount),
            }
        )

    def scaled_deviation(name: str) -> Column:
        return amount * F.col(f"_{name}_count") - F.col(f"_{name}_sum")

    with_top = join_totals(
        df, df.groupBy(*group_by).agg(*sum_and_count("top", amount > 0)), group_by
    )
    stats = with_top.groupBy(*group_by, "_top_sum", "_top_count").agg(
        *sum_and_count("vip", scaled_deviation("top") > 0)
    )
    with_stats = join_totals(df, materialize(stats), group_by)
    tier = case_when(
        [
            (scaled_deviation("vip") >= 0, VIP),
            (scaled_deviation("top") >= 0, TOP),
            (amount > 0, REGULAR),
        ]
    )
    thresholds = {
        f"{name}_limit": safe_divide(f"_{name}_sum", f"_{name}_count")
        for name in ("top", "vip")
    }
    return with_stats.select(*df.columns, *alias_columns(**thresholds, tier=tier))


def channel_segment(
    is_active: Column, bought_online: Column, bought_in_store: Column
) -> Column:
    """Classify a customer as omnichannel, digital only or store only. Inactive customers get null."""
    cases = [(bought_online & bought_in_store, OMNICHANNEL), (bought_online, DIGITAL)]
    return F.when(is_active, case_when(cases, IN_STORE))


def member_combinations(
    df: DataFrame, keys: Sequence[str], member_col: str, members: Sequence[str]
) -> DataFrame:
    """Return the ``combination`` of ``members`` present for each key, in the given order, and its ``member_count``."""
    present = F.array_compact(
        F.array(
            *(F.when(F.bool_or(F.col(member_col) == name), name) for name in members)
        )
    )
    return df.groupBy(*keys).agg(
        *alias_columns(
            combination=F.array_join(present, "+"), member_count=F.array_size(present)
        )
    )


def with_quantile_scores(
    df: DataFrame, scores: Mapping[str, str], num_quantiles: int = 5
) -> DataFrame:
    """Add a quantile score column for each ``name: measure`` in ``scores``.

    A score is 1 plus the number of exact, table-wide cut points that the value exceeds, so equal values
    get equal scores. ``df`` is scanned more than once.
    """
    unpivoted = df.unpivot([], list(scores.values()), "measure", "value")
    cuts = quantile_cut_points(unpivoted, ["measure"], "value", num_quantiles)
    cuts_by_measure = cuts.agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cuts")))
    ).scalar()

    def quantile_score(measure: str) -> Column:
        return 1 + F.array_size(
            F.filter(F.col("_cuts")[measure], lambda cut: F.col(measure) > cut)
        )

    score_exprs = {name: quantile_score(measure) for name, measure in scores.items()}
    return (
        df.withColumn("_cuts", cuts_by_measure).withColumns(score_exprs).drop("_cuts")
    )


def trend_direction(
    current: ColumnOrName, prior: ColumnOrName, tolerance_pct: int = 10
) -> Column:
    """Return ``UP`` or ``DOWN`` if the change exceeds ``tolerance_pct`` of ``abs(prior)``, otherwise ``FLAT``."""
    change = (as_column(current) - as_column(prior)) * 100
    tolerance = F.abs(prior) * tolerance_pct
    return case_when(
        [(change > tolerance, "UP"), (-change > tolerance, "DOWN")], "FLAT"
    )


def with_score_priority(
    scores: DataFrame,
    keys: Sequence[str],
    category_col: str,
    priorities: Mapping[float, str] = PRIORITY_THRESHOLDS,
) -> DataFrame:
    """Add ``is_likeliest`` and a ``priority`` based on each key's highest score.

    Expects one ``score`` per key and category.
    """
    score_window = Window.partitionBy(*keys).orderBy(F.desc("score"), category_col)
    return scores.withColumns(
        {
            "is_likeliest": F.row_number().over(score_window) == 1,
            "priority": bucketize(F.first("score").over(score_window), priorities),
        }
    )
