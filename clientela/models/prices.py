"""Prediction of the price a customer will pay in a category, based on how their past prices differ from the market's.

Prices are long-tailed and evaluated by absolute error, so the model predicts a median rather than a mean: the
category's median price, adjusted by a median regression on the customer's own history.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide
from clientela.operators.joins import skew_join
from clientela.operators.ranking import quantile_cut_points
from clientela.sources.workspace import StagingArea

# Offsets from the category's median price. Customer-level features are shrunk towards 0 when based on few purchases.
PRICE_FEATURES = ("category_gap", "own_gap", "firm_own_gap", "favourite_gap")

_FEW_PURCHASES, _MANY_PURCHASES = 2, 20


def with_price_history(
    df: DataFrame,
    purchases: DataFrame,
    category_col: str,
    cutoffs: Sequence[date],
    horizons: Sequence[int],
    staging: StagingArea,
) -> DataFrame:
    """Add ``PRICE_FEATURES`` and each ``observed_price_<days>`` to rows of ``id``, category and ``cutoff``.

    ``purchases`` has ``id``, the category, ``transaction_date`` and a positive or null ``price``. A null category in
    ``df`` means all categories. Only the observed prices (the mean within each horizon) use data after the cutoff.
    ``median_price``, ``mean_price`` and ``least_price`` are per category, falling back to the overall values for a
    category with no price history.
    """
    group_keys = [category_col, "cutoff"]
    price = F.col("price")
    count = F.col("count")
    rollup_categories = F.array(category_col, F.lit(None).cast("string"))
    exploded = purchases.dropna(subset=["price"]).withColumn(
        category_col, F.explode(rollup_categories)
    )
    exploded = exploded.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    offset = F.datediff("transaction_date", "cutoff")
    horizon_counts = {
        f"count_{days}": F.count_if(offset.between(1, days)) for days in horizons
    }
    price_counts = exploded.filter(offset <= max(horizons)).groupBy(
        "id", *group_keys, "price"
    )
    price_counts = staging.keep(
        price_counts.agg(
            *alias_columns(count=F.count_if(offset <= 0), **horizon_counts)
        )
    )

    def weighted_mean(weight_col: str) -> Column:
        return safe_divide(F.sum(price * F.col(weight_col)), F.sum(weight_col))

    history = price_counts.filter(count > 0)
    stats = history.groupBy(*group_keys).agg(
        *alias_columns(mean_price=weighted_mean("count"), least_price=F.min("price"))
    )
    stats = skew_join(
        stats,
        quantile_cut_points(history, group_keys, "price", 2, weight="count"),
        group_keys,
        nulls_match=True,
    )
    stats_struct = F.struct(
        F.col("cuts")[0].alias("median_price"), "mean_price", "least_price"
    )
    stats = staging.keep(stats.select(*group_keys, stats_struct.alias("level")))
    overall_stats = stats.filter(F.isnull(category_col)).select(
        "cutoff", F.col("level").alias("overall")
    )
    customers = price_counts.groupBy("id", *group_keys).agg(
        *alias_columns(
            bought=F.sum("count"),
            own_price=weighted_mean("count"),
            favourite=F.max(F.struct("count", "price")),
        ),
        *(
            weighted_mean(f"count_{days}").alias(f"observed_price_{days}")
            for days in horizons
        ),
    )
    joined = skew_join(
        skew_join(df, customers, ["id", *group_keys], nulls_match=True),
        stats,
        group_keys,
        nulls_match=True,
    )
    joined = skew_join(joined, overall_stats, ["cutoff"]).withColumn(
        "level", F.coalesce("level", "overall")
    )

    def gap_from_median(price_col: str, credibility: Column | int) -> Column:
        return F.zeroifnull(
            (F.col(price_col) - F.col("level.median_price")) * credibility
        )

    num_purchases = F.col("bought")
    num_repeats = F.greatest(F.col("favourite.count") - 1, F.lit(0))
    features = alias_columns(
        category_gap=gap_from_median("level.mean_price", 1),
        own_gap=gap_from_median(
            "own_price", num_purchases / (num_purchases + _FEW_PURCHASES)
        ),
        firm_own_gap=gap_from_median(
            "own_price", num_purchases / (num_purchases + _MANY_PURCHASES)
        ),
        favourite_gap=gap_from_median(
            "favourite.price", num_repeats / (num_purchases + _FEW_PURCHASES)
        ),
    )
    return joined.select(
        *df.columns,
        "level.*",
        *features,
        *(f"observed_price_{days}" for days in horizons),
    )


def fit_median_regression(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    iterations: int = 8,
    prior_examples: int = 50,
) -> dict[str, float]:
    """Fit the coefficients that minimize absolute error, using iteratively reweighted least squares.

    Each iteration is one aggregation over the materialized examples, and collects only the small normal equations.
    Coefficients are shrunk towards 0 with a pseudo-count of ``prior_examples``, and are 0 if there are no examples.
    """
    examples = examples.select(*features, target.alias("_target")).dropna()
    num_features = len(features)
    count, scale = examples.agg(F.count("*"), F.avg(F.abs("_target"))).first()
    coefficients = dict.fromkeys(features, 0.0)
    for iteration in range(iterations if scale else 0):
        # The error floor decays from the initial mean absolute error, so early iterations approximate ordinary least squares.
        error = F.greatest(
            F.abs(F.col("_target") - linear_combination(coefficients)),
            F.lit(scale / 2**iteration),
        )
        sums = [
            F.expr(f"sum({a} * {b} / _error)")
            for a, b in product(features, [*features, "_target"])
        ]
        equations = np.array(
            examples.withColumn("_error", error).agg(*sums).first()
        ).reshape(num_features, num_features + 1)
        solution = np.linalg.lstsq(
            equations[:, :num_features], equations[:, num_features], rcond=1e-6
        )[0]
        coefficients = dict(zip(features, solution.tolist(), strict=True))
    return {
        name: value * count / (count + prior_examples)
        for name, value in coefficients.items()
    }


def linear_combination(coefficients: Mapping[str, float]) -> Column:
    """Return the sum of the named columns, each multiplied by its coefficient."""
    return sum(F.col(name) * value for name, value in coefficients.items())


def expected_price(coefficients: Mapping[str, float]) -> Column:
    """Return the predicted price for the output of ``with_price_history``, floored at the lowest price paid."""
    return F.greatest(
        F.col("median_price") + linear_combination(coefficients), "least_price"
    )
