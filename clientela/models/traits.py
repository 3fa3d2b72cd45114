"""Inference of undeclared customer traits from behavior, without using a customer's own declared values.

The model is naive Bayes over binary features (the ``sign`` column), such as the departments a customer has bought from.
It consists only of counts, so cross-fitting is cheap: customers are hashed into folds by id, and each fold is scored
with counts from the other folds. A customer's own label therefore cannot leak into their prediction, and all labels can
be used for evaluation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide
from clientela.operators.joins import skew_join
from clientela.operators.ranking import top_label
from clientela.sources.workspace import StagingArea

NUM_FOLDS = 5

# A feature present for every id, so its counts are the class sizes.
BIAS_FEATURE = ""

# Log weights are summed as fixed-point integers, so that row order cannot change a prediction.
_FIXED_POINT_SCALE = 1_000_000


def fold_id() -> Column:
    """Assign a ``fold`` by hashing the row's ``id``."""
    return F.pmod(F.xxhash64("id"), NUM_FOLDS).cast("int").alias("fold")


def infer_classes(
    features: DataFrame,
    labels: DataFrame,
    classes: Mapping[str, Sequence[str]],
    staging: StagingArea,
    doubt: int = 200,
) -> DataFrame:
    """Predict the most likely of each trait's ``classes`` per ``id``, or null if the other folds have no labels for it.

    ``features`` is a materialized table of distinct ``id`` and ``sign`` that includes ``BIAS_FEATURE`` for every id.
    ``labels`` has one row per id and one column per trait. A feature's rate within a class is smoothed towards its
    overall rate with a pseudo-count of ``doubt``, which limits the influence of rare features and small classes.
    """
    class_cols = {
        (trait, value): f"{trait}_{i}"
        for trait in classes
        for i, value in enumerate(classes[trait])
    }
    per_fold = skew_join(features, labels, ["id"], "inner").groupBy("sign", fold_id())
    per_fold = per_fold.agg(
        *(
            F.count_if(F.col(trait) == value).alias(name)
            for (trait, value), name in class_cols.items()
        )
    )
    counts = staging.keep(
        _out_of_fold_sums(per_fold, ["sign"], list(class_cols.values()))
    )
    sizes = counts.filter(F.col("sign") == BIAS_FEATURE).select(
        "fold", F.struct(*class_cols.values()).alias("sizes")
    )

    def log_weight(trait: str, class_col: str) -> Column:
        cols = [class_cols[trait, value] for value in classes[trait]]
        size = F.col("sizes")[class_col]
        base_rate = safe_divide(
            sum(map(F.col, cols)), sum(F.col("sizes")[c] for c in cols)
        )
        lift = safe_divide(
            (F.col(class_col) + doubt * base_rate) / (size + doubt), base_rate
        )
        odds = F.when(F.col("sign") == BIAS_FEATURE, size).otherwise(lift)
        return F.when(
            size > 0, F.round(F.log(odds) * _FIXED_POINT_SCALE).cast("bigint")
        ).alias(class_col)

    def predict_class(trait: str) -> Column:
        scores = {value: F.sum(class_cols[trait, value]) for value in classes[trait]}
        best = F.array_max(
            F.array(
                *(
                    F.struct(*alias_columns(total=scores[value], value=F.lit(value)))
                    for value in scores
                )
            )
        )
        return F.when(best["total"].isNotNull(), best["value"]).alias(trait)

    weights = skew_join(counts, sizes, ["fold"]).select(
        "sign", "fold", *(log_weight(k[0], class_cols[k]) for k in class_cols)
    )
    weighted_features = skew_join(
        features.select("*", fold_id()), weights, ["sign", "fold"]
    )
    return weighted_features.groupBy("id").agg(*map(predict_class, classes))


def out_of_fold_mode(
    labels: DataFrame, trait: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent label in the other folds as ``commonest``, per ``fold`` and ``group_cols``."""
    counts = (
        labels.dropna(subset=[trait, *group_cols])
        .groupBy(*group_cols, trait, fold_id())
        .count()
    )
    counts = _out_of_fold_sums(counts, [*group_cols, trait], ["count"])
    return counts.groupBy("fold", *group_cols).agg(
        top_label(trait, "count").alias("commonest")
    )


def _out_of_fold_sums(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each fold, sum ``columns`` over all other folds."""
    other_folds = F.explode(
        F.array_except(F.lit(list(range(NUM_FOLDS))), F.array("fold"))
    )
    return (
        counts.withColumn("fold", other_folds)
        .groupBy(*keys, "fold")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
