"""Probability calibration for classifier scores, and calibration error metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.models.classifiers import with_score


@dataclass(frozen=True)
class CalibratedClassifier:
    """A classifier and its calibration curve, both saved under ``path``."""

    path: str
    model: PipelineModel
    curve: IsotonicRegressionModel

    @classmethod
    def of(
        cls, model: PipelineModel, holdout_df: DataFrame, label: Column, path: str
    ) -> Self:
        """Calibrate the model on held-out data, and save the model and curve to the new directory ``path``."""
        model.save(f"{path}/classifier")
        # Reload the model to drop its training summary, which cannot always be serialized and sent to tasks.
        model = PipelineModel.load(f"{path}/classifier")
        curve = fit_calibration(with_score(model, holdout_df), "score", label)
        curve.save(f"{path}/calibration")
        return cls(path, model, curve)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a calibrated classifier saved at ``path`` by any Spark session."""
        return cls(
            path,
            PipelineModel.load(f"{path}/classifier"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def apply(self, df: DataFrame, score_col: str, probability_col: str) -> DataFrame:
        """Add the raw classifier score as ``score_col`` and the calibrated probability as ``probability_col``."""
        return with_calibrated_probability(
            self.curve,
            with_score(self.model, df, score_col),
            score_col,
            probability_col,
        )


def fit_calibration(
    scored_df: DataFrame, score_col: str, label: Column, n_bins: int = 200
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from scores between 0 and 1 to the observed positive rate.

    Spark runs the final step of the fit on a single machine, so examples are first aggregated into ``n_bins`` narrow
    bins. Each bin is smoothed with its mean score as one pseudo-observation, which keeps small bins from being
    calibrated to exactly 0 or 1 by chance.
    """
    weight = F.count("*") + 1
    aggs = alias_columns(
        score=F.avg(score_col),
        share=(F.count_if(label) + F.avg(score_col)) / weight,
        weight=weight,
    )
    binned_df = scored_df.groupBy(_bin_index(score_col, n_bins)).agg(*aggs).coalesce(1)
    return IsotonicRegression(
        featuresCol="score", labelCol="share", weightCol="weight"
    ).fit(binned_df)


def with_calibrated_probability(
    curve: IsotonicRegressionModel, df: DataFrame, score_col: str, output_col: str
) -> DataFrame:
    """Apply the calibration curve to ``score_col`` and add the resulting probability as ``output_col``."""
    return curve.transform(
        df, {curve.featuresCol: score_col, curve.predictionCol: output_col}
    )


def calibration_errors(
    df: DataFrame,
    by: Sequence[str],
    probability_col: str,
    label_col: str,
    n_bins: int = 10,
) -> DataFrame:
    """Compute each group's expected calibration error (ECE) over equal-width bins, as ``<probability_col>_error``."""
    abs_error = F.abs(F.sum(probability_col) - F.count_if(label_col))
    bin_errors = df.groupBy(*by, _bin_index(probability_col, n_bins)).agg(
        *alias_columns(gap=abs_error, size=F.count("*"))
    )
    return bin_errors.groupBy(*by).agg(
        (F.sum("gap") / F.sum("size")).alias(f"{probability_col}_error")
    )


def _bin_index(probability_col: str, n_bins: int) -> Column:
    return F.least(F.floor(F.col(probability_col) * n_bins), F.lit(n_bins - 1))
