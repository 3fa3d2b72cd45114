"""Classifier pipelines with built-in preprocessing. Labels are booleans or class indices."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counts, days and ages are non-negative, so this sentinel lets a tree split missing values into their own branch.
_MISSING_VALUE = -1


def _fit_pipeline(
    classifier: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    sql_template: str,
    label: Column,
) -> PipelineModel:
    """Fit a pipeline that preprocesses each feature with ``sql_template`` and then applies the classifier."""
    if train_df.isEmpty():
        raise ValueError(
            "there are no examples to learn from: the history is too short for these dates"
        )
    feature_exprs = ", ".join(
        f"{sql_template.format(name)} AS _{name}" for name in features
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_{name}" for name in features], outputCol="features"
        ),
        classifier,
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(*features, label.cast("double").alias("label"))
    )


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> PipelineModel:
    """Fit gradient-boosted trees, which handle missing values and feature interactions."""
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, minInstancesPerNode=20, seed=seed
    )
    return _fit_pipeline(
        classifier, train_df, features, f"coalesce({{}}, {_MISSING_VALUE})", label
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a binary logistic regression on log-transformed counts. Its scores can be interpreted as probabilities."""
    classifier = LogisticRegression(
        maxIter=50, regParam=0.001, tol=1e-4, family="binomial"
    )
    return _fit_pipeline(
        classifier, train_df, features, "log1p(greatest({}, 0))", label
    )


def fit_multinomial(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a multinomial logistic regression on log-transformed counts and amounts. Class indices start at 0."""
    classifier = LogisticRegression(
        maxIter=50, regParam=0.01, tol=1e-4, family="multinomial"
    )
    return _fit_pipeline(
        classifier, train_df, features, "log1p(greatest({}, 0))", label
    )


def new_version_path(model_dir: str, name: str) -> str:
    """Return a unique path for a new model version, so that earlier versions are not overwritten."""
    return f"{model_dir}/{name}-{uuid.uuid4().hex}"


def save_model_version(model: MLWritable, model_dir: str, name: str) -> str:
    """Save the model and its preprocessing stages as a new version, and return the path."""
    path = new_version_path(model_dir, name)
    model.save(path)
    return path


def with_score(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``.

    Binary logistic regression is scored with native column expressions, which avoids building three vectors per row.
    """
    preprocessor, assembler, classifier = model.stages
    if (
        isinstance(classifier, LogisticRegressionModel)
        and classifier.getFamily() == "binomial"
    ):
        terms = zip(
            assembler.getInputCols(),
            classifier.coefficients.toArray().tolist(),
            strict=True,
        )
        margin = (
            sum(F.col(feature) * weight for feature, weight in terms)
            + classifier.intercept
        )
        return preprocessor.transform(df).select(
            *df.columns, (1 - 1 / (1 + F.exp(margin))).alias(output_col)
        )
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_predicted_class(
    model: PipelineModel, df: DataFrame, classes: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted class as ``output_col``, with its ``probability``. ``classes`` must be in class index order."""
    predicted_class = F.get(
        F.lit(list(classes)), F.col("prediction").cast("int")
    ).alias(output_col)
    probability = F.array_max(vector_to_array("probability")).alias("probability")
    return model.transform(df).select(*df.columns, predicted_class, probability)


def area_under_roc(
    scored_df: DataFrame, label_col: str, score_col: str = "score"
) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or ``None`` unless both classes are present."""
    if not scored_df.agg(F.min(label_col) != F.max(label_col)).first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    return evaluator.evaluate(
        scored_df.select(score_col, F.col(label_col).cast("double").alias("label"))
    )
