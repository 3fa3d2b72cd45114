"""Test calibration, median regression and trait inference on synthetic data with known ground truth."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.models.calibration import (
    calibration_errors,
    fit_calibration,
    with_calibrated_probability,
)
from clientela.models.prices import fit_median_regression
from clientela.models.traits import BIAS_FEATURE, infer_classes
from clientela.sources.workspace import StagingArea
from tests.comparison import rows


def test_calibration_corrects_overestimated_probabilities(spark):
    scored = spark.range(80_000).selectExpr(
        "id % 2 AS half", "rand(1) AS score", "rand(200) < score * score AS bought"
    )
    curve = fit_calibration(scored.filter("half = 0"), "score", F.col("bought"))
    held_out = with_calibrated_probability(
        curve, scored.filter("half = 1"), "score", "probability"
    )
    raw_error, calibrated_error = (
        calibration_errors(held_out, [], column, "bought").first()[0]
        for column in ("score", "probability")
    )
    assert raw_error == pytest.approx(1 / 6, abs=0.01) and calibrated_error < 0.015
    assert 0 < min(curve.predictions) and max(curve.predictions) < 1


def test_median_regression_is_robust_to_outliers(frame):
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 4000))
    target = 2 * a - b + 0.1 * noise + 30 * a * (rng.random(4000) < 0.1)
    examples = frame(
        zip(a.tolist(), b.tolist(), target.tolist(), strict=True),
        "a double, b double, y double",
    )
    assert fit_median_regression(examples, ["a", "b"], F.col("y")) == pytest.approx(
        {"a": 2, "b": -1}, abs=0.06
    )
    assert fit_median_regression(examples.limit(0), ["a", "b"], F.col("y")) == {
        "a": 0,
        "b": 0,
    }


def test_infers_traits_without_leaking_own_label(spark, frame):
    rng = random.Random(0)
    classes = {"side": ("left", "right"), "untold": ("x", "y")}
    true_labels = {
        customer_id: rng.choice(classes["side"]) for customer_id in range(1500)
    }
    features = [
        (customer_id, feature)
        for customer_id in true_labels
        for feature in (BIAS_FEATURE, f"only {customer_id}")
    ]
    for customer_id, side in true_labels.items():
        probabilities = {
            f"{label}{n}": 0.5 if label == side else 0.1
            for label in classes["side"]
            for n in range(8)
        }
        features += [
            (customer_id, feature)
            for feature, probability in probabilities.items()
            if rng.random() < probability
        ]

    def predict(labels):
        labels_df = frame(
            [(*row, None) for row in labels.items()],
            "id int, side string, untold string",
        )
        with StagingArea(spark) as staging:
            return rows(
                infer_classes(
                    frame(features, "id int, sign string"),
                    labels_df,
                    classes,
                    staging,
                    doubt=1,
                )
            )

    known_labels = {
        customer_id: side
        for customer_id, side in true_labels.items()
        if customer_id < 1000
    }
    predictions = predict(known_labels)
    assert sum(
        side == true_labels[customer_id] and unlabelled_trait is None
        for customer_id, side, unlabelled_trait in predictions
    ) > 0.9 * len(true_labels)
    assert (
        predict(known_labels | {0: "left"})[0]
        == predict(known_labels | {0: "right"})[0]
        == predictions[0]
    )
