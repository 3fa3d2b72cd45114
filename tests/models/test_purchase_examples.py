"""Test example generation and scoring for the purchase models, both of which produce many rows per customer."""

from datetime import date

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clientela.models.classifiers import fit_logistic, with_score
from clientela.plans.predictions.propensity import build_propensity_examples
from clientela.sources.workspace import StagingArea
from tests.comparison import get_physical_plan, rows


def test_explodes_customers_by_division_after_all_joins(spark, frame):
    purchases = [
        ("a", "FOOD", date(2025, 5, 21), 5),
        ("a", "TOYS", date(2025, 6, 3), 7),
        ("b", "TOYS", date(2025, 5, 1), 2),
    ]
    lines = frame(
        purchases, "id string, division string, transaction_date date, net int"
    )
    with StagingArea(spark) as staging:
        examples = build_propensity_examples(lines, staging, [date(2025, 5, 31)])
        post_explode_plan, _, _ = get_physical_plan(examples).partition("Generate")
        assert "Exchange" not in post_explode_plan and "Join" not in post_explode_plan
        assert rows(
            examples,
            "id",
            "division",
            "recency",
            "spend",
            "spend_store",
            "days_to_next",
        ) == [
            ("a", "FOOD", 10, 5, 5, None),
            ("a", "TOYS", 365, 0, 5, 3),
            ("b", "FOOD", 365, None, 2, None),
            ("b", "TOYS", 30, 2, 2, None),
        ]


@pytest.mark.parametrize("outcome", ["visits > 3", "false"])
def test_logistic_scores_match_model_without_udfs_or_vector_columns(frame, outcome):
    examples = frame(
        [(n, n % 7, n % 5 or None) for n in range(35)], "id int, visits int, age int"
    )
    model = fit_logistic(examples, ["visits", "age"], F.expr(outcome))
    scored = with_score(model, examples)
    assert scored.columns == [
        *examples.columns,
        "score",
    ] and "UDF" not in get_physical_plan(scored)
    expected = model.transform(examples).select("id", vector_to_array("probability")[1])
    assert dict(scored.select("id", "score").collect()) == pytest.approx(
        dict(expected.collect()), abs=1e-12
    )
