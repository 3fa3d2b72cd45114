"""Recommendations, churn and purchase predictions, inferred attributes, income estimates and interest clusters."""

from clientela.plans.predictions.churn import churn_scores
from clientela.plans.predictions.income import income_estimation
from clientela.plans.predictions.inferred import predicted_attribute_load
from clientela.plans.predictions.propensity import purchase_propensity
from clientela.plans.predictions.purchases import expected_purchase_price

__all__ = [
    "churn_scores",
    "expected_purchase_price",
    "income_estimation",
    "predicted_attribute_load",
    "purchase_propensity",
]
