"""Test the models on small synthetic datasets with known structure."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from clientela.models.classifiers import area_under_roc
from clientela.models.clusters import cluster_by_category_mix
from clientela.models.history import (
    HISTORY_FEATURES,
    build_history_features,
    training_cutoffs,
)
from tests.comparison import rows

CUTOFF = date(2025, 11, 30)


def test_training_cutoffs_allow_full_label_window():
    assert training_cutoffs(CUTOFF, 90, 2) == [date(2025, 8, 31), date(2025, 7, 31)]
    assert training_cutoffs(CUTOFF, 30, 1) == [date(2025, 10, 31)]


def test_features_do_not_leak_data_after_cutoff(frame):
    offsets = {
        "stops": [-365, -364, -30, 0],
        "goes on": [-365, -364, -30, 0, 5, 9],
        "too late": [0, 91],
    }
    purchases = [
        (customer_id, CUTOFF + timedelta(offset), 10)
        for customer_id, days in offsets.items()
        for offset in days
    ]
    history = build_history_features(
        frame(purchases, "id string, day date, n int"), ["id"], "day", "n", [CUTOFF], 90
    )
    assert rows(history, "id", *HISTORY_FEATURES, "days_to_next") == [
        ("goes on", 0, 364, 30.0, 1, 2, 2, 3, 5),
        ("stops", 0, 364, 30.0, 1, 2, 2, 3, None),
        ("too late", 0, 0, 10.0, 1, 1, 1, 1, None),
    ]


def test_auc_matches_pairwise_comparison(frame):
    rng = random.Random(1)
    scored = [(rng.randrange(10) / 10, rng.random() < 0.4) for _ in range(200)]
    concordance = [
        (a > b) + (a == b) / 2
        for a, label_a in scored
        if label_a
        for b, label_b in scored
        if not label_b
    ]
    examples = frame(scored, "score double, happened boolean")
    assert area_under_roc(examples, "happened") == pytest.approx(
        sum(concordance) / len(concordance)
    )
    assert area_under_roc(examples.filter("happened"), "happened") is None


def test_clusters_by_category_mix_not_total_spend(frame):
    rng = random.Random(3)
    categories = ["food", "toys", "tools"]
    favourites = {customer_id: categories[customer_id % 3] for customer_id in range(60)}
    purchases = [
        (
            customer_id,
            category,
            (customer_id + 1)
            * (rng.randint(20, 30) if category == favourite else rng.randint(0, 3)),
        )
        for customer_id, favourite in favourites.items()
        for category in categories
    ]
    purchases += [(98, None, 50), (99, "food", -5)]
    assignments = cluster_by_category_mix(
        frame(purchases, "id int, kind string, n int"), "id", "kind", "n", clusters=3
    )
    assert rows(assignments, "id", "cluster_interest", "cluster_size") == [
        (*pair, 20) for pair in favourites.items()
    ]
