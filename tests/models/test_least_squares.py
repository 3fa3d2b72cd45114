"""Test block-partitioned alternating least squares (ALS) against a dense-matrix reference implementation."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from clientela.models.least_squares import (
    AlsSettings,
    Factors,
    InteractionBlocks,
    compute_block_size,
    factorized,
    initialize_factors,
)
from clientela.sources.workspace import StagingArea, job_folder
from tests.comparison import rows

INTERACTION_SCHEMA = "segment string, customer_no int, product_no int, weight int"
SETTINGS = AlsSettings(factors=6, iterations=2, regularization=0.1, alpha=8.0)


def purchases(num_customers, num_products):
    """Return a weight matrix where the first customer buys every product and every customer buys the first product."""
    rng = np.random.default_rng(num_customers)
    weights = rng.integers(1, 5, (num_customers, num_products)) * (
        rng.random((num_customers, num_products)) < 0.15
    )
    weights[0], weights[:, 0] = 2, 1
    return weights


def to_interaction_rows(segments):
    return [
        (name, *index, int(weight))
        for name, weights in segments.items()
        for index, weight in np.ndenumerate(weights)
        if weight
    ]


def to_factor_matrix(factors, segment):
    return np.array([vector for name, _, vector in factors if name == segment])


def solve_optimal_factors(weights, fixed_factors):
    solutions = []
    for row_weights in weights:
        weighted_factors = fixed_factors.T * (1 + SETTINGS.alpha * row_weights)
        penalty = (
            SETTINGS.regularization
            * np.count_nonzero(row_weights)
            * np.eye(SETTINGS.factors)
        )
        solutions.append(
            np.linalg.solve(
                weighted_factors @ fixed_factors + penalty,
                weighted_factors @ (row_weights > 0),
            )
        )
    return np.array(solutions)


@pytest.mark.parametrize("size", [None, 25])
def test_factors_match_dense_als_regardless_of_block_size(spark, frame, size):
    segments = {
        "wide": purchases(40, 30),
        "under the rank": purchases(3, 4),
        "single": purchases(1, 1),
    }
    interactions = frame(to_interaction_rows(segments), INTERACTION_SCHEMA)
    with job_folder(spark) as job_dir:
        with factorized(interactions, SETTINGS, seed=3, size=size) as factor_dfs:
            actual_customers, actual_products = (
                sorted(df.collect()) for df in factor_dfs
            )
            assert len(list(Path(job_dir).glob("staging-*"))) == 2
        assert not list(Path(job_dir).iterdir())

    initial_factors = sorted(
        initialize_factors(interactions, SETTINGS.factors, seed=3).collect()
    )
    for segment, weights in segments.items():
        customer_factors = to_factor_matrix(initial_factors, segment)
        for _ in range(SETTINGS.iterations):
            product_factors = solve_optimal_factors(weights.T, customer_factors)
            customer_factors = solve_optimal_factors(weights, product_factors)
        assert to_factor_matrix(actual_customers, segment) == pytest.approx(
            customer_factors, abs=1e-4
        )
        assert to_factor_matrix(actual_products, segment) == pytest.approx(
            product_factors, abs=1e-4
        )


def test_step_emits_one_row_per_block_pair_instead_of_per_entity(spark, frame):
    weights = purchases(40, 30)
    interactions = frame(to_interaction_rows({"all": weights}), INTERACTION_SCHEMA)
    block_size = np.count_nonzero(weights) // 2 + 1
    with StagingArea(spark) as staging:
        customer_blocks = InteractionBlocks(
            interactions.toDF("segment", "number", "other", "weight"),
            SETTINGS,
            staging,
            block_size,
        )
        product_blocks = InteractionBlocks(
            interactions.toDF("segment", "other", "number", "weight"),
            SETTINGS,
            staging,
            block_size,
        )
        initial_factors = staging.keep(
            initialize_factors(interactions, SETTINGS.factors, seed=3)
        )
        routed_factors = product_blocks.solve(
            Factors.of(initial_factors),
            staging,
            product_blocks.routes_to(customer_blocks, staging),
        )
        messages = routed_factors.parcels.collect()
        expected = solve_optimal_factors(
            weights.T, to_factor_matrix(sorted(initial_factors.collect()), "all")
        )
    assert routed_factors.rows is None
    assert sorted(message.block for message in messages) == [0, 0, 1, 1]
    for message in messages:
        assert np.frombuffer(message.factors, np.float32) == pytest.approx(
            expected[message.others].ravel(), abs=1e-4
        )


def test_steps_chained_between_checkpoints_match_dense_als(spark, frame, monkeypatch):
    checkpoint_calls = []
    original_keep = StagingArea.keep

    def keep_spy(staging, df, *layout, options=None):
        checkpoint_calls.extend([options] if options else [])
        return original_keep(staging, df, *layout, options=options)

    monkeypatch.setattr(StagingArea, "keep", keep_spy)
    segments = {
        "wide": purchases(40, 30),
        "few": np.ones((3, 30), int),
        "single": purchases(1, 1),
    }
    interactions = frame(to_interaction_rows(segments), INTERACTION_SCHEMA)
    with factorized(
        interactions, replace(SETTINGS, iterations=4), seed=3, size=40
    ) as factor_dfs:
        actual_customers, actual_products = (sorted(df.collect()) for df in factor_dfs)
    assert len(checkpoint_calls) == 4

    initial_factors = sorted(
        initialize_factors(interactions, SETTINGS.factors, seed=3).collect()
    )
    for segment, weights in segments.items():
        customer_factors = to_factor_matrix(initial_factors, segment)
        for _ in range(4):
            product_factors = solve_optimal_factors(weights.T, customer_factors)
            customer_factors = solve_optimal_factors(weights, product_factors)
        assert to_factor_matrix(actual_customers, segment) == pytest.approx(
            customer_factors, abs=1e-4
        )
        assert to_factor_matrix(actual_products, segment) == pytest.approx(
            product_factors, abs=1e-4
        )


def test_block_size_balances_work_across_cores_within_memory_limit():
    assert compute_block_size(interactions=3000, factors=32, cores=8) > 3000
    assert compute_block_size(interactions=160_000, factors=304, cores=8) == 20_000
    assert 10**9 / compute_block_size(interactions=10**9, factors=304, cores=8) > 5000


@pytest.mark.parametrize(
    "setting",
    [{"factors": 0}, {"iterations": 0}, {"regularization": 0.0}, {"alpha": -1.0}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(**setting)
