"""Tests for tree models and isotonic calibration on synthetic data with known ground truth."""

import numpy as np
import pytest

from larder.llm.trees import Isotonic, fit_boosted_trees, fit_isolation_forest


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 5))
    labels = (
        (features[:, 0] > 0.3) & (features[:, 1] > 0.6) | (features[:, 2] > 0.9)
    ).astype(int)
    margins = fit_boosted_trees(features[:3_000], labels[:3_000]).total(
        features[3_000:]
    )
    assert ((margins > 0) == labels[3_000:]).mean() > 0.97


def test_boosted_trees_enforce_monotonic_constraint():
    features = np.random.default_rng(0).random((500, 1))
    assert (
        len(
            set(
                fit_boosted_trees(features, (features[:, 0] < 0.1).astype(int)).total(
                    features
                )
            )
        )
        == 1
    )


def test_isotonic_pools_violators_and_ties():
    calibration = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([-9, 1, 1.5, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_outliers_have_the_shortest_paths():
    features = np.random.default_rng(0).normal(size=(2_000, 4))
    features[:10] += 6
    path_lengths = fit_isolation_forest(features).total(features)
    assert (
        set(np.argsort(path_lengths)[:10]) == set(range(10))
        and 1 < np.median(path_lengths) < 1.4
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_identical_rows_are_not_outliers(count):
    assert fit_isolation_forest(np.ones((count, 3))).total(
        np.ones((2, 3))
    ) == pytest.approx(1)
