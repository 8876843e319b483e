"""Test tree growth and Shapley values against brute-force references on materialized samples."""

import math
from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from hazecast.models.forecaster import RobustScaler, weighted_quartiles
from hazecast.models.shapley import add_contributions
from hazecast.models.trees import (
    LEAF,
    SPLIT_PROBABILITIES,
    BoostingConfig,
    Residuals,
    Tree,
    TreeGrower,
    split_points,
    bin_inputs,
)
from hazecast.operators.quantiles import compute_row_quantiles

SETTINGS = BoostingConfig(trees=1, depth=4, column_share=1, min_leaf_samples=5)


@pytest.fixture(scope="module")
def problem():
    """Return inputs, horizons, partly missing origin-by-horizon labels and flattened samples."""
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(4, 200))
    horizons = np.array([-1.0, 0.0, 1.0])
    labels = (inputs[0] * 3 + inputs[1] * inputs[2])[:, None] + horizons * (
        2 + inputs[0, :, None]
    )
    labels[rng.random(labels.shape) < 0.2] = np.nan
    origin_idx, horizon_idx = np.nonzero(~np.isnan(labels))
    samples = np.vstack([inputs[:, origin_idx], horizons[horizon_idx]])
    return inputs, horizons, labels, samples


def get_split_points(inputs: np.ndarray, horizons: np.ndarray) -> list[np.ndarray]:
    input_thresholds = split_points(compute_row_quantiles(inputs, SPLIT_PROBABILITIES))
    return [*input_thresholds, (horizons[:-1] + horizons[1:]) / 2]


def grow_tree(
    problem: tuple, tree_index: int = 0, settings: BoostingConfig = SETTINGS
) -> Tree:
    inputs, horizons, labels = problem[:3]
    thresholds = get_split_points(inputs, horizons)
    residuals = Residuals.of(bin_inputs(inputs, thresholds), labels)
    grower = TreeGrower(tree_index, len(inputs) + 1, settings)
    while grower.wanted:
        grower.advance(residuals.histograms(grower.tree, grower.wanted, grower.columns))
    return grower.tree.in_units_of(thresholds)


def greedy_fit(
    samples: np.ndarray, labels: np.ndarray, thresholds: list, depth: int
) -> np.ndarray:
    """Return the predictions of a tree fitted by exhaustive greedy search on squared error."""
    left_masks = [
        values <= threshold
        for values, candidates in zip(samples, thresholds)
        for threshold in candidates
        if depth
    ]
    valid_masks = [
        left
        for left in left_masks
        if min(left.sum(), (~left).sum()) >= SETTINGS.min_leaf_samples
    ]
    predictions = np.full(len(labels), labels.mean())
    if valid_masks:
        best_mask = min(
            valid_masks,
            key=lambda left: sum(labels[m].var() * m.sum() for m in (left, ~left)),
        )
        for mask in (best_mask, ~best_mask):
            predictions[mask] = greedy_fit(
                samples[:, mask], labels[mask], thresholds, depth - 1
            )
    return predictions


def test_tree_matches_exhaustive_greedy_search(problem):
    inputs, horizons, labels, samples = problem
    tree = grow_tree(problem)
    predictions = np.zeros(labels.shape)
    has_label = ~np.isnan(labels)
    tree.add_to(predictions, inputs, horizons)
    assert len(inputs) in tree.input
    assert tree.samples[0] == has_label.sum()
    expected = greedy_fit(
        samples, labels[has_label], get_split_points(inputs, horizons), SETTINGS.depth
    )
    np.testing.assert_allclose(predictions[has_label], expected)


def test_trees_apply_shrinkage_and_column_subsampling(problem):
    np.testing.assert_allclose(
        grow_tree(problem, 1).value, np.array(grow_tree(problem, 0).value) * 0.03
    )
    subsample_settings = BoostingConfig(depth=4, column_share=0.4, min_leaf_samples=5)
    for tree_index in range(5):
        sampled_columns = TreeGrower(tree_index, 5, subsample_settings).columns
        assert len(sampled_columns) == 2
        assert set(grow_tree(problem, tree_index, subsample_settings).input) <= {
            LEAF,
            *sampled_columns,
        }


@pytest.mark.parametrize("trees", [5, 600])
@pytest.mark.parametrize("share", [1.0, 0.03])
def test_first_tree_starts_from_label_mean_regardless_of_tree_count(
    problem, trees, share
):
    mean = np.nanmean(problem[2])
    first_tree = grow_tree(
        problem, settings=replace(SETTINGS, trees=trees, first_rate=share)
    )
    np.testing.assert_allclose(
        first_tree.value, mean + share * (grow_tree(problem).value - mean)
    )


@pytest.mark.parametrize(
    "values",
    [(70, 500), (0.001, 0.02), (1000.001, 1000.002), (-np.inf, -1e200), (3, np.inf)],
)
def test_tree_separates_two_groups_at_any_scale(values):
    inputs = np.repeat([values], 30, axis=1).astype(float)
    labels = np.repeat([[10.0], [300.0]], 30, axis=0)
    predictions = np.zeros_like(labels)
    horizons = np.zeros(1)
    grow_tree((inputs, horizons, labels)).add_to(predictions, inputs, horizons)
    np.testing.assert_allclose(predictions, labels)


def test_constant_or_infinite_labels_produce_single_leaf():
    inputs = np.random.default_rng(4).normal(size=(2, 50))
    horizons = np.zeros(1)
    constant_tree = grow_tree((inputs, horizons, np.full((50, 1), 0.1)))
    assert (constant_tree.input, constant_tree.value) == ([LEAF], [pytest.approx(0.1)])
    assert grow_tree((inputs, horizons, np.full((50, 1), np.inf))).value == [0]


def expected_output(
    tree: Tree, sample: np.ndarray, known: set[int], node: int = 0
) -> float:
    left = tree.left[node]
    split_feature = tree.input[node]
    if left == LEAF:
        return tree.value[node]
    if split_feature in known:
        child = left + int(sample[split_feature] > tree.threshold[node])
        return expected_output(tree, sample, known, child)
    outputs = [
        expected_output(tree, sample, known, child) for child in (left, left + 1)
    ]
    return np.average(outputs, weights=tree.samples[left : left + 2])


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_shapley_values_match_sum_over_all_coalitions(problem, depth):
    settings = BoostingConfig(depth=depth, column_share=1, min_leaf_samples=3)
    tree = grow_tree(problem, settings=settings)
    samples = problem[3][:, ::97]
    contributions = np.zeros_like(samples)
    base_value = add_contributions(tree, samples, contributions)
    assert base_value == pytest.approx(np.nanmean(problem[2]))
    num_features = len(samples)
    for sample_idx, sample in enumerate(samples.T):
        value_fn = partial(expected_output, tree, sample)
        for feature in range(num_features):
            other_features = [
                other for other in range(num_features) if other != feature
            ]
            expected = sum(
                (value_fn({*coalition, feature}) - value_fn({*coalition}))
                / (num_features * math.comb(num_features - 1, size))
                for size in range(num_features)
                for coalition in combinations(other_features, size)
            )
            assert contributions[feature, sample_idx] == pytest.approx(
                expected, abs=1e-9
            )


def test_scaler_uses_unit_scale_for_sparse_and_empty_columns():
    values = np.array([[1, 2, 3, 4, *[np.nan] * 4], [0] * 7 + [9], [np.nan] * 8])
    (counts,), (quartiles,) = weighted_quartiles(values, [np.ones(8, dtype=int)])
    scaler = RobustScaler.from_quartiles(["spread", "rare", "empty"], counts, quartiles)
    assert (scaler.n.tolist(), scaler.center.tolist()) == ([4, 8, 0], [2.5, 0, 0])
    assert scaler.scale.tolist() == [1.5, 1, 1]
