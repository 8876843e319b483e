"""Regression trees over (origin, horizon) samples: the NumPy routines run on each partition.

Only the last feature, the horizon, varies within an origin, so the samples in any tree node are
the cross product of a set of origins and a range of horizons. Routing and histogram building
therefore take one step per origin rather than one per sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np

from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF = -1
TREE_TYPE = (
    "struct<input: array<int>, threshold: array<double>, left: array<int>, "
    "value: array<double>, samples: array<double>>"
)

# Candidate splits lie between a feature's training quantiles at these probabilities. They are
# denser in both tails, where a few samples account for much of the squared error.
_NUM_BINS = 128
SPLIT_PROBABILITIES = np.sin(np.linspace(0, np.pi / 2, _NUM_BINS - 1)) ** 2
_MIN_GAIN = 1e-12
_CACHE_BLOCK_CELLS = 8192
# If at most this many columns fit in a cache block, batching them costs more than it saves.
_FEW_COLUMNS_THRESHOLD = 4


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting with squared-error loss. Depth 6 allows 64 leaves.

    Boosting starts from the mean label. The first tree is scaled by ``first_rate`` (1.0 by default,
    as in MLlib) and every later tree by ``learning_rate``. No tree depends on the total number of
    ``trees``, so a smaller ensemble is a prefix of a larger one.
    """

    trees: int = 600
    depth: int = 6
    learning_rate: float = 0.03
    first_rate: float = 1.0
    column_share: float = 0.8
    min_leaf_samples: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.min_leaf_samples) < 1:
            raise ValueError("trees, depth and min_leaf_samples must be at least 1.")
        if not all(
            0 < x <= 1 for x in (self.learning_rate, self.first_rate, self.column_share)
        ):
            raise ValueError(
                "The rates and column_share must be above 0 and at most 1."
            )

    def rate(self, tree_index: int) -> float:
        """Return the learning rate for the tree at the zero-based ``tree_index``."""
        return self.learning_rate if tree_index else self.first_rate


@dataclass
class Tree:
    """A regression tree stored as parallel lists of node attributes, with the root at index 0.

    The children of node ``n`` are ``left[n]`` and ``left[n] + 1``. A sample goes left if its value
    for feature ``input`` is at most ``threshold``. A leaf's ``value`` already includes the learning
    rate, and ``samples`` holds each node's training sample count.
    """

    input: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    samples: list[float] = field(default_factory=list)

    def add_leaf(self, value: float, samples: float) -> int:
        self.input.append(LEAF)
        self.threshold.append(0.0)
        self.left.append(LEAF)
        self.value.append(float(value))
        self.samples.append(float(samples))
        return len(self.input) - 1

    def leaves(
        self,
        inputs: np.ndarray,
        horizons: np.ndarray,
        origin_subset: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield each leaf reached, with the origin indices and horizon slice routed to it.

        ``inputs[input, origin]`` excludes the last feature, whose values are given in ascending
        order by ``horizons``. If ``origin_subset`` is given, only those origins are routed.
        """
        stack = [
            (
                0,
                np.arange(inputs.shape[1]) if origin_subset is None else origin_subset,
                0,
                len(horizons),
            )
        ]
        while stack:
            node, origins, start, stop = stack.pop()
            if not len(origins) or start >= stop:
                continue
            left = self.left[node]
            threshold = self.threshold[node]
            if left == LEAF:
                yield node, origins, slice(start, stop)
            elif self.input[node] == len(inputs):
                split_index = start + np.count_nonzero(
                    horizons[start:stop] <= threshold
                )
                stack += [
                    (left, origins, start, split_index),
                    (left + 1, origins, split_index, stop),
                ]
            else:
                left_mask = inputs[self.input[node]].take(origins) <= threshold
                stack.append((left, origins[left_mask], start, stop))
                stack.append((left + 1, origins[~left_mask], start, stop))

    def add_to(
        self, predictions: np.ndarray, inputs: np.ndarray, horizons: np.ndarray
    ) -> None:
        """Add the tree's output to ``predictions[origin, horizon]`` in place."""
        for leaf, origins, horizon_slice in self.leaves(inputs, horizons):
            predictions[origins, horizon_slice] += self.value[leaf]

    def in_units_of(self, bin_edges: Sequence[np.ndarray]) -> "Tree":
        """Return a copy with each bin-index threshold replaced by ``bin_edges[input][bin]``."""
        splits = zip(self.input, self.threshold)
        thresholds = [
            0.0 if n == LEAF else float(bin_edges[n][int(split_bin)])
            for n, split_bin in splits
        ]
        return replace(self, threshold=thresholds)


def split_points(quantiles: np.ndarray) -> np.ndarray:
    """Return the midpoints between each feature's distinct ``quantiles``, as ``[input, point]``.

    Zero is always treated as a quantile because missing values are imputed as zero. Unused slots
    are padded with infinity.
    """
    values = np.sort(np.nan_to_num(np.pad(quantiles, [(0, 0), (0, 1)])), axis=1)
    lower, upper = values[:, :-1], values[:, 1:]
    return np.sort(np.where(lower < upper, lower / 2 + upper / 2, np.inf), axis=1)


def bin_inputs(inputs: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Map ``inputs[input, origin]`` to uint8 bin indices: the number of edges below each value."""
    return np.array(
        [edges.searchsorted(row) for edges, row in zip(bin_edges, inputs)], np.uint8
    )


def _scatter_add(
    sums: np.ndarray,
    bins: np.ndarray,
    columns: np.ndarray,
    origins: np.ndarray,
    terms: np.ndarray,
) -> None:
    """Add each origin's term to ``sums[n, bins[columns[n], origin]]``, in cache-sized blocks."""
    block_size = max(1, min(len(columns), _CACHE_BLOCK_CELLS // len(terms)))
    if block_size <= _FEW_COLUMNS_THRESHOLD:
        has_all_origins = len(origins) == bins.shape[1]
        for column_sums, column in zip(sums, columns):
            indices = bins[column] if has_all_origins else bins[column].take(origins)
            np.add.at(column_sums, indices.astype(np.intp), terms)
        return
    tiled_terms = np.tile(terms, block_size)
    offsets = np.arange(block_size)[:, None] * _NUM_BINS
    selected_bins = bins.take(origins, axis=1)[columns]
    for start in range(0, len(columns), block_size):
        block = selected_bins[start : start + block_size]
        indices = (block + offsets[: len(block)]).ravel()
        np.add.at(sums[start:].reshape(-1), indices, tiled_terms[: len(indices)])


@dataclass
class Residuals:
    """A block of training samples: uint8-binned features in ``inputs`` and residuals in
    ``values[origin, horizon]``, which is NaN where there is no sample."""

    inputs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, labels: np.ndarray) -> "Residuals":
        return cls(bins, np.where(np.isfinite(labels), labels, np.nan))

    def subtract(self, tree: Tree, origin_subset: np.ndarray | None = None) -> None:
        for leaf, origins, horizon_slice in self._route(tree, origin_subset):
            self.values[origins, horizon_slice] -= tree.value[leaf]

    def histograms(
        self,
        tree: Tree,
        leaves: Sequence[int],
        columns: np.ndarray,
        pending_trees: Sequence[Tree] = (),
        sums: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return complex histograms indexed by ``[leaf, column, bin]``, added to ``sums`` if given.

        The real part is the sample count and the imaginary part is the residual sum, so both are
        accumulated in one operation. The predictions of ``pending_trees`` are first subtracted from
        a copy of the residuals, only for the origins that reach ``leaves``.
        """
        if sums is None:
            sums = np.zeros((len(leaves), len(columns), _NUM_BINS), dtype=complex)
        routes = [route for route in self._route(tree) if route[0] in leaves]
        residuals = self
        if pending_trees and routes:
            residuals = replace(self, values=self.values.copy())
            origin_subset = np.flatnonzero(
                np.bincount(np.concatenate([route[1] for route in routes]))
            )
            for pending_tree in pending_trees:
                residuals.subtract(pending_tree, origin_subset)
        origin_columns = columns[columns < len(self.inputs)]
        for leaf, origins, horizon_slice in routes:
            values = residuals.values.take(origins, axis=0)[:, horizon_slice].T.copy()
            valid_mask = ~np.isnan(values)
            values[~valid_mask] = 0
            leaf_sums = sums[leaves.index(leaf)]
            _scatter_add(
                leaf_sums,
                self.inputs,
                origin_columns,
                origins,
                _build_histogram_terms(valid_mask, values, axis=0),
            )
            if len(origin_columns) < len(columns):
                leaf_sums[-1, horizon_slice] += _build_histogram_terms(
                    valid_mask, values, axis=1
                )
        return sums

    def _route(
        self, tree: Tree, origin_subset: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, slice]]:
        return tree.leaves(self.inputs, np.arange(self.values.shape[1]), origin_subset)


def _build_histogram_terms(
    valid_mask: np.ndarray, values: np.ndarray, axis: int
) -> np.ndarray:
    terms = valid_mask.sum(axis=axis).astype(complex)
    terms.imag = values.sum(axis=axis)
    return terms


def _mean_from_sums(sums: complex) -> float:
    return sums.imag / max(sums.real, 1)


class TreeGrower:
    """Grows one tree of an ensemble level by level, from histograms aggregated over all samples.

    While ``wanted`` is non-empty, pass the histograms of those leaves over ``columns`` to
    ``advance``. The first tree's values include the mean label. Thresholds are bin indices, and
    each horizon has its own bin.
    """

    def __init__(self, tree_index: int, inputs: int, settings: BoostingConfig) -> None:
        shuffled_columns = np.random.default_rng(
            [settings.seed, tree_index]
        ).permutation(inputs)
        self.columns = np.sort(
            shuffled_columns[: max(1, round(inputs * settings.column_share))]
        )
        self.tree = Tree()
        self.wanted = [self.tree.add_leaf(0, 0)]
        self._settings = settings
        self._number = tree_index
        self._start = 0.0
        self._depth = 0
        self._siblings: dict[int, tuple[int, np.ndarray]] = {}

    def advance(self, histograms: np.ndarray) -> None:
        node_hists = dict(zip(self.wanted, histograms))
        # Histogram subtraction: only the smaller child is aggregated; its sibling is parent - child.
        node_hists |= {
            sibling: parent - node_hists[leaf]
            for leaf, (sibling, parent) in self._siblings.items()
        }
        if self._depth == 0:
            total = node_hists[0][0].sum()
            self._start = _mean_from_sums(total) if self._number == 0 else 0.0
            self.tree = Tree()
            self._add_leaf(total)
        self._depth += 1
        self._siblings = {}
        for node in sorted(node_hists):
            self._split(node, node_hists[node])
        if self._depth == self._settings.depth:
            self._siblings = {}
        self.wanted = list(self._siblings)

    def state(self) -> dict:
        """Return the current training state as plain values that any process can unpickle."""
        mutable_attrs = ("wanted", "_start", "_depth", "_siblings")
        return {"tree": vars(self.tree)} | {
            name: getattr(self, name) for name in mutable_attrs
        }

    def restore(self, state: dict) -> None:
        """Resume from the ``state`` of another grower of the same tree."""
        vars(self).update(state, tree=Tree(**state["tree"]))

    def _add_leaf(self, sums: complex) -> int:
        step = self._settings.rate(self._number) * (_mean_from_sums(sums) - self._start)
        return self.tree.add_leaf(self._start + step, sums.real)

    def _split(self, node: int, histogram: np.ndarray) -> None:
        min_samples = self._settings.min_leaf_samples
        count = self.tree.samples[node]
        if count < 2 * min_samples:
            return
        left_sums = histogram.cumsum(axis=1)
        total = left_sums[0, -1]
        count_product = left_sums.real * (count - left_sums.real)
        count_product[count_product < min_samples * (count - min_samples)] = np.inf
        gain = (
            np.square(left_sums.imag - left_sums.real * (total.imag / count))
            / count_product
        )
        # Compare in float32 so that equal gains tie regardless of summation order.
        column, split_bin = divmod(gain.astype(np.float32).argmax(), _NUM_BINS)
        if not gain[column, split_bin] > _MIN_GAIN:
            return
        left = self._add_leaf(left_sums[column, split_bin])
        right = self._add_leaf(total - left_sums[column, split_bin])
        equivalent_bins = np.flatnonzero(
            left_sums[column].real == self.tree.samples[left]
        )
        self.tree.input[node] = int(self.columns[column])
        self.tree.threshold[node] = int(equivalent_bins[len(equivalent_bins) // 2])
        self.tree.left[node] = left
        smaller, larger = sorted((left, right), key=self.tree.samples.__getitem__)
        self._siblings[smaller] = (larger, histogram)
