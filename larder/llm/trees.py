"""Small tree models. They are fitted on a bounded matrix and applied to whole batches inside tasks."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per row. A value above a node's threshold goes right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, trees: int, depth: int) -> "Forest":
        """Trees that send every row to their first leaf."""
        nodes = (trees, 2**depth - 1)
        return cls(
            np.zeros(nodes, np.int64),
            np.full(nodes, np.inf),
            np.zeros((trees, 2**depth)),
        )

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Each row's sum of the leaves that it reaches."""
        numbers = np.arange(len(rows))
        sums = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes + 1 + (rows[numbers, features[nodes]] > thresholds[nodes])
                )
            sums += leaves[nodes - len(features)]
        return sums


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
) -> Forest:
    """Gradient-boosted trees whose total is the log-odds of label 1, by Newton steps on feature histograms.

    Features are signs of label 1: no split may favour the smaller values. That keeps a few examples from
    teaching that the lack of a sign is one. Of equally good splits, that on the earlier feature wins.
    """
    forest = Forest.unsplit(trees, depth)
    width = rows.shape[1]
    cuts = np.array([_compute_bin_thresholds(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(points, column) for points, column in zip(cuts, rows.T)]
    )
    cells = bins + np.arange(width) * _NUM_BINS
    numbers = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        chances = 1 / (1 + np.exp(-margins))
        slopes, curvatures = labels - chances, chances * (1 - chances)
        nodes = np.zeros(len(rows), np.int64)
        for count in 2 ** np.arange(depth):
            places = (cells + nodes[:, None] * width * _NUM_BINS).ravel()
            slope, curvature = (
                np.bincount(places, np.repeat(values, width), count * width * _NUM_BINS)
                .reshape(count, width, -1)
                .cumsum(2)
                for values in (slopes, curvatures)
            )
            rest = slope[..., -1:] - slope
            rest_curvature = curvature[..., -1:] - curvature
            left = _newton_step(slope, curvature)
            right = _newton_step(rest, rest_curvature)
            worth = slope * left + rest * right
            gains = (
                ((worth - worth[..., -1:]) * (right > left)).reshape(count, -1).round(6)
            )
            feature, cut = np.divmod(
                np.where(
                    gains.max(1) > _MIN_SPLIT_GAIN, gains.argmax(1), _NUM_BINS - 1
                ),
                _NUM_BINS,
            )
            level = slice(count - 1, 2 * count - 1)
            features[level], thresholds[level] = feature, cuts[feature, cut]
            nodes = 2 * nodes + (bins[numbers, feature[nodes]] > cut[nodes])
        slope, curvature = (
            np.bincount(nodes, values, len(leaves)) for values in (slopes, curvatures)
        )
        leaves[:] = rate * _newton_step(slope, curvature)
        margins += leaves[nodes]
    return forest


def _newton_step(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope / (curvature + _L2_REGULARIZATION)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """``_BINS`` rising thresholds between distinct values. The last is infinite, which means no split."""
    values = np.unique(column)
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) >= _NUM_BINS:
        middles = middles[np.linspace(0, len(middles) - 1, _NUM_BINS - 1).astype(int)]
    return np.pad(middles, (0, _NUM_BINS - len(middles)), constant_values=np.inf)


@dataclass(frozen=True)
class Isotonic:
    """A rising map from scores to the share of label 1 observed at them."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Pool adjacent violators. Without any row, every score maps to 0."""
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        distinct, places = np.unique(scores, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for score, hits, count in zip(
            distinct, np.bincount(places, labels), np.bincount(places)
        ):
            lowest = score
            while pools and pools[-1][2] * count >= hits * pools[-1][3]:
                lowest, _, more_hits, more = pools.pop()
                hits, count = hits + more_hits, count + more
            pools.append((lowest, score, hits, count))
        table = np.array(pools)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares)


def fit_isolation_forest(
    rows: np.ndarray, trees: int = 200, rows_per_tree: int = 64, seed: int = 0
) -> Forest:
    """Randomly split trees whose total is a row's mean path length, as a share of the usual one.

    Anomalies are isolated early, so ``2 ** -total`` is near 1 for them, and small samples keep a whole cluster
    of them from looking normal (Liu, Ting and Zhou, "Isolation Forest", 2008). A feature is picked in proportion
    to its range (Guha et al., 2016), so slight deviations in a nearly constant one count little; features must
    be on comparable scales. With under two rows nothing is unusual, and every total is 1.
    """
    random = np.random.default_rng(seed)
    size = min(rows_per_tree, len(rows))
    depth = max(size - 1, 1).bit_length()
    forest = Forest.unsplit(trees, depth)
    if size < 2:
        forest.leaves.fill(1 / trees)
        return forest

    def grow(tree: int, node: int, level: int, sample: np.ndarray) -> None:
        lows, highs = sample.min(0), sample.max(0)
        reach = np.cumsum(highs - lows)
        if level == depth or not reach[-1]:
            first_leaf = (node + 1 << depth - level) - 2**depth
            forest.leaves[tree, first_leaf] = (
                (level + _average_path_length(len(sample)))
                / _average_path_length(size)
                / trees
            )
            return
        feature = np.searchsorted(reach, random.random() * reach[-1], side="right")
        threshold = min(
            random.uniform(lows[feature], highs[feature]),
            np.nextafter(highs[feature], -np.inf),
        )
        forest.features[tree, node], forest.thresholds[tree, node] = feature, threshold
        right = sample[:, feature] > threshold
        grow(tree, 2 * node + 1, level + 1, sample[~right])
        grow(tree, 2 * node + 2, level + 1, sample[right])

    for number in range(trees):
        grow(number, 0, 0, rows[random.choice(len(rows), size, replace=False)])
    return forest


def _average_path_length(count: int) -> float:
    """The mean depth at which random splits isolate one of so many rows."""
    return (
        2 * (np.log(count - 1) + np.euler_gamma - (count - 1) / count)
        if count > 2
        else count - 1
    )
