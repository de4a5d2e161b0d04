"""A generalised additive model with pairwise interactions for binary labels.

Each feature has a lookup table over its bins, learned by boosting shallow
trees on one feature after another, round after round. Pairs of features whose
bins explain what is left then get tables of their own. A score is the sum of
the looked-up values.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, RIDGE = 120, 0.15, 2.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + RIDGE)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin for the best tree of up to ``depth`` levels of cuts."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    if depth and len(left_g):
        gains = _gain(left_g, left_w) + _gain(all_g - left_g, all_w - left_w)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(all_g, all_w) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), all_g / (all_w + RIDGE))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best cut of a grid into four quarters, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    quarters = []
    for x in (g, w):
        low, total = x[1:-1, 1:-1], x[-1, -1]
        rows, columns = x[1:-1, -1:], x[-1:, 1:-1]
        quarters.append(np.stack([low, rows - low, columns - low, total - rows - columns + low]))
    gains = _gain(*quarters).sum(0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = quarters[0][:, i, j] / (quarters[1][:, i, j] + RIDGE)
    table = np.empty(gradient.shape)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:] = values[0], values[1]
    table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values[2], values[3]
    return table, float(gains[i, j] - _gain(g[-1, -1], w[-1, -1]))


class AdditiveModel:
    """Lookup tables per feature and per chosen pair of features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        """Fit to one row of ``features`` per 0/1 label; without rows every score is 0.5."""
        count = features.shape[1]
        share = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(features[:, f], share)) if len(features)
                     else np.empty(0) for f in range(count)]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(rate / (1 - rate)))
        if len(labels) and 0 < labels.sum() < len(labels):
            self._boost(self._bins(features), labels)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, f], "right")
                         for f, c in enumerate(self.cuts)])

    def _coarse(self, bins: np.ndarray, f: int) -> np.ndarray:
        return bins[f] * PAIR_BINS // len(self.tables[f])

    def _boost(self, bins: np.ndarray, labels: np.ndarray) -> None:
        total = np.full(len(labels), self.base)
        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                chance = _sigmoid(total)
                gradient = np.bincount(bins[f], labels - chance, len(table))
                weight = np.bincount(bins[f], chance * (1 - chance), len(table))
                step = RATE * _tree(gradient, weight, depth=2)
                table += step
                total += step[bins[f]]
        cells = {(a, b): self._coarse(bins, a) * PAIR_BINS + self._coarse(bins, b)
                 for a, b in combinations(range(len(self.tables)), 2)}

        def quarters(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
            chance = _sigmoid(total)
            grid = [np.bincount(cells[pair], x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
                    for x in (labels - chance, chance * (1 - chance))]
            return _pair_tree(*grid)

        self.pairs = sorted(cells, key=lambda pair: -quarters(pair)[1])[:PAIRS]
        self.pair_tables = [np.zeros(PAIR_BINS ** 2) for _ in self.pairs]
        for _ in range(ROUNDS // 4):
            for pair, table in zip(self.pairs, self.pair_tables, strict=True):
                step = RATE * quarters(pair)[0].ravel()
                table += step
                total += step[cells[pair]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        bins = self._bins(features)
        total = np.full(len(features), self.base)
        for f, table in enumerate(self.tables):
            total += table[bins[f]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self._coarse(bins, a) * PAIR_BINS + self._coarse(bins, b)]
        return _sigmoid(total)
