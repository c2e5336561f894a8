"""A generalised additive model with pairwise interactions for yes/no labels.

Each feature is cut into bins. Boosting visits the features in turn; each visit fits a tree
of at most three leaves to one feature's bins and adds a small part of it to that feature's
lookup table. Afterwards the pairs of features that explain most of what remains get tables
of their own in the same way. A score is the sum of the looked-up values, so every part of
it can be read off and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    coarse: int = 1

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.intercept)
        if self.edges and len(features):
            bins = self.bins(features)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for a, b, table in self.pairs:
                total += table[bins[:, a] // self.coarse, bins[:, b] // self.coarse]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _step_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """Leaf values, bin by bin, of a greedy tree with up to two splits."""
    cuts = [0, len(g)]
    for _ in range(2):
        best = (1e-9, None)
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                gs, hs = np.cumsum(g[lo:hi]), np.cumsum(h[lo:hi])
                gain = (_gain(gs[:-1], hs[:-1], ridge) + _gain(gs[-1] - gs[:-1], hs[-1] - hs[:-1], ridge)
                        - _gain(gs[-1], hs[-1], ridge))
                at = int(np.argmax(gain))
                best = max(best, (float(gain[at]), lo + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    sizes = np.diff(cuts)
    return np.repeat(np.add.reduceat(g, cuts[:-1]) / (np.add.reduceat(h, cuts[:-1]) + ridge), sizes)


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best split of a table of bin pairs into four quadrants: its gain and leaf values."""
    gs, hs = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(s):
        low, left, top, all_ = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1], s[-1, -1]
        return low, left - low, top - low, all_ - left - top + low

    gain = sum(_gain(a, b, ridge) for a, b in zip(parts(gs), parts(hs), strict=True))
    x, y = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = np.zeros_like(g)
    for rows in (slice(0, x + 1), slice(x + 1, None)):
        for cols in (slice(0, y + 1), slice(y + 1, None)):
            values[rows, cols] = g[rows, cols].sum() / (h[rows, cols].sum() + ridge)
    return float(gain[x, y]), values


def fit(features: np.ndarray, labels: np.ndarray, *, bins: int = 64, coarse: int = 8, rounds: int = 150,
        pairs: int = 6, rate: float = 0.1, ridge: float = 2.0) -> AdditiveModel:
    """Fit the model; with labels of one kind or none, it scores the smoothed share of label 1."""
    ones, n = float(labels.sum()), len(labels)
    share = (ones + 1) / (n + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), coarse=coarse)
    if ones in (0, n):
        return model
    model.edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = model.bins(features)
    total = np.full(n, model.intercept)

    def rest():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = rest()
            size = len(table)
            step = rate * _step_tree(np.bincount(at[:, k], g, size), np.bincount(at[:, k], h, size), ridge)
            table += step
            total += step[at[:, k]]

    wide = bins // coarse + 1
    cells = {(a, b): (at[:, a] // coarse) * wide + at[:, b] // coarse for a, b in combinations(range(at.shape[1]), 2)}

    def grid(cell, values):
        return np.bincount(cell, values, wide * wide).reshape(wide, wide)

    g, h = rest()
    ranked = sorted(cells, key=lambda ab: -_quadrants(grid(cells[ab], g), grid(cells[ab], h), ridge)[0])
    model.pairs = [(a, b, np.zeros((wide, wide))) for a, b in ranked[:pairs]]
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            g, h = rest()
            step = rate * _quadrants(grid(cells[a, b], g), grid(cells[a, b], h), ridge)[1]
            table += step
            total += step.ravel()[cells[a, b]]
    return model
