"""A small gradient-boosted tree classifier in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of fixed depth fitted to the gradient of the logistic loss.

    Features are cut into at most ``BINS`` ranges. A tree is an array of
    (feature, bound) per inner node, in level order, and a value per leaf.
    """

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    start: float = 0.0

    def _leaves(self, x: np.ndarray, feature: np.ndarray, bound: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > bound[node])
        return node - (2**self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray, count: np.ndarray | None = None) -> BoostedTrees:
        """Fit on rows ``x`` and labels ``y`` (0 or 1), each of which stands for
        ``count`` equal ones (1 by default)."""
        count = np.ones(len(x)) if count is None else count
        share = np.clip(np.average(y, weights=count) if len(y) else 0.0, 1e-3, 1 - 1e-3)
        self.start, self.fitted = float(np.log(share / (1 - share))), []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS), weights=count, method="inverted_cdf")) for c in x.T] if len(x) else []
        binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T)], 1) if len(x) else x
        score = np.full(len(x), self.start)
        for _ in range(self.trees if len(x) else 0):
            chance = 1 / (1 + np.exp(-score))
            pull, weight = count * (y - chance), count * chance * (1 - chance)
            feature, bound = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            node = np.zeros(len(x), int)
            for at in range(2**self.depth - 1):
                rows = np.flatnonzero(node == at)
                feature[at], split = self._split(binned[rows], pull[rows], weight[rows])
                if split >= 0:
                    bound[at] = cuts[feature[at]][split]
                node[rows] = 2 * at + 1 + (x[rows, feature[at]] > bound[at])
            leaf = node - (2**self.depth - 1)
            total = lambda v: np.bincount(leaf, v, 2**self.depth)
            value = self.rate * total(pull) / (total(weight) + 1)
            self.fitted.append((feature, bound, value))
            score += value[leaf]
        return self

    @staticmethod
    def _split(binned: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
        """Feature and last range of the left side with the largest gain; -1
        where no split gains."""
        best = (1e-6, 0, -1)
        for f in range(binned.shape[1]):
            g, h = (np.cumsum(np.bincount(binned[:, f], v, BINS)) for v in (pull, weight))
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
            at = int(gain[:-1].argmax())
            best = max(best, (float(gain[at]), f, at))
        return best[1], best[2]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 for each row."""
        score = np.full(len(x), self.start)
        for feature, bound, value in self.fitted:
            score += value[self._leaves(x, feature, bound)]
        return 1 / (1 + np.exp(-score))
