"""A compact histogram gradient-boosted regression tree for grouped model fitting.

Used inside one grouped pandas task per model (one site and horizon), so its
input is one site's training rows for a few years.  Squared loss, depth-wise
trees on quantile-binned features; a missing value always follows the left
branch, so features may hold NaN.  Fitting is deterministic: bins come from
quantiles and ties in split gain go to the lowest feature and bin, so the
``seed`` only names the configuration.

A fitted model serialises to bytes (a small header plus float64 arrays) so it
can be stored as one row of a model table.
"""

from __future__ import annotations

import io

import numpy as np


class Booster:
    def __init__(self, base: float, feat: np.ndarray, thr: np.ndarray, left: np.ndarray, right: np.ndarray,
                 value: np.ndarray, depth: int):
        self.base = base
        self.feat = feat      # (trees, nodes) feature index, -1 for a leaf
        self.thr = thr        # (trees, nodes) go left when x <= thr or x is NaN
        self.left = left
        self.right = right
        self.value = value    # (trees, nodes) leaf value, learning rate applied
        self.depth = depth

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        out = np.full(len(X), self.base)
        columns = np.ascontiguousarray(np.where(np.isnan(X), -np.inf, X).T)
        for feat, thr, left, right, value in zip(self.feat, self.thr, self.left, self.right, self.value, strict=True):
            # Each node passes its rows on, so a row is looked at once per level.
            waiting = [(0, np.arange(len(X)))]
            while waiting:
                node, rows = waiting.pop()
                if feat[node] < 0:
                    out[rows] += value[node]
                    continue
                goes_left = columns[feat[node]].take(rows) <= thr[node]
                waiting += (left[node], rows[goes_left]), (right[node], rows[~goes_left])
        return out

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, base=np.array([self.base]), feat=self.feat, thr=self.thr, left=self.left,
                 right=self.right, value=self.value, depth=np.array([self.depth]))
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Booster":
        z = np.load(io.BytesIO(data))
        return cls(float(z["base"][0]), z["feat"], z["thr"], z["left"], z["right"], z["value"], int(z["depth"][0]))


# From this many rows on, summing two features at a time costs less than all features of each row.
MANY_ROWS = 3000
# A round changes a row's error by the value of its leaf, so the sums of all rows follow from the rows in each leaf.
# Every so many rounds they are taken anew, before rounding errors add up.
SUMMED_ANEW = 16


def _bin_edges(col: np.ndarray, max_bins: int) -> np.ndarray:
    v = col[~np.isnan(col)]
    if v.size == 0:
        return np.array([], dtype=float)
    qs = np.quantile(v, np.linspace(0, 1, max_bins + 1)[1:-1])
    return np.unique(qs)


class Bins:
    """Quantile bins of the rows of ``X``: per feature, bin 0 holds missing values and the others follow its edges."""

    def __init__(self, X: np.ndarray, max_bins: int):
        self.edges = [_bin_edges(col, max_bins) for col in X.T]
        self.sizes = np.array([len(e) + 2 for e in self.edges])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.total = int(self.sizes.sum())
        self.codes = np.array([np.where(np.isnan(col), 0, np.searchsorted(e, col, side="left") + 1)
                               for e, col in zip(self.edges, X.T, strict=True)]).reshape(len(self.edges), len(X))
        # Flat bin index per (row, feature): one bincount over some rows covers every feature.
        self.flat = np.ascontiguousarray((self.codes + self.first[:, None]).T.astype(np.min_scalar_type(self.total)))
        # Over all rows, one bincount covers two features: its table has the bins of each as margins.
        self.pairs = []
        for j in range(0, len(self.codes), 2):
            a, b = self.codes[j], self.codes[j + 1] if j + 1 < len(self.codes) else 0
            shape = self.sizes[j], self.sizes[j + 1] if j + 1 < len(self.codes) else 1
            self.pairs.append(((a * shape[1] + b).astype(np.min_scalar_type(int(shape[0] * shape[1]))), shape))
        self.codes = self.codes.astype(np.min_scalar_type(max_bins + 1))
        self.of_feature = np.repeat(np.arange(len(self.edges)), self.sizes)
        self.inner = np.ones(self.total, dtype=bool)
        self.inner[self.first + self.sizes - 1] = False

    def sum_all(self, weights: np.ndarray | None = None, rows: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``weights`` (or number of rows) per bin, over all rows or many."""
        tables = [np.bincount(pair if rows is None else pair.take(rows), weights, shape[0] * shape[1]).reshape(shape) for pair, shape in self.pairs]
        return np.concatenate([table.sum(axis) for table in tables for axis in (1, 0)])[: self.total]

    def sum_rows(self, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of ``weights`` and number of rows per bin, for some rows.

        Every feature is summed in the order of the rows, so features that part the rows alike have equal sums.
        """
        places = self.flat.take(rows, axis=0).ravel().astype(np.intp)
        return np.bincount(places, np.repeat(weights, len(self.edges)), self.total), np.bincount(places, minlength=self.total)

    def count_rows(self, rows: np.ndarray) -> np.ndarray:
        """Number of rows per bin, for some rows."""
        return self.sum_all(None, rows) if len(rows) > MANY_ROWS else np.bincount(self.flat.take(rows, axis=0).ravel(), minlength=self.total)

    def gains(self, sums: np.ndarray, counts: np.ndarray, total: np.ndarray, n: np.ndarray, min_leaf: int, l2: float) -> np.ndarray:
        """Gain of splitting each node (a row of ``sums`` and ``counts``) after each bin."""
        # Cumulative sums restart at each feature's first bin.
        start = self.first[self.of_feature]
        left, left_n = (np.concatenate([np.zeros((len(h), 1)), np.cumsum(h, axis=1)], axis=1) for h in (sums, counts))
        left, left_n = left[:, 1:] - left[:, start], left_n[:, 1:] - left_n[:, start]
        right_n = n - left_n
        gain = left ** 2 / (left_n + l2) + (total - left) ** 2 / (right_n + l2) - total ** 2 / (n + l2)
        return np.where((left_n >= min_leaf) & (right_n >= min_leaf) & self.inner, gain, -np.inf)


def fit(X: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.05, depth: int = 4,
        min_leaf: int = 20, max_bins: int = 32, l2: float = 1.0, seed: int = 0) -> Booster:
    """Fit a squared-loss boosted tree ensemble; NaN features are allowed.

    Of two new nodes only the smaller one's rows are summed; the other's sums
    are what is left of their parent's.
    """
    del seed
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(X)
    bins = Bins(X, max_bins)
    nodes = 2 ** (depth + 1) - 1
    feat = np.full((rounds, nodes), -1, dtype=np.int64)
    thr = np.zeros((rounds, nodes))
    left = np.zeros((rounds, nodes), dtype=np.int64)
    right = np.zeros((rounds, nodes), dtype=np.int64)
    value = np.zeros((rounds, nodes))
    base = float(y.mean()) if n else 0.0
    pred = np.full(n, base)
    all_counts = bins.sum_all()
    for t in range(rounds):
        g = pred - y
        # Differences of sums carry rounding errors; gains closer than this are compared on sums of the node's own rows.
        close = 1e-11 * (g @ g)
        # The larger part of a split node keeps its label, so that only the smaller part's rows are written.
        label = np.zeros(n, dtype=np.uint8 if depth < 8 else np.int64)
        node_of_label, counts_of_label = [0], [all_counts]
        all_sums = bins.sum_all(g) if t % SUMMED_ANEW == 0 else all_sums + change
        frontier = [(0, n, all_sums, all_counts)] if n >= 2 * min_leaf else []
        for level in range(depth):
            if not frontier:
                break
            sizes = np.array([[size] for _, size, _, _ in frontier])
            sums = np.array([s for _, _, s, _ in frontier])
            gains = bins.gains(sums, np.array([c for *_, c in frontier]), sums[:, : bins.sizes[0]].sum(axis=1, keepdims=True), sizes, min_leaf, l2)
            tops = gains.max(axis=1)
            near = gains >= (tops - close)[:, None]
            firsts, lasts = near.argmax(axis=1), bins.total - 1 - near[:, ::-1].argmax(axis=1)
            unsure = (bins.of_feature[firsts] != bins.of_feature[lasts]) | (tops <= close)
            following = []
            for (mark, size, node_sums, counts), gain, top, check in zip(frontier, gains, tops, unsure, strict=True):
                if top == -np.inf:
                    continue
                if check:
                    rows = np.flatnonzero(label == mark)
                    own = g.take(rows)
                    gain = bins.gains(bins.sum_rows(rows, own)[0][None], counts[None], own.sum(), size, min_leaf, l2)[0]
                best = int(np.argmax(gain))
                if not gain[best] > 1e-12:
                    continue
                j = int(bins.of_feature[best])
                k = best - int(bins.first[j])
                node, next_id = node_of_label[mark], 2 * len(node_of_label) - 1
                feat[t, node] = j
                # bins 0..k go left; bin k holds values <= edges[k-1] (bin 0 is missing)
                thr[t, node] = bins.edges[j][k - 1] if k >= 1 else -np.inf
                left[t, node], right[t, node] = next_id, next_id + 1
                n_left = int(counts[bins.first[j] : best + 1].sum())
                few_left = n_left <= size - n_left
                few = np.flatnonzero((label == mark) & ((bins.codes[j] <= k) == few_left))
                new = len(node_of_label)
                label[few] = new
                node_of_label.append(next_id if few_left else next_id + 1)
                node_of_label[mark] = next_id + 1 if few_left else next_id
                if level + 1 == depth:
                    few_counts = bins.count_rows(few)
                elif len(few) > MANY_ROWS:
                    few_sums, few_counts = bins.sum_all(g.take(few), few), bins.count_rows(few)
                else:
                    few_sums, few_counts = bins.sum_rows(few, g.take(few))
                rest = counts - few_counts
                counts_of_label[mark] = rest
                counts_of_label.append(few_counts)
                if level + 1 < depth:
                    parts = [(new, len(few), few_sums, few_counts), (mark, size - len(few), np.where(rest > 0, node_sums - few_sums, 0.0), rest)]
                    following += [part for part in (parts if few_left else parts[::-1]) if part[1] >= 2 * min_leaf]
            frontier = following
        sums = np.bincount(label, weights=g, minlength=len(node_of_label))
        counts = np.bincount(label, minlength=len(node_of_label))
        leaf = -rate * sums / (counts + l2)
        value[t, node_of_label] = leaf
        pred += leaf.take(label)
        change = leaf @ np.array(counts_of_label, dtype=float)
    return Booster(base, feat, thr, left, right, value, depth)
