import numpy as np

from hydrospark.functions import boosting


def best_split(X, g, edges, min_leaf=20, l2=1.0):
    """Gain of the best split of all rows, from the rows themselves."""
    score = lambda part: g[part].sum() ** 2 / (part.sum() + l2)
    splits = [np.isnan(col) | (col <= edge) for col, ends in zip(X.T, edges) for edge in [-np.inf, *ends]]
    return max(score(left) + score(~left) - score(np.ones(len(g), bool)) for left in splits if min_leaf <= left.sum() <= len(g) - min_leaf)


def test_every_node_takes_its_best_split_and_reads_few_rows(monkeypatch):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(3000, 5)).round(1)
    X[:, 3] = X[:, 0]  # equal columns tie at every split
    X[rng.random(X.shape) < 0.1] = np.nan
    y = np.nan_to_num(X[:, 0]) * 3 + (np.nan_to_num(X[:, 1]) > 1) * 5 + rng.normal(size=3000)
    read = []
    own = boosting.Bins.sum_rows
    monkeypatch.setattr(boosting.Bins, "sum_rows", lambda self, rows, weights: read.append(len(rows)) or own(self, rows, weights))
    model = boosting.fit(X, y, rounds=6, rate=0.5)
    assert sum(read) <= 6 * 3 * 3000 / 2  # at most half of the rows for each level below the first
    edges = boosting.Bins(X, 32).edges
    pred = np.full(3000, model.base)
    for t in range(6):
        g, at = pred - y, {0: np.ones(3000, bool)}
        for node in range(31):
            if node not in at or model.feat[t, node] < 0:
                continue
            rows, col = at[node], X[:, model.feat[t, node]]
            left = rows & (np.isnan(col) | (col <= model.thr[t, node]))
            score = lambda part: g[part].sum() ** 2 / (part.sum() + 1)
            gain = score(left) + score(rows & ~left) - score(rows)
            assert np.isclose(gain, best_split(X[rows], g[rows], edges))
            at |= {int(model.left[t, node]): left, int(model.right[t, node]): rows & ~left}
        for node, rows in at.items():
            if model.feat[t, node] < 0:
                pred[rows] -= 0.5 * g[rows].sum() / (rows.sum() + 1)
    assert np.allclose(model.predict(X), pred)


def test_few_rounds_sum_all_rows_and_models_stay_the_same(monkeypatch):
    rng = np.random.default_rng(6)
    X = rng.normal(size=(9000, 4)).round(1)
    X[:, 3] = X[:, 0]  # equal columns tie at every split
    y = X[:, 0] * 3 + (X[:, 1] > 1) * 5 + rng.normal(size=9000)
    monkeypatch.setattr(boosting, "SUMMED_ANEW", 1)
    every = boosting.fit(X, y, rounds=48)
    monkeypatch.undo()
    summed = []
    own = boosting.Bins.sum_all
    monkeypatch.setattr(boosting.Bins, "sum_all", lambda self, weights=None, rows=None: summed.append(rows is None and weights is not None) or own(self, weights, rows))
    model = boosting.fit(X, y, rounds=48)
    assert sum(summed) == 3
    assert model.to_bytes() == every.to_bytes()
