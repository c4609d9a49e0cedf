"""Small numeric helpers for rank statistics and moving sums, used inside grouped tasks.

Each group handed to these functions is one annual series (one value per
year) or one site's hours, so its size is bounded by the calendar, not by the
data volume.  Spark has no such distributions, hence these helpers.

* Kendall tau-b with a two-sided p: the exact null distribution of the number
  of discordant pairs when neither side has ties and n <= 33, otherwise the
  normal approximation with the tie-corrected variance (no continuity
  correction).
* Student's t distribution for whole degrees of freedom, for Spearman's p.
* Sums over long frames, which a window adds up again for every row.
"""

from __future__ import annotations

import math

import numpy as np

EXACT_MAX_N = 33


def _tie_counts(v: np.ndarray) -> np.ndarray:
    _, counts = np.unique(v, return_counts=True)
    return counts[counts > 1].astype(float)


def _pair_signs(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """(concordant, discordant) pair counts; the arrays are one short annual series."""
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    s = np.triu(dx * dy, k=1)
    return int((s > 0).sum()), int((s < 0).sum())


def permutations_with_at_most(n: int, c: int) -> int:
    """Number of permutations of n items with at most c inversions (Mahonian numbers)."""
    row = [1]
    for m in range(2, n + 1):
        width = min(len(row) + m - 1, c + 1)
        new = [0] * width
        for k in range(width):
            lo = max(0, k - (m - 1))
            new[k] = sum(row[lo:min(k, len(row) - 1) + 1])
        row = new
    return sum(row[: c + 1])


def kendall_tau_b(x, y) -> tuple[float | None, float | None]:
    """Kendall tau-b and its two-sided p-value; (None, None) when undefined."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n < 2:
        return None, None
    con, dis = _pair_signs(x, y)
    tot = n * (n - 1) / 2
    tx, ty = _tie_counts(x), _tie_counts(y)
    xtie = float((tx * (tx - 1) / 2).sum())
    ytie = float((ty * (ty - 1) / 2).sum())
    denom = math.sqrt((tot - xtie) * (tot - ytie))
    if denom == 0:
        return None, None
    tau = (con - dis) / denom
    if xtie == 0 and ytie == 0 and n <= EXACT_MAX_N:
        return tau, min(1.0, 2.0 * permutations_with_at_most(n, min(con, dis)) / math.factorial(n))
    variance = _null_variance(n, tx, ty)
    return tau, math.erfc(abs(con - dis) / math.sqrt(2 * variance)) if variance > 0 else None


def _null_variance(n: int, tx: np.ndarray, ty: np.ndarray) -> float:
    """Variance of concordant minus discordant pairs without association, given the sizes of the ties (Kendall 1970)."""
    def untied(sizes) -> float:
        return float((sizes * (sizes - 1) * (2 * sizes + 5)).sum())

    def runs(sizes, length: int) -> float:
        return float(np.prod([sizes - k for k in range(length)], axis=0).sum())

    everything = np.array([float(n)])
    both = sum(runs(tx, k) * runs(ty, k) / (divisor * runs(everything, k)) for k, divisor in ((2, 2), (3, 9)) if n >= k)
    return (untied(everything) - untied(tx) - untied(ty)) / 18 + both


def theil_sen(x, y) -> float | None:
    """Median of pairwise slopes over pairs with x1 < x2."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    i, j = np.triu_indices(len(x), k=1)
    keep = x[j] != x[i]
    if not keep.any():
        return None
    lo = np.minimum(i, j)
    hi = np.maximum(i, j)
    dx = x[hi] - x[lo]
    dy = y[hi] - y[lo]
    slopes = (dy / dx)[keep]
    return float(np.median(slopes))


def student_t_two_sided(t: float, df: int) -> float:
    """Two-sided p-value of Student's t with a whole number ``df`` of degrees of freedom.

    The finite sums in powers of cos(atan(t / sqrt(df))), one for odd and one
    for even ``df`` (Abramowitz and Stegun 26.7.3 and 26.7.4).
    """
    angle = math.atan(abs(t) / math.sqrt(df))
    odd = df % 2
    term, total = (math.cos(angle) if odd else 1.0), 0.0
    for k in range(1 + odd, df, 2):
        total += term
        term *= math.cos(angle) ** 2 * k / (k + 1)
    inside = math.sin(angle) * total
    return max(0.0, 1.0 - (2 / math.pi * (angle + inside) if odd else inside))


def spearman_p(rho: float, n: int) -> float | None:
    """Two-sided p of a Spearman rho from n pairs, via Student's t on n - 2 degrees of freedom."""
    if rho is None or n is None or n < 3 or (isinstance(rho, float) and math.isnan(rho)):
        return None
    if abs(rho) >= 1:
        return 0.0
    df = n - 2
    t = rho * math.sqrt(df / (1 - rho * rho))
    return student_t_two_sided(t, df)


def moving_sum(values: np.ndarray, known: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the known values from ``first`` to ``last`` places after each one, and where there is none.

    Values are added from the first place to the last, as a window over rows does, so the sums are the same to the last digit.
    """
    n = len(values)
    values = np.where(known, values, 0.0)
    sums = np.zeros(n)
    for step in range(max(first, 1 - n), min(last, n - 1) + 1):
        sums[max(0, -step) : n - max(0, step)] += values[max(0, step) : n + min(0, step)]
    before = np.concatenate([[0], np.cumsum(known)])
    places = np.arange(n)
    return sums, before[np.clip(places + last + 1, 0, n)] == before[np.clip(places + first, 0, n)]
