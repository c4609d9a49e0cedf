"""Piecewise-linear storage/level curves as array expressions.

A curve is ``array<struct<storage: double, level: double>>`` in ascending
order.  ``curve_eval`` maps storage to level and ``curve_inverse`` level to
storage through the same points.  The segment used for ``x`` is the first one
whose right end is at least ``x``, or the last one beyond the final point, so
both ends extrapolate along their outer segment.  A zero-width segment divides
by one instead of zero.

For tables with many rows per curve, :func:`with_curve_lookup` precomputes per
curve the breakpoints and each segment's (x0, y0, slope) once; a lookup is
then one sort of at most 42 numbers, one position and one element access, all
native expressions without lambdas, so they compile with whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segments(xs: Column, ys: Column) -> Column:
    """array<struct<x0, y0, slope>> of the curve's segments (evaluate once per curve)."""
    n = F.size(xs)

    def seg(i: Column) -> Column:
        x0, x1 = F.element_at(xs, i), F.element_at(xs, i + 1)
        y0, y1 = F.element_at(ys, i), F.element_at(ys, i + 1)
        run = F.when(x1 - x0 == 0, F.lit(1.0)).otherwise(x1 - x0)
        return F.struct(x0.alias("x0"), y0.alias("y0"), ((y1 - y0) / run).alias("slope"))

    return F.transform(F.sequence(F.lit(1), n - 1), seg)


def lookup(xs: Column, segs: Column, x: Column) -> Column:
    """Value at ``x`` from breakpoints ``xs`` and precomputed ``segs``; NULL when ``x`` is NULL."""
    below = (F.array_position(F.sort_array(F.concat(xs, F.array(x))), x) - 1).cast("int")
    idx = F.least(F.greatest(below, F.lit(1)), F.size(segs))
    seg = F.element_at(segs, idx)
    return seg["y0"] + (x - seg["x0"]) * seg["slope"]


def interp(xs: Column, ys: Column, x: Column) -> Column:
    """Piecewise-linear value at ``x`` through points (xs, ys), extrapolating at both ends."""
    return lookup(xs, segments(xs, ys), x)


def with_curve_lookup(df: DataFrame, curve: str = "curve") -> DataFrame:
    """Adds forward (storage to level) and inverse breakpoints and segments of ``curve``."""
    c = F.col(curve)
    return (df.withColumn("fwd_x", c["storage"]).withColumn("fwd_seg", segments(c["storage"], c["level"]))
            .withColumn("inv_x", c["level"]).withColumn("inv_seg", segments(c["level"], c["storage"])))


def level_at(storage: Column | str) -> Column:
    """Level at ``storage`` on rows carrying :func:`with_curve_lookup` columns."""
    return lookup(F.col("fwd_x"), F.col("fwd_seg"), _c(storage))


def storage_at(level: Column | str) -> Column:
    """Storage at ``level`` on rows carrying :func:`with_curve_lookup` columns."""
    return lookup(F.col("inv_x"), F.col("inv_seg"), _c(level))


def curve_eval(curve: Column | str, storage: Column | str) -> Column:
    """Level at ``storage`` through ``curve``."""
    c = _c(curve)
    return interp(c["storage"], c["level"], _c(storage))


def curve_inverse(curve: Column | str, level: Column | str) -> Column:
    """Storage at ``level`` through ``curve``."""
    c = _c(curve)
    return interp(c["level"], c["storage"], _c(level))
