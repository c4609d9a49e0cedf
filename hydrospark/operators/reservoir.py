"""Reservoir state, release advice and flood alerts for every site-hour.

Each site-hour is assessed independently with native array expressions:
the 12-hour inflow path is ``transform(sequence(1, 12))``, cumulative inflow is
a prefix sum over that path, the projected levels go through the storage
curve with ``filter``/``element_at``, and the minimum safe release has a closed
form (a maximum over the 12 prefix sums), so no solver or loop runs per row.
Thresholds and curves are one row per site; Spark's size-checked join
selection broadcasts them.

Units: flow m³/s, storage million m³, level m.  One m³/s held for an hour is
``C = 0.0036`` million m³.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions import in_flood_season, interp
from hydrospark.session import ship_package

# Million m³ per (m³/s · hour).
C = 0.0036
HORIZON = 12
FORECAST_HOURS = (3, 6, 9, 12)
CURVE_BINS = 40
STATUS_ORDER = {"danger": 0, "warn": 1, "ok": 2}


def fit_storage_curves(pairs: DataFrame, bins: int = CURVE_BINS, min_pairs: int = 500,
                       extend: float = 1.35) -> DataFrame:
    """Per site: ascending (storage, level) curve of binned medians plus one extrapolated point.

    ``pairs`` holds (damcode, storage, level_m).  Bin edges are exact storage
    quantiles at 0, 1/bins, ..., 1 with duplicates dropped; bins are
    right-closed, the first also holding the minimum (so ties never split, as
    ``ntile`` would).  Levels become a running maximum in storage order.
    """
    pos = pairs.where((F.col("storage") > 0) & (F.col("level_m") > 0)).select("damcode", "storage", "level_m")
    probs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    edges = pos.groupBy("damcode").agg(
        F.count("*").alias("n"), F.array_distinct(F.percentile("storage", probs)).alias("edges")
    ).where(F.col("n") >= min_pairs).select("damcode", "edges")
    binned = pos.join(edges, "damcode").withColumn(
        "bin", F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e < F.col("storage")))))
    medians = binned.groupBy("damcode", "bin").agg(
        F.percentile("storage", F.lit(0.5)).alias("s"), F.percentile("level_m", F.lit(0.5)).alias("l"))
    pts = medians.groupBy("damcode").agg(F.array_sort(F.collect_list(F.struct("s", "l"))).alias("p"))
    run = F.transform("p", lambda x, i: F.struct(
        x["s"].alias("s"), F.array_max(F.transform(F.slice("p", 1, i + 1), lambda y: y["l"])).alias("l")))
    pts = pts.withColumn("p", run).where(F.size("p") >= 4)
    last = F.element_at("p", -1)
    fourth = F.element_at("p", -4)
    slope = (last["l"] - fourth["l"]) / F.greatest(last["s"] - fourth["s"], F.lit(1e-6))
    s_ext = last["s"] * extend
    ext = F.struct(s_ext.alias("s"), (last["l"] + slope * (s_ext - last["s"])).alias("l"))
    full = F.concat("p", F.array(ext))
    curve = F.transform(full, lambda x: F.struct(F.round(x["s"], 3).alias("storage"),
                                                 F.round(x["l"], 3).alias("level")))
    return pts.select("damcode", F.size(full).alias("points"), curve.alias("curve"))


def curve_pairs(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """(damcode, storage, level_m) pooled from the banded hourly grid and the daily table."""
    return hourly.select("damcode", "storage", "level_m").unionByName(daily.select("damcode", "storage", "level_m"))


def site_thresholds(sites: DataFrame, hourly: DataFrame, daily: DataFrame, curves: DataFrame,
                    level_margin: float = 0.5) -> DataFrame:
    """Assessable sites with their design, seasonal and normal levels, low level, omax and curve.

    ``sites`` is the site dimension with a ``has_spec`` flag.  A site is kept
    with a specification, a curve, a design level and an hourly p95 level at
    most ``level_margin`` above it.
    """
    hstats = hourly.groupBy("damcode").agg(
        F.percentile("level_m", F.lit(0.95)).alias("lv95"), F.max("outflow").alias("omax_h"))
    dstats = daily.groupBy("damcode").agg(F.max("outflow").alias("omax_d"))
    j = (sites.where(F.col("has_spec") & F.col("plan").isNotNull())
         .join(curves, "damcode").join(hstats, "damcode").join(dstats, "damcode", "left")
         .where(F.col("lv95") <= F.col("plan") + level_margin))
    low = F.when(F.col("low").isNull() | (F.col("low") == 0), F.element_at("curve", 1)["level"]).otherwise(F.col("low"))
    j = j.withColumn("low", low)

    def above(c: str) -> Column:
        return F.when(F.col(c) > F.col("low"), F.col(c))

    return j.select(
        "damcode", "name", "river", "kind", "plan", above("limit_level").alias("limit_level"),
        above("normal").alias("normal"), "crest", "low", "capacity",
        F.greatest("omax_h", "omax_d").alias("omax"), "basin_km2", "curve")


def guide_level(ts: Column, limit: Column, normal: Column, plan: Column, low: Column) -> Column:
    """struct(level, name) of the guide level in force at ``ts``.

    The first candidate above the low level and not above the design level
    counts; the flood-season limit is a candidate only in that season.
    """
    candidates = F.array(F.struct(F.when(in_flood_season(ts), limit).alias("level"), F.lit("limit").alias("name")),
                         F.struct(normal.alias("level"), F.lit("normal").alias("name")))
    fitting = F.filter(candidates, lambda one: (one["level"] > low) & (one["level"] <= plan))
    return F.coalesce(F.get(fitting, F.lit(0)), F.struct(plan.alias("level"), F.lit("plan").alias("name")))


def seasonal_threshold(ts: Column, limit: Column, normal: Column, plan: Column) -> Column:
    """Flood-season limit when set, else normal, else design level, with no bounds check."""
    return F.when(in_flood_season(ts) & limit.isNotNull(), limit).when(normal.isNotNull(), normal).otherwise(plan)


def stand_in_forecasts(s3: Column, s3_d3: Column) -> list[Column]:
    """Damped-trend forecasts ``max(0, s3 + h/6 * s3_d3)`` at 3, 6, 9 and 12 hours."""
    return [F.when(s3.isNotNull() & s3_d3.isNotNull(), F.greatest(F.lit(0.0), s3 + (h / 6.0) * s3_d3))
            for h in FORECAST_HOURS]


def inflow_path(i0: Column, p: list[Column]) -> Column:
    """Twelve hourly inflows, linear through (0, I0), (3, P3), (6, P6), (9, P9), (12, P12).

    Each hour is a fixed blend of two knots, so the path is twelve plain
    expressions (no array lambda).
    """
    knots = [i0, *p]
    ok = i0.isNotNull()
    for c in p:
        ok = ok & c.isNotNull()
    steps = []
    for k in range(1, HORIZON + 1):
        j = (k + 2) // 3
        frac = (k - 3 * (j - 1)) / 3.0
        steps.append(knots[j - 1] + (knots[j] - knots[j - 1]) * frac)
    return F.when(ok, F.array(*steps))


def with_curve_arrays(df: DataFrame) -> DataFrame:
    """Adds the curve's storages ``cs`` and levels ``cl`` as plain arrays."""
    return df.withColumn("cs", F.col("curve")["storage"]).withColumn("cl", F.col("curve")["level"])


ASSESS_SCHEMA = (
    "off double, levels array<double>, max_level double, to_plan int, to_guide int, status string, "
    "q double, out double, volume_m3 double, enough boolean, over_capacity boolean, advice string, "
    "q_drain double, drain_over_capacity boolean"
)


def _interp_np(xs, ys, x):
    import numpy as np

    n = len(xs)
    right = np.clip(np.searchsorted(xs, x, side="left"), 1, n - 1)
    x0, x1 = xs[right - 1], xs[right]
    width = x1 - x0
    run = np.where(width == 0, 1.0, width)
    return ys[right - 1] + (x - x0) / run * (ys[right] - ys[right - 1])


def _assess_site(g, cs, cl):
    """Vectorised assessment of one site's rows in a batch (numpy over rows x 12 steps)."""
    import numpy as np
    import pandas as pd

    cs = np.asarray(cs, dtype=float)
    cl = np.asarray(cl, dtype=float)
    n = len(g)
    valid = g["valid"].to_numpy(dtype=bool)
    L0 = g["L0"].to_numpy(dtype=float)
    S0 = g["S0"].to_numpy(dtype=float)
    O0 = g["O0"].to_numpy(dtype=float)
    plan = g["plan"].to_numpy(dtype=float)
    guide = g["guide_level"].to_numpy(dtype=float)
    omax = g["omax"].to_numpy(dtype=float)
    path = np.full((n, HORIZON), np.nan)
    rows = [i for i, p in enumerate(g["path"]) if p is not None]
    if rows:
        path[rows] = np.stack([np.asarray(g["path"].iloc[i], dtype=float) for i in rows])
    k = np.arange(1, HORIZON + 1, dtype=float)
    off = L0 - _interp_np(cs, cl, S0)
    cum = np.cumsum(path, axis=1) * C
    storage = S0[:, None] + cum - C * k[None, :] * O0[:, None]
    levels = _interp_np(cs, cl, storage) + off[:, None]

    def first(now, hits):
        idx = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, -1)
        return np.where(now, 0, idx)

    to_plan = first(L0 >= plan, levels >= plan[:, None])
    to_guide = first(L0 > guide, levels > guide[:, None])
    status = np.where(to_plan >= 0, "danger", np.where(to_guide >= 0, "warn", "ok"))
    cap = np.maximum(_interp_np(cl, cs, plan - off), S0)
    q_peak = np.maximum(0.0, ((S0[:, None] + cum - cap[:, None]) / (k[None, :] * C)).max(axis=1))
    q = np.where(status == "danger", q_peak, np.minimum(q_peak, O0))
    out = np.maximum(q, O0)
    enough = q <= O0
    advice = np.where(~enough, "increase", np.where(status == "ok", "sufficient", "hold"))
    cum24 = cum[:, -1] + (24 - HORIZON) * C * path[:, -1]
    q_dr = np.maximum(0.0, (S0 + cum24 - _interp_np(cl, cs, guide - off)) / (24 * C))
    shown = valid & (q_dr > out)
    has_omax = ~np.isnan(omax)

    def nullable_int(v, keep):
        return pd.Series(np.where(keep, v, 0), dtype="Int32").where(keep, pd.NA)

    def nullable_bool(v, keep):
        return pd.Series(v, dtype="boolean").where(keep, pd.NA)

    def nullable_str(v, keep):
        return pd.Series(np.where(keep, v, None), dtype=object)

    lv = levels.tolist()
    return {
        "off": off,  # known without an inflow path
        "levels": [lv[i] if valid[i] else None for i in range(n)],
        "max_level": np.where(valid, levels.max(axis=1), np.nan),
        "to_plan": nullable_int(to_plan, valid & (to_plan >= 0)),
        "to_guide": nullable_int(to_guide, valid & (to_guide >= 0)),
        "status": nullable_str(status, valid),
        "q": np.where(valid, q, np.nan),
        "out": np.where(valid, out, np.nan),
        "volume_m3": np.where(valid, out * HORIZON * 3600.0, np.nan),
        "enough": nullable_bool(enough, valid),
        "over_capacity": nullable_bool(q > omax, valid & has_omax),
        "advice": nullable_str(advice, valid),
        "q_drain": np.where(shown, q_dr, np.nan),
        "drain_over_capacity": nullable_bool(q_dr > omax, shown & has_omax),
    }


def assess(state: DataFrame, curves: DataFrame) -> DataFrame:
    """Per site-hour projection, risk status and release advice.

    ``state`` holds damcode, ts, L0, S0, O0, I0, path (12 inflows), a
    ``valid`` flag (all of them present) and the site's plan, limit_level,
    normal, low and omax; ``curves`` holds (damcode, cs, cl), the curve's
    storages and levels.  A site without a curve has no result.

    Per row the work is 12 water-balance steps, each through a curve of at
    most 41 points.  Spark's array lambdas run interpreted, so this numeric
    kernel runs as vectorised numpy.  Rows and curve of a site meet in one
    cogroup, so any number of sites is spread over the tasks; a site's rows
    are bounded by the hours of its history.  The guide level is a native
    expression computed before the kernel.
    """
    import pandas as pd

    ship_package(state.sparkSession)
    g = guide_level(F.col("ts"), F.col("limit_level"), F.col("normal"), F.col("plan"), F.col("low"))
    df = state.withColumn("_g", g).withColumn("guide_level", F.col("_g.level")) \
        .withColumn("guide_name", F.col("_g.name")).drop("_g")
    columns = [field.split(" ")[0] for field in ASSESS_SCHEMA.split(", ")]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + ", " + ASSESS_SCHEMA

    def site(rows, curve):
        if rows.empty or curve.empty:
            return pd.DataFrame()
        result = _assess_site(rows, curve["cs"].iloc[0], curve["cl"].iloc[0])
        return rows.reset_index(drop=True).assign(**{name: result[name] for name in columns})

    sites = curves.select("damcode", "cs", "cl").dropDuplicates(["damcode"])
    return df.groupBy("damcode").cogroup(sites.groupBy("damcode")).applyInPandas(site, out_schema)


def fill_fraction(level: Column, low: Column, plan: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(level - low, plan - low)))


def _urgency(status: Column) -> Column:
    return F.coalesce(F.element_at(F.create_map(*[x for k, v in STATUS_ORDER.items()
                                                  for x in (F.lit(k), F.lit(v))]), status), F.lit(3))


def alert_board(assessed: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` most urgent sites at warn or danger, with fill fraction.

    Sites are ranked within each hour (danger, warn, ok, no status), so the
    danger and warn rows come first and the filter runs after the ranking.
    A partition holds one row per site, bounded by the size of the fleet.
    """
    w = Window.partitionBy("ts").orderBy(
        _urgency(F.col("status")), F.col("to_plan").asc_nulls_last(), F.col("to_guide").asc_nulls_last(),
        F.col("damcode"))
    ranked = assessed.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") <= k) & F.col("status").isin("danger", "warn")).select(
        "ts", F.col("rank").cast("int").alias("rank"), "damcode", "status", "to_plan", "to_guide",
        fill_fraction(F.col("L0"), F.col("low"), F.col("plan")).alias("fill"))


def alert_digest(assessed: DataFrame) -> DataFrame:
    """Per hour: counts by status, troubled sites per basin, and the danger notice (nothing is sent)."""
    danger = F.col("status") == "danger"
    troubled = F.col("status").isin("danger", "warn")
    key = F.struct(F.col("to_plan").isNull().alias("a"), F.col("to_plan").alias("b"),
                   F.col("to_guide").isNull().alias("c"), F.col("to_guide").alias("d"), F.col("damcode").alias("e"))
    per_basin = (assessed.where(troubled).groupBy("ts", "basin").agg(F.count("*").alias("n"))
                 .groupBy("ts").agg(F.map_from_entries(F.collect_list(F.struct("basin", "n"))).alias("basins")))
    counts = assessed.groupBy("ts").agg(
        F.count_if(danger).alias("n_danger"), F.count_if(F.col("status") == "warn").alias("n_warn"),
        F.count_if(F.col("status") == "ok").alias("n_ok"), F.count_if(F.col("status").isNull()).alias("n_nodata"),
        F.array_sort(F.collect_list(F.when(danger, F.struct(key.alias("k"), F.col("name"), F.col("to_plan"),
                                                              F.col("basin"))))).alias("_d"))
    out = counts.join(per_basin, "ts", "left")
    has = F.size("_d") > 0
    return out.select(
        "ts", "n_danger", "n_warn", "n_ok", "n_nodata",
        F.coalesce("basins", F.create_map().cast("map<string,bigint>")).alias("basins"),
        F.when(has, F.transform("_d", lambda x: x["name"])).alias("notice_sites"),
        F.when(has, F.transform("_d", lambda x: x["to_plan"])).alias("notice_hours"),
        F.when(has, F.array_distinct(F.transform("_d", lambda x: x["basin"]))).alias("notice_basins"),
    )
