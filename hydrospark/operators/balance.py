"""Checks of series against each other: storage against flows, and river gauges against the inflow they foretell."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.features import site_window
from hydrospark.operators.reservoir import C
from hydrospark.session import ship_package

#: River readings and inflow of a site meet in blocks of so many hours.
BLOCK_HOURS = 720


def water_balance(grid: DataFrame) -> DataFrame:
    """Per site and year, how far inflow minus outflow departs from the change in storage (m³/s).

    An hour counts when its flows, its storage and the storage one hour before
    are known.  ``worst_ts`` is the earliest hour of the largest gap.
    """
    change = F.col("storage") - F.lag("storage").over(site_window())
    hours = grid.withColumn("gap", F.abs(F.round(F.col("inflow") - F.col("outflow") - change / C, 6)))
    return hours.groupBy("damcode", "year").agg(
        F.count("gap").alias("hours"), F.avg("gap").alias("mean_abs_gap"),
        F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.col("hidx")).alias("early"), "ts"))).alias("worst"),
    ).select("damcode", "year", "hours", "mean_abs_gap", F.col("worst.gap").alias("max_abs_gap"), F.col("worst.ts").alias("worst_ts"))


MOMENTS = "damcode string, stn string, k int, n bigint, mx double, my double, sxx double, syy double, sxy double, lx double, hx double, ly double, hy double"


def _moments(levels: pd.DataFrame, flows: pd.DataFrame, max_lead: int) -> pd.DataFrame:
    """Means and centred products of each gauge's levels with the inflow 0 to ``max_lead`` hours later, in one block."""
    if levels.empty or flows.empty:
        return pd.DataFrame()
    start = int(levels["block"].iloc[0]) * BLOCK_HOURS
    inflow = np.full(BLOCK_HOURS + max_lead, np.nan)
    inflow[flows["hidx"].to_numpy() - start] = flows["inflow"].to_numpy()
    which, stations = pd.factorize(levels["stn"])
    level = np.full((len(stations), BLOCK_HOURS), np.nan)
    level[which, levels["hidx"].to_numpy() - start] = levels["level_m"].to_numpy()
    found = []
    for k in range(max_lead + 1):
        later = np.broadcast_to(inflow[k : k + BLOCK_HOURS], level.shape)
        both = ~np.isnan(level) & ~np.isnan(later)
        n = both.sum(1)
        has = n > 0
        both, n = both[has], n[has]
        x, y = (np.where(both, side[has], 0.0) for side in (level, later))
        mx, my = x.sum(1) / n, y.sum(1) / n
        dx, dy = np.where(both, x - mx[:, None], 0.0), np.where(both, y - my[:, None], 0.0)
        low, high = (lambda side: np.where(both, side, np.inf).min(1)), (lambda side: np.where(both, side, -np.inf).max(1))
        found.append(pd.DataFrame({
            "stn": stations[has], "k": k, "n": n, "mx": mx, "my": my, "sxx": (dx * dx).sum(1), "syy": (dy * dy).sum(1), "sxy": (dx * dy).sum(1),
            "lx": low(x), "hx": high(x), "ly": low(y), "hy": high(y)}))
    return pd.concat(found).assign(damcode=levels["damcode"].iloc[0])


def gauge_lead_times(grid: DataFrame, gauges: DataFrame, max_lead: int = 48, min_pairs: int = 100) -> DataFrame:
    """Per site and river gauge, how many hours the gauge's level runs ahead of the site's inflow.

    The lead is the shift, by clock time, at which level and later inflow
    correlate best.  Both series are cut into blocks of about a month, in which
    all shifts are summed up at once; a site with many gauges is thereby
    spread over tasks, and no row is copied for each shift.
    """
    ship_package(grid.sparkSession)
    river = gauges.where(F.col("kind") == "river")
    levels = river.where(F.col("level_m").isNotNull()).select(
        "damcode", "stn", "hidx", "level_m", F.floor(F.col("hidx") / BLOCK_HOURS).alias("block"))
    # An hour's inflow also follows levels of the block before, up to the longest lead.
    blocks = F.sequence(F.floor((F.col("hidx") - max_lead) / BLOCK_HOURS), F.floor(F.col("hidx") / BLOCK_HOURS))
    flows = grid.where(F.col("inflow") > 0).select("damcode", "hidx", "inflow", F.explode(blocks).alias("block"))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _moments(left, right, max_lead)

    parts = levels.groupBy("damcode", "block").cogroup(flows.groupBy("damcode", "block")).applyInPandas(pair, MOMENTS)
    # Blocks are joined around the common mean, which keeps small changes of a high level exact.
    every = Window.partitionBy("damcode", "stn", "k")
    mean = lambda side: F.sum(F.col("n") * F.col(side)).over(every) / F.sum("n").over(every)
    apart = parts.withColumn("dx", F.col("mx") - mean("mx")).withColumn("dy", F.col("my") - mean("my"))
    product = lambda own, a, b: F.sum(F.col(own) + F.col("n") * F.col(a) * F.col(b))
    totals = apart.groupBy("damcode", "stn", "k").agg(
        F.sum("n").alias("n"), (product("sxy", "dx", "dy") / F.sqrt(product("sxx", "dx", "dx") * product("syy", "dy", "dy"))).alias("r"),
        ((F.min("lx") < F.max("hx")) & (F.min("ly") < F.max("hy"))).alias("varies"))
    best = totals.where(F.col("varies") & (F.col("n") >= min_pairs)).groupBy("damcode", "stn").agg(
        F.max(F.struct(F.round("r", 6).alias("r"), (-F.col("k")).alias("early"), "n")).alias("best"))
    listed = river.select("damcode", "stn").distinct().join(grid.select("damcode").distinct(), "damcode", "left_semi")
    return listed.join(best, ["damcode", "stn"], "left").select(
        "damcode", "stn", (-F.col("best.early")).cast("int").alias("lead_hours"), F.col("best.r").alias("r"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("hours"))
