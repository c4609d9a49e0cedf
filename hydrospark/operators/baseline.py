"""Baseline forecasts: persistence and a 3-hour mean, scored h hours ahead.

The grid is complete, so the readings at t-2, t-1 and t+h are plain lag and
lead values over one site window; no self-join on shifted hours is needed.
The three scopes (all pairs, high water, each year) come out of one grouped
aggregate by tagging each pair with the scopes it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_pairs(grid: DataFrame, horizon: int = 6) -> DataFrame:
    """(site, t) pairs with inflow at t-2, t-1, t and t+h all present."""
    w = Window.partitionBy("damcode").orderBy("ts")
    v = F.col("inflow")
    df = grid.select(
        "damcode", "ts", F.year("ts").alias("year"), v.alias("now"),
        F.lag(v, 1).over(w).alias("m1"), F.lag(v, 2).over(w).alias("m2"),
        F.lead(v, horizon).over(w).alias("actual"),
    )
    return df.where(F.col("now").isNotNull() & F.col("m1").isNotNull() & F.col("m2").isNotNull()
                    & F.col("actual").isNotNull()).select(
        "damcode", "ts", "year", F.col("now").alias("persistence"),
        ((F.col("now") + F.col("m1") + F.col("m2")) / 3.0).alias("mean3"), "actual")


def baseline_backtest(grid: DataFrame, horizon: int = 6, high_q: float = 0.9) -> DataFrame:
    """MAE of persistence and of the 3-hour mean: all pairs, high water and per year."""
    pairs = forecast_pairs(grid, horizon)
    p90 = F.percentile("actual", F.lit(high_q)).over(Window.partitionBy("damcode"))
    pairs = pairs.withColumn("_high", F.col("actual") >= p90)
    no_year = F.lit(None).cast("int")
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), no_year.alias("y")),
        F.struct(F.lit("year").alias("scope"), F.col("year").alias("y")),
        F.when(F.col("_high"), F.struct(F.lit("high_water").alias("scope"), no_year.alias("y"))),
    )
    tagged = pairs.select("*", F.explode(F.filter(scopes, lambda s: s.isNotNull())).alias("_s"))
    out = tagged.groupBy("damcode", F.col("_s.scope").alias("scope"), F.col("_s.y").alias("year")).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("mae_persist"),
        F.avg(F.abs(F.col("actual") - F.col("mean3"))).alias("mae_mean3"),
    )
    improve = F.when(F.col("mae_persist") != 0, 100.0 * (1 - F.col("mae_mean3") / F.col("mae_persist")))
    return out.select("damcode", F.lit(horizon).alias("horizon_h"), "scope", "year", "n", "mae_persist",
                      "mae_mean3", improve.alias("improve_pct"))
