"""Long-term trends from daily site data.

Annual statistics and the fleet flood index are native aggregates.  The
rank-based tests need every pair of years within a series; a series holds one
value per year, so each is handed whole to one grouped pandas task
(``applyInPandas``) whose size is bounded by the number of years, and no pair
rows are ever materialised in Spark.  Spearman's ranks and correlation are
native; only its p-value is computed in Python, one row per scope.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hydrospark.functions import stats
from hydrospark.session import ship_package


def annual_stats(daily: DataFrame, min_days: int = 330, heavy_mm: float = 50.0) -> DataFrame:
    """Per site and year: days, rain total, largest inflow and heavy-rain days (well-covered years)."""
    out = daily.groupBy("damcode", "year").agg(
        F.count("*").alias("days"),
        F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("rain_total"),
        F.max("inflow").alias("max_inflow"),
        F.count_if(F.coalesce(F.col("rain_mm") >= heavy_mm, F.lit(False))).alias("heavy_days"),
    )
    return out.where(F.col("days") >= min_days)


def flood_index(annual: DataFrame, first_year_max: int = 2008, min_years: int = 17) -> DataFrame:
    """Per year: median annual peak relative to each long-record site's median peak.

    A long-record site's year without inflow has no peak but counts for rain.
    """
    by_site = Window.partitionBy("damcode")
    valid = (annual.withColumn("_first", F.min(F.when(F.col("max_inflow").isNotNull(), F.col("year"))).over(by_site))
             .withColumn("_years", F.count("max_inflow").over(by_site))
             .withColumn("_med", F.percentile("max_inflow", F.lit(0.5)).over(by_site)))
    sites = valid.where((F.col("_first") <= first_year_max) & (F.col("_years") >= min_years))
    indexed = sites.withColumn("index", F.when(F.col("_med") != 0, F.col("max_inflow") / F.col("_med")))
    per_year = indexed.groupBy("year").agg(
        F.count("*").alias("sites"),
        F.percentile("index", F.lit(0.5)).alias("median_index"),
        F.percentile("rain_total", F.lit(0.5)).alias("median_rain"),
        F.avg("heavy_days").alias("mean_heavy"),
    )
    # One row per calendar year: the window over all years is bounded by the calendar.
    best = F.max(F.struct(F.col("median_index"), (-F.col("year")).alias("neg"))).over(Window.partitionBy())
    return per_year.withColumn("top", F.coalesce(-best["neg"] == F.col("year"), F.lit(False))) \
        .select("year", "sites", "median_index", "median_rain", "mean_heavy", "top")


FLEET_SERIES = ("index", "rain", "heavy")


def annual_series(annual: DataFrame, index: DataFrame) -> DataFrame:
    """Long (series, x, y): the three fleet series and each flood-index site's annual peak.

    The fleet series are always present: a placeholder row with NULL values
    keeps a series without qualifying years in the results (n 0).
    """
    spark = index.sparkSession
    names = spark.createDataFrame([(n, None, None) for n in FLEET_SERIES], "series string, x int, y double")
    fleet = index.select(
        "year", F.explode(F.array(
            F.struct(F.lit("index").alias("series"), F.col("median_index").alias("y")),
            F.struct(F.lit("rain").alias("series"), F.col("median_rain").alias("y")),
            F.struct(F.lit("heavy").alias("series"), F.col("mean_heavy").alias("y")),
        )).alias("s")).select("s.series", F.col("year").cast("int").alias("x"), F.col("s.y").cast("double").alias("y"))
    return fleet.unionByName(names).unionByName(annual_site_series(annual))


def annual_site_series(annual: DataFrame, first_year_max: int = 2008, min_years: int = 17) -> DataFrame:
    valid = annual.where(F.col("max_inflow").isNotNull())
    keep = valid.groupBy("damcode").agg(F.min("year").alias("f"), F.count("*").alias("n")) \
        .where((F.col("f") <= first_year_max) & (F.col("n") >= min_years)).select("damcode")
    return annual.join(keep, "damcode", "left_semi").select(
        F.concat(F.lit("site:"), F.col("damcode")).alias("series"), F.col("year").cast("int").alias("x"),
        F.col("max_inflow").cast("double").alias("y"))


KENDALL_SCHEMA = "series string, n bigint, tau double, p double, label string"
THEIL_SCHEMA = "series string, n bigint, slope double"


def _kendall_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["y"]).sort_values("x")
    tau, p = stats.kendall_tau_b(pdf["x"].to_numpy(), pdf["y"].to_numpy())
    label = "none"
    if p is not None and tau is not None and p < 0.05:
        label = "up" if tau > 0 else "down" if tau < 0 else "none"
    return pd.DataFrame({"series": [pdf["series"].iloc[0] if len(pdf) else None], "n": [len(pdf)],
                         "tau": [tau], "p": [p], "label": [label]})


def kendall_trend(series: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Kendall tau-b, two-sided p and up/down/none label per series of (x, y)."""
    ship_package(series.sparkSession)
    names = series.select("series").distinct()
    valid = series.where(F.col("y").isNotNull())
    out = valid.groupBy("series").applyInPandas(_kendall_group, KENDALL_SCHEMA)
    # Series whose values are all NULL still get a row (n 0, label none).
    return names.join(out, "series", "left").select(
        "series", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "tau", "p",
        F.coalesce("label", F.lit("none")).alias("label"))


def _theil_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["y"])
    slope = stats.theil_sen(pdf["x"].to_numpy(), pdf["y"].to_numpy()) if len(pdf) >= 2 else None
    return pd.DataFrame({"series": [pdf["series"].iloc[0]], "n": [len(pdf)], "slope": [slope]})


def theil_sen_slope(series: DataFrame) -> DataFrame:
    """Median pairwise slope per series of (x, y)."""
    ship_package(series.sparkSession)
    names = series.select("series").distinct()
    out = series.where(F.col("y").isNotNull()).groupBy("series").applyInPandas(_theil_group, THEIL_SCHEMA)
    return names.join(out, "series", "left").select(
        "series", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "slope")


def average_rank(col: str, key: str) -> F.Column:
    """Rank with ties sharing the mean of their positions."""
    w = Window.partitionBy(key).orderBy(col)
    ties = F.count("*").over(Window.partitionBy(key, col))
    return F.rank().over(w) + (ties - 1) / 2.0


@F.pandas_udf(DoubleType())
def _spearman_p(rho: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([stats.spearman_p(r, int(k)) if pd.notna(r) else None for r, k in zip(rho, n)],
                     dtype="float64")


def spearman(pairs: DataFrame, min_n: int = 5) -> DataFrame:
    """Spearman rho, p and n per scope of (scope, x, y) pairs."""
    ship_package(pairs.sparkSession)
    ranked = pairs.select("scope", average_rank("x", "scope").alias("rx"), average_rank("y", "scope").alias("ry"))
    agg = ranked.groupBy("scope").agg(
        F.count("*").alias("n"), F.covar_pop("rx", "ry").alias("cov"),
        F.stddev_pop("rx").alias("sx"), F.stddev_pop("ry").alias("sy"))
    rho = F.when((F.col("n") >= min_n) & (F.col("sx") > 0) & (F.col("sy") > 0),
                 F.col("cov") / (F.col("sx") * F.col("sy")))
    out = agg.select("scope", "n", rho.alias("rho"))
    return out.withColumn("p", _spearman_p(F.col("rho"), F.col("n")))
