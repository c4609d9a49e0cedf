"""Long-term trend and baseline-forecast queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import baseline as B
from hydrospark.operators import clean as C
from hydrospark.operators import trends as T
from hydrospark.plans.analysis import _lags, site_grid
from hydrospark.operators.storms import lag_summary as _lag_summary
from hydrospark.sources.raw import RawTables


def _annual(spark: SparkSession, root: str) -> DataFrame:
    return T.annual_stats(C.clean_site_daily(RawTables(spark, root).dam_daily))


def annual_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per site and well-covered year: days, rain total, largest inflow, heavy-rain days."""
    return _annual(spark, root)


def flood_index(spark: SparkSession, root: str) -> DataFrame:
    """Fleet flood index per year over long-record sites."""
    return T.flood_index(_annual(spark, root))


def _series(spark: SparkSession, root: str) -> DataFrame:
    annual = _annual(spark, root)
    return T.annual_series(annual, T.flood_index(annual))


def kendall_trend(spark: SparkSession, root: str) -> DataFrame:
    """Kendall tau-b, p and label for the fleet series and each long-record site."""
    return T.kendall_trend(_series(spark, root))


def theil_sen_slope(spark: SparkSession, root: str) -> DataFrame:
    """Median pairwise slope per year for the same series."""
    return T.theil_sen_slope(_series(spark, root))


def spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rho of basin area against median response lag, all sites and dams alone."""
    t = RawTables(spark, root)
    sites = C.site_dimension(t.dam_codes, t.dam_specs)
    summary = _lag_summary(_lags(spark, root)[1]).where(F.col("damcode").isNotNull())
    pairs = sites.join(summary, "damcode").where(
        F.col("basin_km2").isNotNull() & (F.col("basin_km2") != 0) & F.col("lag_median").isNotNull())
    scoped = pairs.select(
        F.explode(F.array(F.lit("all"), F.when(F.col("kind") == "dam", F.lit("dams")))).alias("scope"),
        F.col("basin_km2").alias("x"), F.col("lag_median").alias("y")).where(F.col("scope").isNotNull())
    out = T.spearman(scoped)
    scopes = spark.createDataFrame([("all",), ("dams",)], "scope string")
    return scopes.join(out, "scope", "left").select(
        "scope", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "rho", "p")


def baseline_backtest(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    """MAE of persistence and a 3-hour mean forecasting inflow six hours ahead."""
    return B.baseline_backtest(site_grid(spark, root), horizon)
