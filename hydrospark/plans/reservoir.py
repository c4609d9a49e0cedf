"""Reservoir queries: curves, thresholds, projections, risk and release advice per site-hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions import level_at, storage_at, with_curve_lookup
from hydrospark.operators import clean as C
from hydrospark.operators import features as Fe
from hydrospark.operators import reservoir as R
from hydrospark.session import materialize
from hydrospark.sources.raw import RawTables


@dataclass
class SiteTables:
    grid: DataFrame
    banded: DataFrame
    daily: DataFrame
    sites: DataFrame
    curves: DataFrame
    thresholds: DataFrame


def site_tables(spark: SparkSession, root: str, long: bool = False) -> SiteTables:
    """Clean grid, banded grid, daily table, site dimension, curves and thresholds.

    With ``long``, the grid is that of the sites with long records.
    """
    t = RawTables(spark, root)
    grid = materialize(C.clean_site_hourly(t["long_dam_hourly" if long else "dam_hourly"]))
    banded = materialize(C.mask_out_of_band(grid))
    daily = C.clean_site_daily(t.dam_daily)
    sites = C.site_dimension(t.dam_codes, t.dam_specs, spec_flag=True)
    curves = materialize(R.fit_storage_curves(R.curve_pairs(banded, daily)))
    thresholds = R.site_thresholds(sites, banded, daily, curves)
    return SiteTables(grid, banded, daily, sites, curves, thresholds)


def fit_storage_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the fitted storage-to-level curve."""
    t = RawTables(spark, root)
    banded = C.mask_out_of_band(C.clean_site_hourly(t.dam_hourly))
    return R.fit_storage_curves(R.curve_pairs(banded, C.clean_site_daily(t.dam_daily)))


def site_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Assessable sites with their levels, largest outflow and curve."""
    return site_tables(spark, root).thresholds


def apply_curve(spark: SparkSession, root: str) -> DataFrame:
    """Level from storage and storage from level through each site's curve."""
    st = site_tables(spark, root)
    j = st.grid.join(with_curve_lookup(st.curves), "damcode")
    return j.select("damcode", "ts", level_at("storage").alias("level_from_storage"),
                    storage_at("level_m").alias("storage_from_level"))


def guide_levels(spark: SparkSession, root: str) -> DataFrame:
    """The guide level in force at each site-hour of judgeable assessable sites."""
    st = site_tables(spark, root)
    th = st.thresholds.where(F.col("kind").isin("dam", "regulating"))
    g = R.guide_level(F.col("ts"), F.col("limit_level"), F.col("normal"), F.col("plan"), F.col("low"))
    return st.grid.join(th, "damcode").select("damcode", "ts", g["level"].alias("guide_level"),
                                              g["name"].alias("guide_name"))


def assessment_state(st: SiteTables) -> DataFrame:
    """Per site-hour state of judgeable sites with the damped-trend stand-in forecast."""
    th = st.thresholds.where(F.col("kind").isin("dam", "regulating"))
    w = Window.partitionBy("damcode").orderBy("ts")
    feats = Fe.with_s3(st.banded).withColumn("s3_d3", F.col("s3") - F.lag("s3", 3).over(w)).withColumn(
        "O0", F.avg("outflow").over(w.rowsBetween(-2, 0)))
    p = R.stand_in_forecasts(F.col("s3"), F.col("s3_d3"))
    valid = (F.col("level_m").isNotNull() & F.col("storage").isNotNull() & F.col("O0").isNotNull()
             & F.col("s3").isNotNull() & F.col("s3_d3").isNotNull())
    state = feats.join(th, "damcode").select(
        "damcode", "ts", F.col("level_m").alias("L0"), F.col("storage").alias("S0"), "O0",
        F.col("s3").alias("I0"), R.inflow_path(F.col("s3"), p).alias("path"), valid.alias("valid"),
        "plan", "limit_level", "normal", "low", "omax", "name", "kind")
    return state


def curve_arrays(st: SiteTables) -> DataFrame:
    """(damcode, cs, cl) of every assessable site."""
    return R.with_curve_arrays(st.thresholds).select("damcode", "cs", "cl")


def assessed(spark: SparkSession, root: str) -> DataFrame:
    st = site_tables(spark, root)
    return R.assess(assessment_state(st), curve_arrays(st))


def inflow_paths(spark: SparkSession, root: str) -> DataFrame:
    """Twelve hourly inflows ahead of each site-hour."""
    return assessment_state(site_tables(spark, root)).select("damcode", "ts", "path")


def project_levels(spark: SparkSession, root: str) -> DataFrame:
    """Projected levels for the next twelve hours holding the current release."""
    return assessed(spark, root).select("damcode", "ts", "off", "levels", "max_level")


def classify_risk(spark: SparkSession, root: str) -> DataFrame:
    """Hours to design and guide level and the danger/warn/ok status."""
    return assessed(spark, root).select("damcode", "ts", "to_plan", "to_guide", "status")


def minimum_release(spark: SparkSession, root: str) -> DataFrame:
    """Smallest constant 12-hour release keeping the level under the design level."""
    return assessed(spark, root).where(F.col("valid")).select(
        "damcode", "ts", "q", "out", "volume_m3", "enough", "over_capacity", "advice")


def drawdown_release(spark: SparkSession, root: str) -> DataFrame:
    """Release that brings the level to the guide level within 24 hours, when above the safe release."""
    return assessed(spark, root).where(F.col("valid")).select(
        "damcode", "ts", "q_drain", "drain_over_capacity")


def alert_board(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per hour, the most urgent troubled sites."""
    cols = ["damcode", "ts", "status", "to_plan", "to_guide", "L0", "low", "plan"]
    return R.alert_board(materialize(assessed(spark, root).select(*cols)), k)


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: status counts, troubled sites per basin and the danger notice."""
    st = site_tables(spark, root)
    a = R.assess(assessment_state(st), curve_arrays(st)).join(st.sites.select("damcode", "basin"), "damcode")
    return R.alert_digest(a)
