"""Quality, feature and storm-response queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import clean as C
from hydrospark.operators import features as Fe
from hydrospark.operators import quality as Q
from hydrospark.operators import storms as S
from hydrospark.session import materialize
from hydrospark.sources.raw import FEEDS, RawTables


def site_grid(spark: SparkSession, root: str, keep: bool = False) -> DataFrame:
    """The clean hourly grid; ``keep`` checkpoints it for plans that read it twice."""
    grid = C.clean_site_hourly(RawTables(spark, root).dam_hourly)
    return materialize(grid) if keep else grid


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = RawTables(spark, root)
    return {f: t[f] for f in FEEDS}


def profile_raw(spark: SparkSession, root: str) -> DataFrame:
    """Per raw feed: rows, stamps, keys, expected rows and dirt counts."""
    return Q.profile_raw(_feeds(spark, root), RawTables(spark, root).manifest)


def cast_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per raw measure column: texts a plain numeric reading would lose."""
    return Q.cast_loss(_feeds(spark, root))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per site: span, gaps, duplicates removed and repair counts."""
    raw = RawTables(spark, root).dam_hourly
    return Q.site_quality(site_grid(spark, root), C.repair_timestamps(raw, "site"))


def rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counters of raw rows, clean rows and rows touched by each cleaning rule."""
    t = RawTables(spark, root)
    raw = _feeds(spark, root)
    clean = {
        "site_hourly": site_grid(spark, root),
        "site_daily": C.clean_site_daily(t.dam_daily),
        "gauges": C.clean_gauges(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level),
        "weather": C.clean_weather(t.asos_hourly),
    }
    kept = C.exclude_test_stations(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)
    return Q.rule_summary(raw, clean, kept)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site: observed share of 2020-2025 and null or non-positive shares."""
    return Q.coverage_report(site_grid(spark, root))


def cleaning_digest(spark: SparkSession, root: str) -> DataFrame:
    """Grid totals and the 20 largest rejected inflows."""
    return Q.cleaning_digest(site_grid(spark, root))


def series_slice(spark: SparkSession, root: str, site: str = "2900010", start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """One site's hourly readings in a half-open range (by default the year of its last reading)."""
    raw = RawTables(spark, root).dam_hourly.where(F.col("q_damcode") == site)
    return Q.series_slice(C.clean_site_hourly(raw), site, start, end)


def inflow_rollup(spark: SparkSession, root: str, by: str = "site_year", month: str | None = None) -> DataFrame:
    """Count, mean and maximum inflow of real hours per site and year (or another grouping)."""
    return Q.inflow_rollup(site_grid(spark, root), by, month)


def hourly_features(spark: SparkSession, root: str) -> DataFrame:
    """Base window features per site-hour."""
    return Fe.hourly_features(site_grid(spark, root))


def forecast_targets(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3-hour inflow mean 3, 6, 9 and 12 hours ahead."""
    return Fe.forecast_targets(site_grid(spark, root))


def upstream_features(spark: SparkSession, root: str) -> DataFrame:
    """Upstream gauge features per site-hour."""
    t = RawTables(spark, root)
    gauges = C.clean_gauges(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)
    return Fe.upstream_features(site_grid(spark, root), gauges, t.stations_rain, t.stations_level)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Inflow with the first six hours of each NULL run filled linearly."""
    out = Fe.interpolate_gaps(site_grid(spark, root), "inflow", 6)
    return out.select("damcode", "ts", "inflow_filled")


def storm_events(spark: SparkSession, root: str) -> DataFrame:
    """Storms per site: wet-hour sessions with at least 30 mm."""
    return S.storm_events(site_grid(spark, root))


def _lags(spark: SparkSession, root: str, keep: bool = False) -> tuple[DataFrame, DataFrame]:
    grid = site_grid(spark, root, keep)
    lags = S.response_lags(grid, S.storm_events(grid))
    return grid, (materialize(lags) if keep else lags)


def response_lags(spark: SparkSession, root: str) -> DataFrame:
    """Per storm: hours from rain peak and centroid to the inflow peak."""
    return _lags(spark, root)[1].select(*S.LAG_COLUMNS)


def lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-site lag statistics for well-observed sites, plus a fleet row."""
    return S.lag_summary(_lags(spark, root)[1])


def representative_event(spark: SparkSession, root: str) -> DataFrame:
    """Trace of each well-observed site's typical large storm."""
    grid, lags = _lags(spark, root, keep=True)
    return S.representative_event(lags, S.lag_summary(lags), grid)


def cross_correlation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the lag maximising the summer rain-inflow correlation."""
    grid, lags = _lags(spark, root, keep=True)
    return S.cross_correlation_lag(grid, S.lag_summary(lags))


def lag_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How many sites' two lag estimates agree within three hours."""
    grid, lags = _lags(spark, root, keep=True)
    summary = S.lag_summary(lags)
    return S.lag_agreement(summary, S.cross_correlation_lag(grid, summary))


def largest_events(spark: SparkSession, root: str) -> DataFrame:
    """The twelve responding storms with the highest peak inflow."""
    return S.largest_events(_lags(spark, root)[1])
