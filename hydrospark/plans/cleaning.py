"""Cleaning queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import clean as C
from hydrospark.sources.raw import RawTables, read_raw as _read_raw


def read_raw(spark: SparkSession, root: str, feed: str = "dam_hourly") -> DataFrame:
    """One raw feed as tags, stamp and a map of the remaining fields."""
    return _read_raw(spark, root, feed)


def normalize_measures(spark: SparkSession, root: str) -> DataFrame:
    """Typed site measures of every raw site-hour row, with repair flags."""
    raw = RawTables(spark, root).dam_hourly
    out = C.normalize_measures(raw)
    return out.select("q_damcode", "q_from", "q_to", "obsrdt", *C.MEASURE_NAMES, "fix_comma", "inflow_le0")


def repair_timestamps(spark: SparkSession, root: str, style: str = "site") -> DataFrame:
    """Real hours of site stamps (``style='site'``) or of both gauge feeds (``'gauge'``)."""
    t = RawTables(spark, root)
    if style == "site":
        df = t.dam_hourly.withColumn("q_stn", F.lit(None).cast("string"))
    else:
        cols = ["q_damcode", "q_stn", "q_from", "q_to", "obsrdt"]
        df = t.rain_hourly.select(*cols).unionByName(t.level_hourly.select(*cols))
    out = C.repair_timestamps(df, style)
    return out.select("q_damcode", "q_stn", "obsrdt", "ts", "hidx", "fix_hour24", "year")


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root).dam_hourly
    typed = C.normalize_measures(C.repair_timestamps(raw, "site"))
    return C.dedupe_site_hours(typed)


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One site reading per hour; the highest raw inflow wins."""
    return _deduped(spark, root)


def mask_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated site hours with isolated inflow spikes masked."""
    out = C.mask_spikes(_deduped(spark, root))
    return out.select("damcode", "ts", "inflow", "inflow_raw", "inflow_outlier")


def fill_hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """The complete hourly grid of each site with gap rows marked."""
    grid = clean_site_hourly(spark, root)
    return grid.select("damcode", "ts", "hidx", "inflow", "is_gap", "year")


def clean_site_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Raw site hours cleaned into the complete hourly grid."""
    return C.clean_site_hourly(RawTables(spark, root).dam_hourly)


def banded_grid(spark: SparkSession, root: str) -> DataFrame:
    """The hourly grid after the per-site level and storage band."""
    return C.mask_out_of_band(clean_site_hourly(spark, root))


def mask_out_of_band(spark: SparkSession, root: str) -> DataFrame:
    """Level and storage outside each site's central band, nulled and flagged."""
    out = banded_grid(spark, root)
    return out.select("damcode", "ts", "level_m", "storage", "level_removed", "storage_removed")


def exclude_test_stations(spark: SparkSession, root: str) -> DataFrame:
    """Rain and river gauge rows without the test gauges of their kind."""
    t = RawTables(spark, root)
    return C.exclude_test_stations(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)


def clean_site_daily(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily site measures, one row per site and day."""
    return C.clean_site_daily(RawTables(spark, root).dam_daily)


def clean_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Clean rain and river gauge readings, one per site, station and hour."""
    t = RawTables(spark, root)
    return C.clean_gauges(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Clean weather station hours."""
    return C.clean_weather(RawTables(spark, root).asos_hourly)


def site_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per site with kind, basin and typed specifications."""
    t = RawTables(spark, root)
    return C.site_dimension(t.dam_codes, t.dam_specs)
