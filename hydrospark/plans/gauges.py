"""Queries over the river and rain gauges and the water balance of their sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import balance as W
from hydrospark.operators import storms as S
from hydrospark.plans import cleaning
from hydrospark.session import materialize
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import RawTables, schema_of
from hydrospark.streaming import rain_watch


def water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per site and year, how far inflow minus outflow departs from the change in storage."""
    return W.water_balance(cleaning.clean_site_hourly(spark, root))


def gauge_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per river gauge, how many hours its level runs ahead of the site's inflow."""
    return W.gauge_lead_times(materialize(cleaning.clean_site_hourly(spark, root)), materialize(cleaning.clean_gauges(spark, root)))


def hidden_rain(spark: SparkSession, root: str) -> DataFrame:
    """Rain that fell while a gauge's hourly readings were missing."""
    return S.hidden_rain(cleaning.clean_gauges(spark, root))


def heavy_rain_watch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Site-hours with a gauge at 20 mm or more in six hours, watched over the rain feed as a stream.

    Alarms and progress are kept under ``out`` (by default a fresh folder under
    the warehouse location); a second call with it takes only new files.
    """
    out = out or L.run_folder(spark, "rain_watch")
    # As a pattern, the path may name a single file as well as a folder, which a file stream asks for otherwise.
    rows = spark.readStream.schema(schema_of("rain_hourly")).parquet(f"{root}/rain_hourly.parque[t]")
    rain_watch.watch_heavy_rain(rows, RawTables(spark, root).stations_rain, f"{out}/alarms", f"{out}/checkpoint").awaitTermination()
    return rain_watch.heavy_hours(spark, f"{out}/alarms")
