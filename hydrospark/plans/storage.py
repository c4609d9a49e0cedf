"""Storage queries: partitioned clean tables, layout comparison and nested serving records.

Outputs go to a fresh folder per run under the session's warehouse location
(``spark.sql.warehouse.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import clean as C
from hydrospark.operators import models as M
from hydrospark.operators import quality as Q
from hydrospark.operators import reservoir as R
from hydrospark.operators import storms as S
from hydrospark.plans import forecasting
from hydrospark.plans.reservoir import assessment_state, curve_arrays, site_tables
from hydrospark.session import materialize
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import RawTables


def write_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the clean hourly grid partitioned by repaired year; returns rows and files per year."""
    out = out or L.run_folder(spark, "site_hourly")
    grid = C.clean_site_hourly(RawTables(spark, root).dam_hourly)
    L.write_partitioned(grid, out)
    return L.partition_files(spark, out)


def compare_layouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the grid as CSV, flat and partitioned Parquet; reports rows, files, bytes and agreement."""
    out = out or L.run_folder(spark, "layouts")
    grid = materialize(C.clean_site_hourly(RawTables(spark, root).dam_hourly))
    return L.compare_layouts(spark, grid, out)


def export_nested(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per site and year, time-ordered arrays of the grid, also written as JSON Lines."""
    out = out or L.run_folder(spark, "nested")
    grid = C.clean_site_hourly(RawTables(spark, root).dam_hourly)
    records = L.export_nested(grid, out)
    return spark.read.schema(records.schema).json(out)


def result_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The five result tables as delimited text for a serving database; rows and agreement of each as read back."""
    st = site_tables(spark, root)
    assessed = materialize(R.assess(assessment_state(st), curve_arrays(st)))
    mart = materialize(forecasting.feature_mart_frame(spark, root, upstream=False, grid=st.grid))
    tables = {
        "forecast": M.crossfit_forecasts(mart)[1],
        "release": assessed.where("valid").select("damcode", "ts", "q", "out", "volume_m3", "enough", "over_capacity", "advice"),
        "alert": assessed.select("damcode", "ts", "to_plan", "to_guide", "status"),
        "lag_events": S.response_lags(st.grid, S.storm_events(st.grid)).select(*S.LAG_COLUMNS),
        "quality": Q.site_quality(st.grid, C.repair_timestamps(RawTables(spark, root).dam_hourly, "site")),
    }
    # Written once, so that what is compared with the text is what was written to it.
    return L.export_delimited(spark, {name: materialize(table) for name, table in tables.items()}, out or L.run_folder(spark, "results"))
