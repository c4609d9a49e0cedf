"""Keeping clean tables current as raw rows are delivered.

Cleaning picks the greatest reading among repeats, and the greatest of all is
the greatest of the best of each delivery.  So stored clean rows stand for all
raw rows behind them, and a delivery is merged into them without reading those
again.  Gauge and daily rows meet the stored rows of their own years alone; the
hourly grid is made anew for the sites delivered, whose spike limits and gaps
may change in any year.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.operators import clean as C
from hydrospark.session import materialize
from hydrospark.sources import layouts as L


@dataclass(frozen=True)
class Kept:
    """How a clean table takes in new rows: its key, how stored and delivered rows become one, and whether other years can change."""

    keys: list[str]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    all_years: bool = False


def _best(keys: list[str], prefer: list[str], carry: list[str], flags: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda stored, delivered: C.dedupe_readings(stored.unionByName(delivered), keys, prefer, carry, flags)


def _merge_grid(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    sites = delivered.select(F.col("damcode").alias("_site")).distinct()
    before = stored.join(sites, F.col("damcode").eqNullSafe(F.col("_site")), "left_semi")
    readings = C.grid_readings(before).unionByName(C.grid_readings(delivered))
    return C.site_grid(C.dedupe_readings(readings, ["damcode", "ts"], C.MEASURE_NAMES, ["hidx"], ["inflow_le0", "fix_hour24", "fix_comma"]))


_GAUGE = ["kind", "damcode", "stn", "ts"]
KEPT = {
    "site_hourly": Kept(["damcode", "ts"], _merge_grid, all_years=True),
    "site_daily": Kept(["damcode", "day"], _best(["damcode", "day"], C.MEASURE_NAMES, ["year"], ["inflow_le0", "fix_comma"])),
    "rain": Kept(_GAUGE, _best(_GAUGE, ["rain_mm", "cum_mm"], ["hidx", "year"], ["fix_hour24", "fix_comma"])),
    "river": Kept(_GAUGE, _best(_GAUGE, ["level_m", "flow"], ["hidx", "year"], ["fix_hour24", "fix_comma"])),
}


def compare_rows(stored: DataFrame, merged: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of both, merged ones first, with ``_added`` for new keys and ``_changed`` for other values under a known key."""
    rest = [name for name in merged.columns if name not in keys]
    side = lambda rows, name: rows.select(*keys, F.struct(*rest).alias(name))
    both = side(stored, "_old").unionByName(side(merged, "_new"), allowMissingColumns=True)
    rows = both.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    return rows.select(*keys, F.coalesce("_new", "_old").alias("_row"), F.col("_old").isNull().alias("_added"),
                       (F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("_changed"),
                       ).select(*keys, "_row.*", "_added", "_changed")


def take_delivery(table: str, delivered: DataFrame, folder: str) -> tuple[int, int, int]:
    """Merges clean ``delivered`` rows into the stored ``table`` under ``folder``: its rows afterwards, those added and those changed.

    Only years with such rows are written; a delivery that brings nothing new
    writes none, so one that was stopped can be delivered again.  The compared
    rows lie beside the table until the next delivery replaces them, because a
    table can't be read while it is overwritten.
    """
    spark, kept, path = delivered.sparkSession, KEPT[table], f"{folder}/{table}"
    delivered = materialize(delivered)
    # An empty append makes the table where there is none and leaves it as it is otherwise.
    spark.createDataFrame([], delivered.schema).write.mode("append").partitionBy("year").parquet(path)
    stored = spark.read.schema(delivered.schema).parquet(path)
    if not kept.all_years:
        stored = stored.where(F.col("year").isin([row.year for row in delivered.select("year").distinct().collect()]))
    compare_rows(stored, kept.merge(stored, delivered), kept.keys).write.mode("overwrite").parquet(f"{folder}/compared/{table}")
    compared = spark.read.parquet(f"{folder}/compared/{table}")
    years = compared.groupBy("year").agg(F.count_if("_added").alias("added"), F.count_if("_changed").alias("changed")).collect()
    touched = [row.year for row in years if row.added or row.changed]
    if touched:
        L.write_partitioned(compared.where(F.col("year").isin(touched)).select(*delivered.columns), path)
    rows = spark.read.schema(delivered.schema).parquet(path).count()
    return rows, sum(row.added for row in years), sum(row.changed for row in years)
