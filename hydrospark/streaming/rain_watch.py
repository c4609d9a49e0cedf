"""Streaming watch over rain gauges: site-hours with heavy rain over the last hours.

Readings may come in any order, late, or again.  The state of a gauge holds its
best reading per hour, so it depends on the set of rows seen, not on how they
were cut into batches.  Whenever an hour's total changes, the new total is
written under the number of its batch; a batch that is run again after a stop
replaces what it wrote before.

A gauge's history is kept in blocks of about a month, each a state of its own
of fixed size.  A reading near the end of a block goes to the next one too, as
it counts towards totals there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrospark.functions import parse_number
from hydrospark.functions.time import EPOCH
from hydrospark.operators.clean import TEST_STATION_WORD, repair_timestamps
from hydrospark.session import ship_package

SPAN = 6
HEAVY_MM = 20.0
BLOCK_HOURS = 720
#: Totals are compared after rounding to three decimals.
ROUNDING = 0.001


def rain_readings(rows: DataFrame, stations_rain: DataFrame) -> DataFrame:
    """(damcode, stn, hidx, rain_mm) of raw rain rows, without test gauges, unreadable stamps and missing values."""
    tests = stations_rain.where(F.col("obsrvtNm").contains(TEST_STATION_WORD)).select(F.trim("excllncobsrvtcode").alias("code"))
    kept = rows.join(tests, F.trim("q_stn") == F.col("code"), "left_anti")
    return repair_timestamps(kept, "gauge").select(
        F.col("q_damcode").alias("damcode"), F.col("q_stn").alias("stn"), "hidx", parse_number("hourrf").alias("rain_mm")).where("rain_mm IS NOT NULL")


def _totals(rain: np.ndarray) -> np.ndarray:
    known = np.nan_to_num(rain)
    return np.sum([known[at : at + BLOCK_HOURS] for at in range(SPAN)], axis=0)


def _update_block(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Takes new readings of one gauge and block; returns the totals that changed and are or were heavy."""
    damcode, stn, block = key
    start = block * BLOCK_HOURS
    before = np.array(state.get[0], float) if state.exists else np.full(BLOCK_HOURS + SPAN - 1, np.nan)
    after = before.copy()
    for part in parts:
        np.fmax.at(after, part["hidx"].to_numpy() - start + SPAN - 1, part["rain_mm"].to_numpy())
    state.update((after.tolist(),))
    old, new = _totals(before), _totals(after)
    changed = np.flatnonzero((old != new) & (np.maximum(old, new) >= HEAVY_MM - ROUNDING))
    if len(changed):
        yield pd.DataFrame({"damcode": damcode, "stn": stn, "hidx": (start + changed).astype(np.int32), "total": new[changed]})


def _write_changes(sink: str):
    def write(changes: DataFrame, batch: int) -> None:
        changes.write.mode("overwrite").parquet(f"{sink}/changes/batch={batch}")
    return write


def watch_heavy_rain(rows: DataFrame, stations_rain: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Starts the watch over a stream of raw rain rows; it takes what is there and ends.

    Started again with the same folders, it goes on where it stopped.
    """
    ship_package(rows.sparkSession)
    blocks = F.sequence(F.floor(F.col("hidx") / BLOCK_HOURS), F.floor((F.col("hidx") + SPAN - 1) / BLOCK_HOURS))
    spread = rain_readings(rows, stations_rain).withColumn("block", F.explode(blocks))
    changes = spread.groupBy("damcode", "stn", "block").applyInPandasWithState(
        _update_block, "damcode string, stn string, hidx int, total double", "rain array<double>", "update", "NoTimeout")
    return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(_write_changes(sink)).start())


def heavy_hours(spark: SparkSession, sink: str) -> DataFrame:
    """The alarms as they stand: per site and hour, how many gauges are heavy and the largest total."""
    changes = spark.read.schema("damcode string, stn string, hidx int, total double, batch bigint").parquet(f"{sink}/changes")
    last = changes.groupBy("damcode", "stn", "hidx").agg(F.round(F.max_by("total", "batch"), 3).alias("total"))
    return last.where(F.col("total") >= HEAVY_MM).groupBy("damcode", "hidx").agg(
        F.count(F.lit(1)).alias("gauges"), F.max("total").alias("max_rain6")).select(
        "damcode", F.timestamp_add("HOUR", F.col("hidx"), F.lit(EPOCH).cast("timestamp_ntz")).alias("ts"), "gauges", "max_rain6")
