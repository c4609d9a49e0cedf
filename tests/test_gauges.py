"""Rain watch, gauge lead times, water balance and load reconciliation, on made-up readings and against reference SQL."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydrospark.operators import balance, storms
from hydrospark.streaming import rain_watch

RAW_RAIN = "q_damcode string, q_stn string, q_from string, q_to string, obsrdt string, hourrf string, acmtlrf string, no string"


def test_rain_hidden_in_gaps(spark):
    last = 8760  # midnight after the last hour of 2006, which belongs to its total
    readings = {1: (None, 10.0), 4: (1.5, 14.5), 5: (0.0, 14.5), 9: (2.0, None), 10: (None, 20.0), last: (None, 30.0), last + 1: (0.5, 0.5), last + 3: (0.5, 0.8)}
    start = dt.datetime(2006, 1, 1)
    rows = [("rain", "a", "g", start + dt.timedelta(hours=at), at, *values) for at, values in readings.items()]
    table = spark.createDataFrame(rows, "kind string, damcode string, stn string, ts timestamp_ntz, hidx int, rain_mm double, cum_mm double")
    found = {(int((row.from_ts - start).total_seconds() // 3600), int((row.to_ts - start).total_seconds() // 3600)): (row.hours, row.rain_mm)
             for row in storms.hidden_rain(table).collect()}
    assert found == {(2, 3): (2, 3.0), (6, 10): (4, 3.5), (11, last): (last - 10, 10.0), (last + 2, last + 2): (1, -0.2)}
    # However many readings a task holds, it keeps them in one order only.
    plan = storms.hidden_rain(table)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window") == 1


def grid_of(spark, rows):
    start = dt.datetime(2006, 1, 1)
    return spark.createDataFrame([(site, start + dt.timedelta(hours=at), at, *rest) for site, at, *rest in rows],
                                 "damcode string, ts timestamp_ntz, hidx int, inflow double, outflow double, storage double").withColumn("year", F.year("ts"))


def test_water_balance(spark):
    last = 8759  # the last hour of 2006
    grid = grid_of(spark, [("a", last, 1.0, 1.0, 100.0), ("a", last + 1, 150.0, 50.0, 100.36), ("a", last + 2, 10.0, 0.0, 100.36),
                           ("a", last + 3, 0.0, 10.0, 100.36), ("a", last + 4, None, 10.0, 100.0), ("a", last + 5, 5.0, 5.0, None)])
    rows = {row.year: tuple(row)[2:] for row in balance.water_balance(grid).collect()}
    assert rows[2006] == (0, None, None, None)
    assert rows[2007] == (3, pytest.approx(20 / 3), 10.0, dt.datetime(2007, 1, 1, 1))


def test_planted_delay_is_found_across_blocks_and_gaps(spark):
    chance = random.Random(1)
    level = {at: 500 + chance.random() for at in range(600, 1700) if chance.random() > 0.1}
    flows = [("a", at, 10 * level.get(at - 31, 500.5) - 4990, 0.0, 0.0) for at in range(600, 1760) if chance.random() > 0.1]
    grid = grid_of(spark, [*flows, ("b", 600, 1.0, 0.0, 0.0)])
    gauges = [("river", "a", "g", at, value) for at, value in level.items()] + [("river", "a", "flat", at, 5.0) for at in range(600, 1700)]
    gauges += [("river", "b", "g", 600, 1.0), ("river", "c", "g", 600, 1.0), ("rain", "a", "r", 600, None), ("river", "a", "blank", 600, None)]
    table = spark.createDataFrame(gauges, "kind string, damcode string, stn string, hidx int, level_m double")
    found = {(row.damcode, row.stn): row for row in balance.gauge_lead_times(grid, table).collect()}
    assert found.keys() == {("a", "g"), ("a", "flat"), ("a", "blank"), ("b", "g")}
    best = found["a", "g"]
    with_both = sum(at - 31 in level for _, at, *_ in flows)
    assert (best.lead_hours, best.hours) == (31, with_both) and best.r > 0.99
    assert all((row.lead_hours, row.r, row.hours) == (None, None, 0) for key, row in found.items() if key != ("a", "g"))


def heavy(readings):
    """Alarms by adding up the best reading of each hour, one by one."""
    best: dict = {}
    for site, gauge, at, rain in readings:
        best[site, gauge, at] = max(rain, best.get((site, gauge, at), rain))
    totals: dict = {}
    for (site, gauge, at), rain in best.items():
        for hour in range(at, at + 6):
            totals[site, gauge, hour] = totals.get((site, gauge, hour), 0) + rain
    alarms: dict = {}
    for (site, _, hour), total in totals.items():
        if round(total, 3) >= 20:
            alarms.setdefault((site, hour), []).append(round(total, 3))
    return {key: (len(found), max(found)) for key, found in alarms.items()}


def stamp(at):
    day, hour = divmod(at, 24)
    return f"{dt.date(2006, 1, 1) + dt.timedelta(days=day)} {hour:02d}:00"


def test_alarms_do_not_depend_on_batches_or_stops(spark, scratch_dir, monkeypatch):
    chance = random.Random(2)
    around = [*range(700, 740), *range(1430, 1450)]  # both sides of where a gauge's history is cut
    readings = [(chance.choice("ab"), chance.choice("gh"), chance.choice(around), chance.choice([-3.0, 0.0, 0.1, 4.9, 9.0, 25.0])) for _ in range(300)]
    raw = [(site, gauge, "2006", "2006", stamp(at), str(rain), "", "") for site, gauge, at, rain in readings]
    raw += [("a", "g", "2006", "2006", stamp(705), "-", "", ""), ("a", "g", "2006", "2006", "soon", "99", "", ""), ("a", " test", "2006", "2006", stamp(705), "99", "", "")]
    raw += raw[:50]
    stations = spark.createDataFrame([("a", "test", "시험 1"), ("a", "g", None)], "q_damcode string, excllncobsrvtcode string, obsrvtNm string")
    spool = f"{scratch_dir}/spool"
    Path(spool).mkdir()
    stream = spark.readStream.schema(RAW_RAIN).option("maxFilesPerTrigger", 1).json(spool)
    write, calls = rain_watch._write_changes, []

    def stopping(sink):
        def land(changes, batch):
            write(sink)(changes, batch)
            calls.append(batch)
            if calls.count(2) == 1 and batch == 2:
                raise RuntimeError("stopped after writing, before the batch is done")
        return land

    monkeypatch.setattr(rain_watch, "_write_changes", stopping)
    for part in range(4):
        spark.createDataFrame(raw[part::4], RAW_RAIN).coalesce(1).write.mode("append").json(spool)
        query = rain_watch.watch_heavy_rain(stream, stations, f"{scratch_dir}/alarms", f"{scratch_dir}/checkpoint")
        if part == 2:
            with pytest.raises(Exception, match="stopped after writing"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert calls.count(2) == 2
    found = {(row.damcode, int((row.ts - dt.datetime(2006, 1, 1)).total_seconds() // 3600)): (row.gauges, row.max_rain6)
             for row in rain_watch.heavy_hours(spark, f"{scratch_dir}/alarms").collect()}
    assert found == heavy(readings)
