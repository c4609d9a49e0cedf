"""Reports over clean tables, models and assessments, on made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrospark.operators import clean, models, quality, reservoir, storms
from hydrospark.sources import layouts
from hydrospark.sources.raw import FEEDS, RAW_COLUMNS, text_schema

START = dt.datetime(2023, 1, 1)


def at(hour):
    return START + dt.timedelta(hours=hour)


def feed(spark, name, *rows):
    return spark.createDataFrame([tuple(row.get(column) for column in RAW_COLUMNS[name]) for row in rows], text_schema(RAW_COLUMNS[name]))


def test_values_far_outside_the_band_go(spark):
    levels = [10.0] * 1000 + [12.0] * 1000 + [13.4, 13.5, 8.5, None]  # the band is 10 to 12, and 1.4 around it
    grid = spark.createDataFrame([("a", at(hour), level, 5.0) for hour, level in enumerate(levels)], "damcode string, ts timestamp_ntz, level_m double, storage double")
    rows = clean.mask_out_of_band(grid, lo_q=0.01, hi_q=0.99).where(F.col("ts") >= at(2000)).orderBy("ts").collect()
    assert [(row.level_m, row.level_removed, row.storage, row.storage_removed) for row in rows] == [
        (13.4, False, 5.0, False), (None, True, 5.0, False), (None, True, 5.0, False), (None, False, 5.0, False)]


def test_rule_summary_has_every_counter(spark):
    gauge = {"q_damcode": "1", "q_from": "20230101", "q_to": "20231231"}
    rain = [{**gauge, "q_stn": stn, "obsrdt": "2023-01-01 24:00", "hourrf": "1,000"} for stn in ("g", "g", "t")]
    raw = {name: feed(spark, name, *(rain if name == "rain_hourly" else [])) for name in FEEDS}
    stations = spark.createDataFrame([("1", "t", "시험")], "q_damcode string, excllncobsrvtcode string, obsrvtNm string")
    river = spark.createDataFrame([], "q_damcode string, obsrvtNm string, walobsrvtcode string")
    tables = {"site_hourly": clean.clean_site_hourly(raw["dam_hourly"]), "site_daily": clean.clean_site_daily(raw["dam_daily"]),
              "gauges": clean.clean_gauges(raw["rain_hourly"], raw["level_hourly"], stations, river), "weather": clean.clean_weather(raw["asos_hourly"])}
    kept = clean.exclude_test_stations(raw["rain_hourly"], raw["level_hourly"], stations, river)
    rows = {(row.dataset, row.item): row.n for row in quality.rule_summary(raw, tables, kept).collect()}
    assert len(rows) == 25 and {key: n for key, n in rows.items() if n} == {
        ("rain", "raw_rows"): 3, ("rain", "test_station_rows"): 1, ("rain", "clean_rows"): 1, ("rain", "fix_comma"): 1, ("rain", "fix_hour24"): 1}


def test_two_lag_estimates_agree_within_three_hours(spark):
    summary = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 5.0), (None, 5.0)], "damcode string, lag_median double")
    other = spark.createDataFrame([("a", 8), ("b", 9), ("d", 5)], "damcode string, xcorr_lag int")
    assert tuple(storms.lag_agreement(summary, other).first()) == (2, 1, 3)


def test_skill_medians_and_gains(spark):
    columns = "damcode string, horizon int, skill double, skill_high double"
    base = spark.createDataFrame([("a", 6, 0.1, 0.2), ("b", 6, 0.5, None), ("c", 6, -0.1, -0.4), ("a", 3, None, None)], columns)
    rows = {row.horizon: tuple(row)[1:] for row in models.skill_summary(base).collect()}
    assert rows == {6: (3, 0.1, pytest.approx(-0.1), 2, 1), 3: (1, None, None, 0, 0)}
    more = spark.createDataFrame([("a", 6, 0.3, 0.5), ("b", 6, 0.5, 0.1)], columns)
    gains = {row.damcode: row.gain_high for row in models.feature_ablation(base, more).collect()}
    assert gains == {"a": pytest.approx(0.3), "b": None}


def test_residuals_are_flagged_above_the_validation_threshold(spark):
    rows = [("a", at(hour), 6, "validation", float(hour)) for hour in range(201)] + [("a", at(300 + hour), 6, "test", error) for hour, error in enumerate((199.0, -199.1, 150.0))]
    rows += [("a", at(400), 3, "test", 999.0), ("b", at(1), 6, "validation", 0.0), ("b", at(2), 6, "test", 5.0)]
    preds = spark.createDataFrame([(*row, 0.0) for row in rows], "damcode string, ts timestamp_ntz, horizon int, split string, y double, pred double")
    report = models.residual_anomalies(models.flag_residuals(preds)).collect()
    assert [tuple(row) for row in report] == [("a", 199.0, 1, 3)]  # b never erred in validation and has no threshold


def test_digest_lists_danger_sites_by_urgency(spark):
    rows = [("a", "Han", "danger", 3, None), ("b", "Geum", "danger", 0, 0), ("c", "Han", "warn", None, 1), ("d", "Nak", "ok", None, None), ("e", "Nak", None, None, None)]
    table = spark.createDataFrame([(at(0), site, site.upper(), *rest) for site, *rest in rows] + [(at(1), "d", "D", "Nak", "ok", None, None)],
                                  "ts timestamp_ntz, damcode string, name string, basin string, status string, to_plan int, to_guide int")
    first, second = reservoir.alert_digest(table).orderBy("ts").collect()
    assert tuple(first)[1:] == (2, 1, 1, 1, {"Han": 2, "Geum": 1}, ["B", "A"], [0, 3], ["Geum", "Han"])
    assert tuple(second)[1:] == (0, 0, 1, 0, {}, None, None, None)


def test_layouts_agree_and_series_nest(spark, scratch_dir):
    rows = [("a", at(hour), None if hour == 1 else float(hour), 2022 + hour % 2) for hour in (2, 0, 1)]
    grid = spark.createDataFrame(rows, "damcode string, ts timestamp_ntz, inflow double, year int").withColumns(
        {name: F.lit(1.5) for name in ("outflow", "storage", "level_m", "rain_mm")})
    report = {row.layout: row for row in layouts.compare_layouts(spark, grid, scratch_dir).collect()}
    assert report.keys() == {"csv", "parquet", "parquet_by_year"} and all(row.rows == 3 and row.agrees and row.bytes > 0 for row in report.values())
    assert report["parquet_by_year"].files == 2
    nested = {row.year: row for row in layouts.export_nested(grid, f"{scratch_dir}/nested").collect()}
    assert (nested[2022].ts, nested[2022].inflow, nested[2023].inflow) == ([at(0), at(2)], [0.0, 2.0], [None])
    assert spark.read.json(f"{scratch_dir}/nested").count() == 2
