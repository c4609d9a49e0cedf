"""Text and folder layouts that keep every value, on made-up rows."""

import datetime as dt

import pytest

from hydrospark.operators import clean
from hydrospark.plans import jobs
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import RAW_COLUMNS, text_schema

TEXTS = [None, "", " pad ", "a,b", 'q"uo"te', '"', '""', '","', "line\nbreak\r\nand\rmore", "댐 한글", "\\", "\\N", '\\"', "#c", "\t", "null", "NaN"]


def test_delimited_text_keeps_every_value(spark, scratch_dir):
    numbers = [None, 0.1 + 0.2, -1e-300, float("nan"), 1e300]
    rows = [(text, numbers[at % 5], dt.datetime(2020, 1, 1, 1, 2, 3, 456789) if at % 3 else None, at % 2 == 0 or None) for at, text in enumerate(TEXTS)]
    table = spark.createDataFrame([*rows, rows[2]], "name string, value double, ts timestamp_ntz, flag boolean")
    tables = {"full": table, "turned": table.select("flag", "value", "name"), "empty": table.where("false")}
    for _ in range(2):  # a second run leaves one copy
        report = {row.table_name: (row.rows, row.same) for row in L.export_delimited(spark, tables, f"{scratch_dir}/out").collect()}
        assert report == {"full": (len(rows) + 1, True), "turned": (len(rows) + 1, True), "empty": (0, True)}
    back = L.read_delimited(spark, f"{scratch_dir}/out/full", table.schema).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, table.collect()))
    with pytest.raises(ValueError):
        L.write_delimited(table.select("name"), f"{scratch_dir}/one")


def test_a_changed_copy_is_not_the_same(spark, scratch_dir, monkeypatch):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "name string, n int")
    own = L.read_delimited
    for change in (lambda df: df.distinct(), lambda df: df.unionAll(df.limit(1)), lambda df: df.replace("b", "c")):
        monkeypatch.setattr(L, "read_delimited", lambda *args, change=change: change(own(*args)))
        assert not L.export_delimited(spark, {"t": table}, f"{scratch_dir}/out").first().same


def test_keys_of_folders_stay_text(spark, scratch_dir):
    keys = [("0012", "a b", "2020"), ("12", " pad ", "02020"), ("A/b", "x%:=", "2020"), ("a/b", "", "2020"), ("1e3", "NaN", "2020"), ("2020-01-01", "null", "1"), ("댐", "é", "1")]
    table = spark.createDataFrame([("v", *key) for key in keys], "v string, damcode string, station string, year string")
    L.write_keyed_folders(table, f"{scratch_dir}/keyed", ["damcode", "station", "year"])
    back = L.read_keyed_folders(spark, f"{scratch_dir}/keyed", ["v"], ["damcode", "station", "year"])
    assert sorted(tuple(row) for row in back.collect()) == sorted(("v", *key) for key in keys)


def test_clean_tables_from_folders_equal_those_from_the_feeds(spark, scratch_dir):
    def feed(name, *rows):
        return spark.createDataFrame([tuple(row.get(column) for column in RAW_COLUMNS[name]) for row in rows], text_schema(RAW_COLUMNS[name]))

    site = [{"q_damcode": code, "q_from": "20230101", "q_to": "20231231", "obsrdt": stamp, "inflowqy": value}
            for code in ("0012", "12") for stamp, value in (("12-31 23시 ", "1,000.5"), ("12-31 24시 ", "7"), ("12-31 24시 ", "7"), ("13-01 01시 ", "3"))]
    gauge = [{"q_damcode": "0012", "q_stn": " 7", "q_from": "20230101", "q_to": "20231231", "obsrdt": stamp, "hourrf": "1", "hourwal": "2"}
             for stamp in ("2023-12-31 24:00", "2024-01-01 00:00", "later")]
    feeds = {"dam_hourly": feed("dam_hourly", *site), "rain_hourly": feed("rain_hourly", *gauge), "level_hourly": feed("level_hourly", *gauge),
             "dam_daily": feed("dam_daily", {"q_damcode": "0012", "q_from": "20230101", "q_to": "20231231", "obsryymtde": "2023-02-30", "prcptqy": "1"},
                               {"q_damcode": "0012", "q_from": "20230101", "q_to": "20231231", "obsryymtde": "2023-02-28", "prcptqy": "1"})}
    for name, rows in feeds.items():
        keys = {"damcode": rows.q_damcode, "year": rows.q_from.substr(1, 4)} | ({"station": rows.q_stn} if "q_stn" in rows.columns else {})
        L.write_keyed_folders(rows.withColumns(keys).drop("q_damcode", "q_stn", "q_from", "q_to"), f"{scratch_dir}/raw/{name}", sorted(keys, key=["damcode", "station", "year"].index))
    none = spark.createDataFrame([], "q_damcode string, excllncobsrvtcode string, walobsrvtcode string, obsrvtNm string")
    report = jobs.folder_warehouse(spark, f"{scratch_dir}/raw", none, none, f"{scratch_dir}/out").collect()
    assert {tuple(row) for row in report} == {
        ("dam_hourly", "0012", None, "2023", 4, 3, 2), ("dam_hourly", "12", None, "2023", 4, 3, 2), ("dam_daily", "0012", None, "2023", 2, 1, 1),
        ("rain_hourly", "0012", " 7", "2023", 3, 2, 1), ("level_hourly", "0012", " 7", "2023", 3, 2, 1)}
    grid = clean.clean_site_hourly(feeds["dam_hourly"])
    back = spark.read.schema(grid.schema).parquet(f"{scratch_dir}/out/site_hourly")
    assert grid.count() == back.count() == 4 and grid.exceptAll(back).isEmpty()
    rain = clean.clean_gauges(feeds["rain_hourly"], feeds["level_hourly"], none, none).where("kind = 'rain'").drop("level_m", "flow")
    back = spark.read.schema(rain.schema).parquet(f"{scratch_dir}/out/rain_hourly")
    assert rain.count() == back.count() == 1 and rain.exceptAll(back).isEmpty()
