import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hydrospark.operators import clean as C
from hydrospark.sources.raw import RAW_COLUMNS, text_schema

CLEANING = [
    "normalize_measures", "repair_timestamps", "dedupe_readings", "mask_spikes", "clean_site_hourly",
    "fill_hourly_grid", "clean_site_daily", "exclude_test_stations", "clean_gauges", "clean_weather",
    "site_dimension", "read_raw",
]


def site_rows(spark, rows):
    cols = RAW_COLUMNS["dam_hourly"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, text_schema(cols))


def base(obsrdt, inflow="1", **kw):
    r = {"q_damcode": "1001234", "q_from": "20230101", "q_to": "20231231", "obsrdt": obsrdt,
         "inflowqy": inflow, "totdcwtrqy": "1", "rsvwtqy": "10", "rsvwtrt": "50", "lowlevel": "100", "rf": "0"}
    r.update(kw)
    return r


def test_numbers_and_flags(spark):
    df = site_rows(spark, [base("01-01 01시 ", inflow=v, rsvwtqy=s) for v, s in
                           [("54.583", "1,857.835"), ("", "-"), ("abc", " 3 "), ("-3.5", "NaN"), ("1.2.3", "null")]])
    out = {r["inflow"]: r for r in C.normalize_measures(df).collect()}
    assert out[54.583]["storage"] == 1857.835 and out[54.583]["fix_comma"]
    assert out[-3.5]["inflow_le0"] and out[-3.5]["storage"] is None
    nulls = [r for r in C.normalize_measures(df).collect() if r["inflow"] is None]
    assert len(nulls) == 3 and not any(r["inflow_le0"] for r in nulls)


def test_hour_24_crosses_day_and_year(spark):
    df = site_rows(spark, [base("01-01 24시 "), base("12-31 24시 "), base("02-29 01시 "), base("13-01 01시 ")])
    out = sorted(C.repair_timestamps(df, "site").select("ts", "hidx", "fix_hour24", "year").collect())
    assert out == [
        Row(ts=dt.datetime(2023, 1, 2, 0, 0), hidx=149040, fix_hour24=True, year=2023),
        Row(ts=dt.datetime(2024, 1, 1, 0, 0), hidx=157776, fix_hour24=True, year=2024),
    ]


def test_duplicate_winner_is_highest_inflow_null_last(spark):
    df = site_rows(spark, [base("03-01 05시 ", inflow=v) for v in ["5", "7", None]])
    typed = C.normalize_measures(C.repair_timestamps(df, "site"))
    out = C.dedupe_site_hours(typed).collect()
    assert len(out) == 1 and out[0]["inflow"] == 7.0


def test_tied_repeats_merge_flags(spark):
    df = site_rows(spark, [base("03-01 24시 ", inflow="1,000"), base("03-02 00시 ", inflow="1000")])
    typed = C.normalize_measures(C.repair_timestamps(df, "site"))
    out = C.dedupe_site_hours(typed).collect()
    assert len(out) == 1 and out[0]["fix_comma"] and out[0]["fix_hour24"]


def test_spike_masked_and_adjacent_pair_shielded(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [("s", start + dt.timedelta(hours=i), 10.0) for i in range(5000)]
    rows[2500] = ("s", rows[2500][1], 1e6)
    pair = [("p", start + dt.timedelta(hours=i), 10.0) for i in range(5000)]
    pair[100] = ("p", pair[100][1], 1e6)
    pair[101] = ("p", pair[101][1], 1e6)
    df = spark.createDataFrame(rows + pair, "damcode string, ts timestamp_ntz, inflow double")
    out = C.mask_spikes(df).where("inflow_outlier").collect()
    assert [(r["damcode"], r["inflow_raw"]) for r in out] == [("s", 1e6)]
    assert out[0]["inflow"] is None


def test_grid_fills_gaps(spark):
    df = site_rows(spark, [base("01-01 01시 "), base("01-01 02시 "), base("01-01 05시 ")])
    grid = C.clean_site_hourly(df).orderBy("hidx").collect()
    assert [r["is_gap"] for r in grid] == [False, False, True, True, False]
    assert grid[2]["inflow"] is None and grid[2]["fix_comma"] is False


def test_grid_ignores_input_order_and_partitions(spark, odd_dir):
    from hydrospark.sources.raw import RawTables

    raw = RawTables(spark, odd_dir).dam_hourly
    a = C.clean_site_hourly(raw)
    b = C.clean_site_hourly(raw.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weather_rain_rules(spark):
    cols = RAW_COLUMNS["asos_hourly"]
    vals = [("", ""), ("2.5", "9"), ("", "1"), ("2.5", "")]
    rows = []
    for i, (rn, fl) in enumerate(vals):
        r = dict.fromkeys(cols)
        r.update({"q_stn": "90", "q_from": "20230101", "q_to": "20231231", "tm": f"2023-01-01 0{i}:00",
                  "rn": rn, "rnQcflg": fl})
        rows.append(tuple(r[c] for c in cols))
    df = spark.createDataFrame(rows, text_schema(cols))
    out = [r["rain_mm"] for r in C.clean_weather(df).orderBy("ts").collect()]
    assert out == [0.0, None, None, 2.5]


def test_site_kind_and_basin(spark):
    codes = spark.createDataFrame(
        [("1000001", "가나댐"), ("2000002", "다라보"), ("3000003", "마바조정지"), ("9000004", "사아하굿둑")],
        "damcode string, damnm string")
    specs = spark.createDataFrame(
        [("가나 댐(구)", "강", "1,200", None, None, "10", None, None, None, "0")], text_schema(RAW_COLUMNS["dam_specs"]))
    out = {r["damcode"]: r for r in C.site_dimension(codes, specs).collect()}
    assert [out[c]["kind"] for c in sorted(out)] == ["dam", "weir", "regulating", "barrage"]
    assert out["1000001"]["basin_km2"] == 1200.0 and out["1000001"]["basin"] == "한강"
    assert out["9000004"]["basin"] == "기타" and not out["2000002"]["judgeable"]


def test_spike_floor_stands_in_for_small_neighbours(spark):
    start = dt.datetime(2023, 1, 1)
    rows = spark.createDataFrame([("a", start + dt.timedelta(hours=at), 0.001 if at % 2000 else 0.5) for at in range(4001)], "damcode string, ts timestamp_ntz, inflow double")
    masked = {floor: C.mask_spikes(rows, floor=floor).where("inflow_outlier").count() for floor in (0.0, 0.04, 1.0)}
    assert masked == {0.0: 3, 0.04: 3, 1.0: 0}


def test_each_rule_left_out_changes_what_it_should(spark, small_dir, scratch_dir):
    from hydrospark.plans import analysis, jobs

    rows = {row.left_out: row for row in jobs.cleaning_effect(spark, small_dir, scratch_dir).collect()}
    assert rows.keys() == {"none", "comma", "hour24", "spikes", "nonpositive"}
    fleet = analysis.lag_summary(spark, small_dir).where("damcode is null").first()
    assert (rows["none"].sites, rows["none"].events, rows["none"].lag_median) == (fleet.sites, fleet.events, fleet.lag_median)
    assert (rows["nonpositive"].hours, rows["nonpositive"].mae_persist) == (rows["none"].hours, rows["none"].mae_persist)
    assert rows["comma"].hours < rows["none"].hours > rows["hour24"].hours and rows["spikes"].hours >= rows["none"].hours


def test_stamps_are_matched_once_per_row(spark):
    rows = spark.range(3).select(F.concat(F.lit(" 2020-12-3"), F.col("id").cast("string"), F.lit(" 24:00")).alias("obsrdt"))
    stamped = C.repair_timestamps(rows, "gauge")
    assert stamped._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert [str(row.ts) for row in stamped.orderBy("ts").collect()] == ["2020-12-31 00:00:00", "2021-01-01 00:00:00"]
