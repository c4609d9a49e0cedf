"""What the backtests stand on, on made-up sites with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrospark.operators import models, replay, reservoir

PEAK = dt.datetime(2022, 12, 31, 12)


def hour(step):
    return PEAK + dt.timedelta(hours=step - replay.BEFORE)


@pytest.fixture(scope="module")
def played(spark):
    """Site a has all readings; b lacks 25 levels and c 26, of which 25.5 may be missing; d lacks 22 issue hours of s3 and e 21, of which 21.9 may be."""
    gone = {"a": 0, "b": 25, "c": 26, "d": 22, "e": 21}
    readings, s3 = [], []
    for site, missing in gone.items():
        for step in range(replay.WINDOW_STEPS):
            level = None if site in "bc" and step < missing else 10.0 + step / 1000
            readings.append((site, hour(step), level, 50.12345, float(step), 2.0 * step, 0.25))
            s3.append((site, hour(step), None if site in "de" and step < missing else 1.0))
    banded = spark.createDataFrame(readings, "damcode string, ts timestamp_ntz, level_m double, storage double, inflow double, outflow double, rain_mm double")
    smooth = spark.createDataFrame(s3, "damcode string, ts timestamp_ntz, s3 double")
    picks = spark.createDataFrame([("20221231", PEAK, 9, 1)], "scenario string, peak_ts timestamp_ntz, index bigint, pick int")
    sites = spark.createDataFrame([(site,) for site in "abcde"], "damcode string")
    forecasts = spark.createDataFrame([("a", hour(step), fold, h, value + h + 0.06) for step in (3, 80) for fold, value in (("2020-2022", 100.0), ("2023-2025", 200.0))
                                       for h in (3, 6, 9, 12)], "damcode string, ts timestamp_ntz, model_fold string, horizon int, pred double")
    return picks, banded, smooth, sites, forecasts, replay.build_replay(picks, banded, smooth, sites, forecasts).cache()


def test_replayed_sites_and_hours(played):
    rows = {(row.damcode, row.step): row for row in played[-1].collect()}
    assert {site for site, _ in rows} == {"a", "b", "e"} and len(rows) == 3 * replay.WINDOW_STEPS
    first, third, late = rows["a", 0], rows["a", 3], rows["a", 80]
    assert (first.L, first.S, first.I, first.O, first.R) == (10.0, 50.123, None, 0.0, 0.3)  # an inflow of 0 isn't smoothed in
    assert (third.I, third.O, third.ts) == (2.0, 4.0, hour(3))
    # The peak is in 2022, so forecasts are those of the later years' model, and only up to the last issue hour.
    assert (third.P3, third.P6, third.P9, third.P12) == (203.1, 206.1, 209.1, 212.1) and late.P3 is None


def test_outcomes_of_issue_hours(played):
    rows = {(row.damcode, row.step): row for row in replay.observed_outcomes(played[-1]).collect()}
    assert len(rows) == 3 * replay.ISSUE_STEPS
    last = rows["a", 72]
    assert last.complete and last.actual_max == 10.08 and len(last.actual_levels) == 12
    assert last.actual_out_mean == pytest.approx(2 * sum(step - 1 for step in range(73, 85)) / 12)
    partly = rows["b", 20]  # levels are known from step 25 on
    assert not partly.complete and partly.actual_levels[:4] == [None] * 4 and partly.actual_max == 10.03


def test_catalog_names_the_busiest_rivers(spark, played):
    picks, *_, windows = played
    rivers = {"a": "Han", "b": "Geum", "c": "Nak", "d": None, "e": "Som", "f": "Geum"}
    sites = spark.createDataFrame(list(rivers.items()), "damcode string, river string")
    hot = [("a", 48, 3), ("b", 48, 2), ("f", 36, 2), ("c", 48, 1), ("d", 48, 9), ("e", 59, 1), ("e", 61, 5)]  # the last begins 13 hours after the peak
    flags = spark.createDataFrame([(site, hour(start + at), True) for site, start, n in hot for at in range(n)] + [("c", hour(50), False)], "damcode string, ts timestamp_ntz, hot boolean")
    row = replay.scenario_catalog(picks, windows, flags, sites).first()
    assert tuple(row) == ("20221231", PEAK, hour(0), 73, 3, "2023-2025", ["Geum", "Han", "Nak"])


def test_thresholds_of_assessable_sites(spark):
    curve = [(5.0, 80.0), (9.0, 90.0)]
    names = {"ok": 100.0, "high": 100.0, "bare": 100.0, "open": None, "flat": 100.0}
    sites = spark.createDataFrame([(code, code, "Han", "dam", plan, 95.0, 79.0, 110.0, 0.0 if code == "ok" else 60.0, 9.0, 7.0, code != "bare") for code, plan in names.items()],
                                  "damcode string, name string, river string, kind string, plan double, limit_level double, normal double, crest double, low double, "
                                  "capacity double, basin_km2 double, has_spec boolean")
    hours = spark.createDataFrame([(code, 101.0 if code == "high" else 100.5, float(at)) for code in names for at in range(20)], "damcode string, level_m double, outflow double")
    days = spark.createDataFrame([("ok", 25.0)], "damcode string, outflow double")
    curves = spark.createDataFrame([(code, curve) for code in names if code != "flat"], "damcode string, curve array<struct<storage:double,level:double>>")
    rows = reservoir.site_thresholds(sites, hours, days, curves).collect()
    assert [row.damcode for row in rows] == ["ok"]
    row = rows[0]  # a low level of 0 is unknown and taken from the curve; the normal level is below it
    assert (row.low, row.limit_level, row.normal, row.omax, row.plan) == (80.0, 95.0, None, 25.0, 100.0)


def test_inflow_path_runs_through_the_forecasts(spark):
    table = spark.createDataFrame([(10.0, 16.0, 10.0, 10.0, 40.0), (10.0, 1.0, None, 1.0, 1.0)], "i double, a double, b double, c double, d double")
    paths = [row.path for row in table.select(reservoir.inflow_path(F.col("i"), [F.col(c) for c in "abcd"]).alias("path")).collect()]
    assert paths == [[12, 14, 16, 14, 12, 10, 10, 10, 10, 20, 30, 40], None]
    early = reservoir.stand_in_forecasts(F.lit(10.0), F.lit(-8.0))
    assert spark.range(1).select(*early).first()[:] == (6.0, 2.0, 0.0, 0.0)


def test_scenarios_without_a_judged_site_have_a_row(spark):
    picks = spark.createDataFrame([("s",), ("t",)], "scenario string")
    rows = spark.createDataFrame([], "scenario string, damcode string, step int, status string, complete boolean, L0 double, plan double, actual_max double, actual_out_mean double, "
                                 "O0 double, kind string, S0 double, off double, cs array<double>, cl array<double>, _o array<double>, _i array<double>, path array<double>, I0 double")
    for report in (replay.alert_confusion(rows, picks), replay.level_error_attribution(rows, picks)):
        assert {row.scenario: set(row[1:]) for row in report.collect()} == {"s": {0}, "t": {0}}


def storms_of(spark, peaks):
    return spark.createDataFrame([("a", hidx, float(hidx)) for hidx in peaks], "damcode string, peak_hidx int, total_mm double")


def test_every_storm_has_hours_of_its_own(spark):
    start = dt.datetime(2006, 1, 1)
    grid = spark.createDataFrame([("a", start + dt.timedelta(hours=at), 1.0, 1.0, float(at), 1.0, 0.0) for at in range(160)],
                                 "damcode string, ts timestamp_ntz, level_m double, storage double, inflow double, outflow double, rain_mm double")
    s3 = grid.select("damcode", "ts", F.lit(1.0).alias("s3"))
    # Of 85 levels 25 may be missing, and of 73 issue hours of s3 21.  The storm at 26 lacks 22 of those, that at 149 lacks 26 levels.
    windows = replay.storm_windows(storms_of(spark, [26, 27, 60, 61, 148, 149]), grid, s3)
    assert {tuple(row) for row in windows.groupBy("scenario").count().collect()} == {(peak, 85) for peak in ("27", "60", "61", "148")}
    early = windows.where("scenario = '60' and step < 2").orderBy("step").collect()
    assert [row.inflow for row in early] == [12.0, 13.0] and early[0].ts == start + dt.timedelta(hours=12)


def test_release_advice_against_what_was_released(spark):
    flow = 1 / reservoir.C / 100  # fills a hundredth of a unit of storage an hour
    state = [("s", "a", step, 10.0, 100.0, 10.0, 1.0, [300 * flow] * 12, True) for step in range(3)]
    columns = "scenario string, damcode string, step int, L0 double, S0 double, O0 double, I0 double, path array<double>, valid boolean"
    rows = spark.createDataFrame(state, columns).withColumns({
        "ts": F.lit(dt.datetime(2022, 7, 1)).cast("timestamp_ntz"), "plan": F.lit(11.0), "limit_level": F.lit(None).cast("double"), "normal": F.lit(None).cast("double"),
        "low": F.lit(0.0), "omax": F.lit(1e9), "kind": F.lit("dam")})
    out = [[20.0] * 12, [40.0] * 12, [20.0] * 11 + [None]]
    outcomes = spark.createDataFrame([("s", "a", step, out[step], [200 * flow] * 12 if step else [None] + [200 * flow] * 11) for step in range(3)],
                                     "scenario string, damcode string, step int, _o array<double>, _i array<double>")
    curve = spark.createDataFrame([("a", [(0.0, 0.0), (1000.0, 100.0)])], "damcode string, curve array<struct<storage:double,level:double>>")
    picks = spark.createDataFrame([("s",), ("t",)], "scenario string")
    found = {row.scenario: tuple(row)[1:] for row in replay.release_advice_check(picks, rows, outcomes, curve).collect()}
    # Ten units fit under the design level; the path brings 36 in twelve hours and the river brought 24.
    forecast, actual = (((inflow - 10) / 12) / reservoir.C for inflow in (36, 24))
    both = (1, pytest.approx(actual / 40), 2, pytest.approx((forecast / 20 + forecast / 40) / 2))
    assert found == {"s": both, None: both, "t": (0, None, 0, None)}


def run_by_hand(run, level, storage, design, inflow, outflow, forecasts):
    """One flood in a lake of ten units of storage a metre, hour by hour; design is its highest level allowed."""
    off = level - storage / 10
    levels, releases = [], []
    for k in range(1, 73):
        path = {"operator": None, "foresight": inflow[k:k + 12]}.get(run)
        if run == "advised" and forecasts[k - 1] is not None:
            knots = [inflow[k - 1], *forecasts[k - 1]]
            path = [knots[j // 3] + (knots[j // 3 + 1] - knots[j // 3]) * (j % 3) / 3 if j < 12 else knots[4] for j in range(1, 13)]
        room = max((design - off) * 10, storage) - storage
        least = max([0.0] + [(sum(path[:j]) * reservoir.C - room) / (j * reservoir.C) for j in range(1, 13)]) if path else 0.0
        releases.append(max(outflow[k], least))
        storage += reservoir.C * (inflow[k] - releases[-1])
        levels.append(storage / 10 + off)
    return max(levels), sum(one > design + 0.001 for one in levels), max(releases)


def test_floods_run_again_under_the_release_advice(spark):
    inflow = [100.0 + (40.0 * step if step < 40 else 40.0 * (80 - step) if step < 80 else 0.0) for step in range(85)]
    outflow = [100.0 + 5.0 * step for step in range(85)]
    ahead = lambda step, share: None if step % 9 == 4 else [share * inflow[min(step + h, 84)] for h in (3, 6, 9, 12)]
    # Site a has forecasts that fall short, b lacks an inflow, c only one that no run needs, and w is a weir.
    floods = {("s", "a"): 0.7, ("t", "a"): 1.1, ("s", "b"): 1.0, ("s", "c"): 1.0, ("s", "w"): 1.0}
    rows = []
    for (scenario, site), share in floods.items():
        for step in range(85):
            gone = (site, step) in (("b", 83), ("c", 84))
            made = ahead(step, share) if step <= 72 else None
            rows.append((scenario, site, step, 50.5, 500.0, None if gone else inflow[step], outflow[step], *(made or [None] * 4)))
    played = spark.createDataFrame(rows, "scenario string, damcode string, step int, L double, S double, I double, O double, P3 double, P6 double, P9 double, P12 double")
    thresholds = spark.createDataFrame([(site, "weir" if site == "w" else "dam", 52.0, [(0.0, 0.0), (500.0, 50.0), (1000.0, 100.0)]) for site in "abcw"],
                                       "damcode string, kind string, plan double, curve array<struct<storage:double,level:double>>")
    found = {(row.scenario, row.damcode): tuple(row)[2:] for row in replay.advised_operation(played, thresholds).collect()}
    assert set(found) == {("s", "a"), ("t", "a"), ("s", "c")}
    for (scenario, site), result in found.items():
        forecasts = [ahead(step, floods[scenario, site]) for step in range(73)]
        expected = [value for run in ("operator", "foresight", "advised") for value in run_by_hand(run, 50.5, 500.0, 52.0, inflow, outflow, forecasts)]
        assert result == pytest.approx(expected), (scenario, site)
    operator, foresight, advised = (found["s", "a"][at] for at in (0, 3, 6))
    assert operator > 53 and foresight == pytest.approx(52.0) and foresight < advised < operator


def test_forecasts_may_know_the_rain_to_come(spark):
    start = dt.datetime(2021, 1, 1)
    rain = [float((7 * at) % 11 == 0) * (at % 5) for at in range(600)]
    hours = [("a", start + dt.timedelta(hours=at) + dt.timedelta(days=1000 * half), rain[at], 10.0) for half in (0, 1) for at in range(600)]
    mart = models.with_rain_sums(spark.createDataFrame(hours, "damcode string, ts timestamp_ntz, rain_mm double, s3 double").withColumn("hidx", F.lit(0)), (3, 6))
    # Inflow later is what it is now and ten times the rain until then.
    mart = mart.withColumns({f"y{h}": F.col("s3") + 10 * F.col(f"coming{h}") for h in (3, 6)})
    error = {}
    for features in (["s3", "rain_mm"], ["s3", "rain_mm", "coming_rain"]):
        made = models.crossfit_forecasts(mart, features, (3, 6), min_rows=100)[1].join(mart, ["damcode", "ts"])
        rows = made.groupBy("horizon").agg(F.avg(F.abs(F.col("pred") - F.when(F.col("horizon") == 3, F.col("y3")).otherwise(F.col("y6")))).alias("e")).collect()
        error[len(features)] = {row.horizon: row.e for row in rows}
    assert all(error[3][h] < 0.1 * error[2][h] for h in (3, 6)), error
    kept = models.persistence(mart.withColumn("model_fold", F.lit("x")), (3, 6)).where("pred = 10.0")
    assert kept.count() == 2 * mart.count()
