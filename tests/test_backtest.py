"""The replay backtest on planted issue hours with results worked out by hand."""

import datetime as dt

import pytest

from hydrospark.operators import models, replay, reservoir


def test_alerts_are_counted_against_what_happened(spark):
    rows = [  # status, complete, level, highest level, mean outflow, kind; the design level is 10 and the outflow 10
        ("danger", True, 5.0, 11.0, 10.0, "dam"),          # hit
        ("danger", True, 5.0, 9.0, 10.0, "dam"),           # false alarm, no action
        ("danger", True, 5.0, 9.0, 22.0, "dam"),           # false alarm, the operator acted
        ("danger", True, 5.0, 9.0, 22.0, "regulating"),    # the same at a regulating reservoir
        ("warn", True, 5.0, 10.0, 10.0, "dam"),            # miss
        ("ok", True, 5.0, 6.0, 30.0, "dam"),               # quiet, though the operator acted
        ("ok", True, 10.0, 12.0, 10.0, "dam"),             # already at the design level
        (None, True, 5.0, 6.0, 10.0, "dam"),               # no forecast
        ("ok", False, 5.0, 6.0, 10.0, "dam"),              # levels missing later
    ]
    table = spark.createDataFrame([("s", *row, 10.0, 10.0) for row in rows], "scenario string, status string, complete boolean, "
                                  "L0 double, actual_max double, actual_out_mean double, kind string, plan double, O0 double")
    assert replay.alert_confusion(table).first().asDict() == {
        "scenario": "s", "gap": 2, "already": 1, "tp": 1, "fp": 3, "fn": 1, "tn": 1, "acted_danger": 3, "acted_ok": 1,
        "fp_regulating": 1, "fp_dam": 2, "fp_dam_acted": 1}


def test_level_errors_of_actual_and_forecast_inflow(spark):
    step = 1 / reservoir.C  # the flow that adds one unit of storage an hour; ten units are one metre
    actual, forecast, none = [step] * 12, [2 * step] * 12, [0.0] * 12
    rows = [("s", "a", 0, 1.0, none, actual), ("s", "a", 1, 200.0, none, actual), ("s", "a", 2, 1.0, none, [None] + actual[1:])]
    table = spark.createDataFrame(
        [(*row, forecast, "ok", True, 10.5, 20.0, 100.0, 0.5, 12.0, [0.0, 1000.0], [0.0, 100.0]) for row in rows],
        "scenario string, damcode string, step int, I0 double, _o array<double>, _i array<double>, path array<double>, status string, "
        "complete boolean, L0 double, plan double, S0 double, off double, actual_max double, cs array<double>, cl array<double>")
    errors = replay.level_error_attribution(table).first()
    # Peaks are 11.7 m with the actual and 12.9 m with the forecast inflow; only the first hour's inflow rises steeply.
    assert (errors.eng_n, errors.fc_n, errors.fc_big_n) == (2, 2, 1)
    assert (errors.eng_sum, errors.fc_sum, errors.fc_big_sum) == pytest.approx((0.6, 1.8, 0.9))


def test_lead_is_counted_back_from_the_operators_action(spark):
    outflow = {"a": [10, 10, 10, 10, 10, 22, 30], "b": [10, 10, 22, 22, 22, 22, 22], "c": [10] * 7, "weir": [10, 99, 99, 99, 99, 99, 99]}
    status = {"a": ["ok", "ok", "warn", "warn", "danger", "danger", "danger"], "b": ["warn"] * 7, "c": ["danger"] * 7, "weir": ["ok"] * 7}
    played = spark.createDataFrame([("s", site, at, float(flow)) for site, flows in outflow.items() for at, flow in enumerate(flows)],
                                   "scenario string, damcode string, step int, O double")
    judged = spark.createDataFrame([("s", site, at, one, 5.0, 10.0) for site, all_ in status.items() for at, one in enumerate(all_)],
                                   "scenario string, damcode string, step int, status string, L0 double, plan double")
    kinds = spark.createDataFrame([("a", "dam"), ("b", "regulating"), ("c", "dam"), ("weir", "weir")], "damcode string, kind string")
    leads = {row.damcode: tuple(row)[2:] for row in replay.warning_lead_time(judged, played, kinds).collect()}
    assert leads == {"a": (5, True, 3, 1), "b": (2, False, None, None)}


def test_scorecard_pools_counts_not_ratios(spark):
    counts = spark.createDataFrame([("s", 1, 1, 0), ("t", 3, 0, 1)], "scenario string, tp long, fp long, fn long")
    errors = spark.createDataFrame([("s", 1.0, 1, 2.0, 1, 0.0, 0), ("t", 9.0, 3, 6.0, 3, 4.0, 2)],
                                   "scenario string, eng_sum double, eng_n long, fc_sum double, fc_n long, fc_big_sum double, fc_big_n long")
    leads = spark.createDataFrame([("s", True, 2, None), ("t", True, 4, 1), ("t", True, None, None), ("t", False, None, None)],
                                  "scenario string, judged boolean, lead int, lead_danger int")
    cards = {row.scenario: tuple(row)[1:] for row in replay.backtest_scorecard(counts, errors, leads).collect()}
    assert cards["s"] == (0.5, 1.0, 1.0, 2.0, None, 1.0, 2.0, None)
    assert cards["t"] == (1.0, 0.75, 3.0, 2.0, 2.0, 0.5, 4.0, 1.0)
    assert cards[None] == (0.8, 0.8, 2.5, 2.0, 2.0, pytest.approx(2 / 3), 3.0, 1.0)


def test_trace_around_the_worst_episode_and_median_gain(spark):
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=at) for at in range(100)]
    table = spark.createDataFrame([("a", ts, 6, 50.0 if at in (40, 90) else 1.0, 20.0 if at == 90 else 1.0, at in (40, 90)) for at, ts in enumerate(hours)],
                                  "damcode string, ts timestamp_ntz, horizon int, y double, pred double, flagged boolean").selectExpr("*", "y - pred AS residual")
    trace = models.worst_episode_trace(table, models.anomaly_episodes(table), table).orderBy("target_ts").collect()
    assert [trace[0].target_ts, trace[-1].target_ts] == [hours[10], hours[82]] and len(trace) == 73
    assert (trace[36].actual, trace[36].predicted) == (50.0, 1.0)
    gains = spark.createDataFrame([(6, 0.1, 0.5, 0.6), (6, 0.3, 0.5, 0.9), (6, None, 0.5, 0.8), (3, 9.0, 0.0, 9.0)],
                                  "horizon int, gain_high double, skill_base double, skill_up double")
    assert tuple(models.median_gain(gains).first()) == (2, pytest.approx(0.2), 3, pytest.approx(0.3))


def test_forecasts_of_surging_inflow_fall_short(spark):
    hours = [dt.datetime(2024, 1, 1, at) for at in range(4)]
    # Inflow now is 10: 40 and 30 later are surges, 20 is not, and the last hour has no forecast.
    later = [40.0, 30.0, 20.0, 90.0]
    targets = spark.createDataFrame([(site, ts, 10.0, y, y, y, y) for site in ("a", "calm") for ts, y in zip(hours, later if site == "a" else [10.0] * 4)],
                                    "damcode string, ts timestamp_ntz, s3 double, y3 double, y6 double, y9 double, y12 double")
    forecasts = spark.createDataFrame([(site, ts, 6, pred) for site in ("a", "calm") for ts, pred in zip(hours, [10.0, 45.0, 1.0, None])],
                                      "damcode string, ts timestamp_ntz, horizon int, pred double")
    found = {row.damcode: tuple(row)[1:] for row in models.surge_underforecast(forecasts, targets).collect()}
    assert found == {"a": (6, 2, 0.875, 0.5), "calm": (6, 0, None, None), None: (6, 2, 0.875, 0.5)}
