import datetime as dt

import pytest
from pyspark.sql import functions as F
from hydrospark.operators import storms as S

ANALYSIS = [
    "profile_raw", "cast_loss", "site_quality", "coverage_report", "inflow_rollup", "cleaning_digest",
    "series_slice", "hourly_features", "forecast_targets", "storm_events", "response_lags", "lag_summary",
    "largest_events", "interpolate_gaps", "upstream_features", "representative_event", "cross_correlation_lag",
]

GRID_SCHEMA = "damcode string, ts timestamp_ntz, hidx int, inflow double, rain_mm double, outflow double, storage_pct double"


def grid_of(spark, site, inflow, rain, start=dt.datetime(2023, 7, 1)):
    rows = [(site, start + dt.timedelta(hours=i), 152000 + i, inflow[i], rain[i], 1.0, 50.0) for i in range(len(inflow))]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_storm_events_example(spark):
    rain = [0.0] * 50
    for h, v in [(30, 10.0), (31, 25.0), (37, 5.0), (44, 40.0)]:
        rain[h] = v
    g = grid_of(spark, "s", [1.0] * 50, rain, start=dt.datetime(2023, 7, 1)).withColumn("hidx", F.col("hidx") - 152000)
    ev = sorted(S.storm_events(g).collect(), key=lambda r: r["start_hidx"])
    assert [(r["start_hidx"], r["end_hidx"], r["total_mm"]) for r in ev] == [(30, 37, 40.0), (44, 44, 40.0)]
    assert ev[0]["peak_hidx"] == 31 and ev[0]["centroid"] == pytest.approx(31.5)


def test_response_lag_example(spark):
    rain = [0.0] * 120
    rain[30:33] = [10.0, 25.0, 5.0]
    inflow = [10.0] * 120
    inflow[39:42] = [40.0, 100.0, 40.0]
    g = grid_of(spark, "s", inflow, rain).withColumn("hidx", F.col("hidx") - 152000)
    events = S.storm_events(g, min_total=30)
    lags = S.response_lags(g, events).collect()
    assert len(lags) == 1
    r = lags[0]
    assert (r["base_inflow"], r["peak_inflow"], r["inflow_peak"], r["lag_h"]) == (10.0, 60.0, 40, 9)
    assert r["lag_centroid_h"] == pytest.approx(9.125)


def test_fixed_delay_is_the_median_lag(spark):
    n, delay = 3000, 7
    rain = [0.0] * n
    inflow = [5.0] * n
    for start in range(100, n - 200, 300):
        rain[start] = 40.0
        for k in range(-1, 2):
            inflow[start + delay + k] = 80.0 if k == 0 else 40.0
    g = grid_of(spark, "s", inflow, rain).withColumn("hidx", F.col("hidx") - 152000)
    lags = S.response_lags(g, S.storm_events(g))
    summary = {r["damcode"]: r for r in S.lag_summary(lags).collect()}
    assert summary["s"]["lag_median"] == delay and summary[None]["sites"] == 1
    xc = S.cross_correlation_lag(g, S.lag_summary(lags)).collect()
    assert xc[0]["xcorr_lag"] == delay
