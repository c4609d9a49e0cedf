import datetime as dt
import math

import pytest
from hydrospark.operators import models as M


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_episodes_are_runs_of_flagged_rows(spark):
    ts = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(8)]
    flags = [False, True, True, False, True, False, True, True]
    res = [0.0, 5.0, -7.0, 0.0, 3.0, 0.0, 2.0, -2.0]
    df = spark.createDataFrame([("s", t, f, r, 1.0) for t, f, r in zip(ts, flags, res)],
                               "damcode string, ts timestamp_ntz, flagged boolean, residual double, threshold double")
    ep = sorted(M.anomaly_episodes(df).collect(), key=lambda r: r["start_ts"])
    assert [(r["hours"], r["worst"]) for r in ep] == [(2, -7.0), (1, 3.0), (2, 2.0)]
