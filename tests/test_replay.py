import datetime as dt

from pyspark.sql import functions as F

from hydrospark.operators import replay as B
from hydrospark.operators import reservoir as R

PEAK = dt.datetime(2023, 7, 15, 12)


def test_pick_distance_rule(spark):
    hours = [240, 239, -217, -216]
    df = spark.createDataFrame([(PEAK + dt.timedelta(hours=h), h) for h in hours], "ts timestamp_ntz, h int")
    allowed = {r["h"]: r["ok"] for r in df.select("h", B.allowed_after(F.col("ts"), PEAK, 10).alias("ok")).collect()}
    assert allowed == {240: True, 239: False, -217: True, -216: False}


def test_greedy_picks_in_time_order(spark):
    rows = [(PEAK, 10), (PEAK + dt.timedelta(hours=5), 9), (PEAK + dt.timedelta(hours=300), 8),
            (PEAK - dt.timedelta(hours=400), 7), (dt.datetime(2026, 1, 2), 50)]
    index = spark.createDataFrame(rows, "ts timestamp_ntz, index bigint")
    picks = B.pick_scenarios(spark, index, n=6, days=10).collect()
    assert [(p["peak_ts"], p["pick"]) for p in picks] == [
        (PEAK - dt.timedelta(hours=400), 3), (PEAK, 1), (PEAK + dt.timedelta(hours=300), 2)]
    assert picks[1]["scenario"] == "20230715"


def test_surge_index_sums_twelve_timestamps(spark):
    flags = spark.createDataFrame(
        [("a", dt.datetime(2023, 7, 1) + dt.timedelta(hours=i), i % 2 == 0, False) for i in range(20)],
        "damcode string, ts timestamp_ntz, surge boolean, hot boolean")
    idx = {r["ts"]: r["index"] for r in B.surge_index(flags).collect()}
    assert idx[dt.datetime(2023, 7, 1)] == 1 and idx[dt.datetime(2023, 7, 1, 19)] == 6


def test_alert_board_orders_by_urgency(spark):
    ts = dt.datetime(2023, 7, 15, 12)
    rows = [("ok1", "ok", None, None), ("w2", "warn", None, 5), ("d1", "danger", 3, 0), ("d0", "danger", 1, 0),
            ("w1", "warn", None, 2), ("none", None, None, None)]
    df = spark.createDataFrame([(c, ts, s, p, g, 105.0, 100.0, 110.0) for c, s, p, g in rows],
                               "damcode string, ts timestamp_ntz, status string, to_plan int, to_guide int, "
                               "L0 double, low double, plan double")
    board = R.alert_board(df, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["damcode"]) for r in board] == [(1, "d0"), (2, "d1"), (3, "w1")]
    assert board[0]["fill"] == 0.5
