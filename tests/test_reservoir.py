import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrospark.functions import level_at, storage_at, with_curve_lookup
from hydrospark.operators import reservoir as R

CURVE = [(0.0, 100.0), (100.0, 110.0), (200.0, 120.0)]


def state(spark, rows):
    """rows: (site, ts, inflow) with the worked-example reservoir: S0 100, L0 110, O0 100."""
    data = [(site, ts, 110.0, 100.0, 100.0, float(i), [float(i)] * 12, True, 111.0, 109.0, 110.0, 100.0, 500.0,
             [{"storage": s, "level": lv} for s, lv in CURVE]) for site, ts, i in rows]
    df = spark.createDataFrame(
        data, "damcode string, ts timestamp_ntz, L0 double, S0 double, O0 double, I0 double, path array<double>, "
              "valid boolean, plan double, limit_level double, normal double, low double, omax double, "
              "curve array<struct<storage:double,level:double>>")
    return R.with_curve_arrays(df)


def test_worked_reservoir_examples(spark):
    rows = [("july", dt.datetime(2023, 7, 15, 12), 600), ("jan", dt.datetime(2023, 1, 15, 12), 200),
            ("calm", dt.datetime(2023, 1, 15, 12), 50)]
    st = state(spark, rows)
    out = {r["damcode"]: r for r in R.assess(st.drop("cs", "cl"), st.select("damcode", "cs", "cl")).collect()}
    j, w, c = out["july"], out["jan"], out["calm"]
    assert j["max_level"] == pytest.approx(112.16) and (j["to_plan"], j["to_guide"], j["status"]) == (6, 0, "danger")
    assert j["guide_level"] == 109.0 and j["q"] == pytest.approx(368.52, abs=0.01)
    assert j["volume_m3"] == pytest.approx(15_920_000, rel=1e-3) and j["q_drain"] == pytest.approx(715.74, abs=0.01)
    assert w["max_level"] == pytest.approx(110.432) and (w["to_plan"], w["to_guide"], w["status"]) == (None, 1, "warn")
    assert w["q"] == 0 and w["volume_m3"] == pytest.approx(4_320_000) and w["q_drain"] == pytest.approx(200.0)
    assert c["max_level"] == pytest.approx(109.982) and (c["to_plan"], c["to_guide"], c["status"]) == (None, None, "ok")
    assert c["q_drain"] is None and c["advice"] == "sufficient" and w["advice"] == "hold"


def test_season_edges(spark):
    ts = [dt.datetime(2023, 6, 20), dt.datetime(2023, 6, 21), dt.datetime(2023, 9, 20), dt.datetime(2023, 9, 21)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    g = R.guide_level(F.col("ts"), F.lit(109.0), F.lit(110.0), F.lit(111.0), F.lit(100.0))
    assert [r[0] for r in df.select(g["name"]).collect()] == ["normal", "limit", "limit", "normal"]


def test_curve_lookup_extrapolates_and_flat_segment(spark):
    curves = spark.createDataFrame([("a", [{"storage": s, "level": lv} for s, lv in CURVE]),
                                    ("flat", [{"storage": 0.0, "level": 1.0}, {"storage": 0.0, "level": 2.0},
                                              {"storage": 10.0, "level": 3.0}])],
                                   "damcode string, curve array<struct<storage:double,level:double>>")
    pts = spark.createDataFrame([("a", 150.0, 112.0), ("a", 250.0, None), ("a", -50.0, None), ("flat", 5.0, None)],
                                "damcode string, storage double, level_m double")
    out = pts.join(with_curve_lookup(curves), "damcode").select(
        "damcode", "storage", level_at("storage").alias("lv"), storage_at("level_m").alias("st")).collect()
    got = {(r["damcode"], r["storage"]): (r["lv"], r["st"]) for r in out}
    assert got[("a", 150.0)] == (pytest.approx(115.0), pytest.approx(120.0))
    assert got[("a", 250.0)][0] == pytest.approx(125.0) and got[("a", -50.0)][0] == pytest.approx(95.0)
    assert got[("flat", 5.0)][0] == pytest.approx(2.5)


def test_curve_fit_bins_and_running_max(spark):
    rows = [("s", float(s), 100.0 + s / 10.0) for s in range(1, 1001)]
    rows += [("few", float(s), 1.0) for s in range(1, 100)]
    curves = {r["damcode"]: r for r in R.fit_storage_curves(
        spark.createDataFrame(rows, "damcode string, storage double, level_m double")).collect()}
    assert "few" not in curves
    pts = curves["s"]["curve"]
    assert curves["s"]["points"] == 41 and len(pts) == 41
    assert all(a["storage"] < b["storage"] and a["level"] <= b["level"] for a, b in zip(pts, pts[1:]))
    assert pts[-1]["storage"] == pytest.approx(round(pts[-2]["storage"] * 1.35, 3), abs=1e-3)
