"""Scenario replay: pick past floods, rebuild their windows and backtest the alerts.

The fleet surge index is one row per hour (bounded by the calendar), built by
a grouped count and a trailing window.  Scenario windows are exploded step
ranges equi-joined to the grid on the hour, never a cross join.  Every issue
hour of every judgeable site is assessed with the same kernel as the live
assessment, and the scorecard is plain grouped counting with pooled totals.
The backtest is out-of-fold, not causal: curves use all years and each
scenario's forecasts come from a model of the other half of the years.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.time import EPOCH
from hydrospark.operators import reservoir as R
from hydrospark.session import ship_package

BEFORE, AFTER_ISSUE, TRUTH = 48, 24, 12
ISSUE_STEPS = BEFORE + AFTER_ISSUE + 1          # 73 issue hours
WINDOW_STEPS = ISSUE_STEPS + TRUTH              # 85 hours with the truth after them


def surge_flags(banded: DataFrame, thresholds: DataFrame, q: float = 0.99) -> DataFrame:
    """Per site-hour of assessable sites: ``surge`` (inflow at or above the site's p99) and ``hot``."""
    j = banded.join(thresholds.select("damcode", "plan", "limit_level", "normal"), "damcode")
    p99 = F.percentile(F.when(F.col("inflow") > 0, F.col("inflow")), F.lit(q)).over(Window.partitionBy("damcode"))
    j = j.withColumn("_q99", p99)
    surge = F.coalesce(F.col("inflow") >= F.col("_q99"), F.lit(False))
    thr = R.seasonal_threshold(F.col("ts"), F.col("limit_level"), F.col("normal"), F.col("plan"))
    hot = surge | F.coalesce(F.col("level_m") >= thr, F.lit(False))
    return j.select("damcode", "ts", surge.alias("surge"), hot.alias("hot"))


def surge_index(flags: DataFrame, span: int = 12) -> DataFrame:
    """Per hour with any row: surging sites, and their sum over this and the previous ``span - 1`` hours.

    The per-hour series has one row per hour, bounded by the calendar; its
    trailing window runs over that small series only.
    """
    per_ts = flags.groupBy("ts").agg(F.count_if("surge").alias("surging"))
    w = Window.orderBy("ts").rowsBetween(-(span - 1), 0)
    return per_ts.select("ts", "surging", F.sum("surging").over(w).cast("bigint").alias("index"))


def allowed_after(ts: Column, pick: dt.datetime, days: int) -> Column:
    """|floor((ts - pick) in days)| >= days, the floor taken toward minus infinity."""
    hours = F.timestamp_diff("HOUR", F.lit(pick).cast("timestamp_ntz"), ts)
    return F.abs(F.floor(hours / 24.0)) >= days


def pick_scenarios(spark: SparkSession, index: DataFrame, n: int = 6, days: int = 10,
                   before: str = "2026-01-01") -> DataFrame:
    """Greedy choice of ``n`` peak hours, each at least ``days`` from every earlier pick.

    Selection is sequential by definition: each round is a top-1 query over the
    hours still allowed, and only that one row comes back to the driver.
    """
    cand = index.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    picks: list[tuple] = []
    for round_no in range(1, n + 1):
        allowed = cand
        for _, p, _, _ in picks:
            allowed = allowed.where(allowed_after(F.col("ts"), p, days))
        top = allowed.orderBy(F.col("index").desc(), F.col("ts")).limit(1).collect()
        if not top:
            break
        picks.append((top[0]["ts"].strftime("%Y%m%d"), top[0]["ts"], int(top[0]["index"]), round_no))
    picks.sort(key=lambda p: p[1])
    return spark.createDataFrame(picks, "scenario string, peak_ts timestamp_ntz, index bigint, pick int")


def window_steps(picks: DataFrame) -> DataFrame:
    """(scenario, peak_ts, step, ts) for steps 0..84 around each peak."""
    return picks.select("scenario", "peak_ts", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_STEPS - 1))).alias("step")) \
        .withColumn("ts", F.timestamp_add("HOUR", F.col("step") - BEFORE, F.col("peak_ts")))


def fold_for_peak(peak_ts: Column) -> Column:
    y = F.year(peak_ts)
    return F.when(y.between(2020, 2022), "2023-2025").otherwise("2020-2022")


def build_replay(picks: DataFrame, banded: DataFrame, s3: DataFrame, sites: DataFrame,
                 forecasts: DataFrame, max_null: float = 0.3) -> DataFrame:
    """Per scenario and site: 85 smoothed observation hours and forecasts at the 73 issue hours.

    ``s3`` is (damcode, ts, s3); ``forecasts`` is (damcode, ts, horizon,
    model_fold, pred) scored with both folds' models, and each scenario takes
    the fold that does not contain its peak year.
    """
    steps = window_steps(picks)
    obs = banded.join(sites.select("damcode"), "damcode", "left_semi") \
        .select("damcode", "ts", "level_m", "storage", "inflow", "outflow", "rain_mm")
    present = steps.join(obs, "ts").join(s3, ["damcode", "ts"], "left")
    keep = present.groupBy("scenario", "damcode").agg(
        F.count_if((F.col("step") < ISSUE_STEPS) & F.col("s3").isNotNull()).alias("_s3"),
        F.count_if(F.col("level_m").isNotNull()).alias("_lv"))
    keep = keep.where((F.col("_s3") >= (1 - max_null) * ISSUE_STEPS)
                      & (F.col("_lv") >= (1 - max_null) * WINDOW_STEPS)).select("scenario", "damcode")
    full = keep.join(steps, "scenario").join(present.drop("peak_ts", "step"), ["scenario", "damcode", "ts"], "left")
    return _played_hours(full, forecasts)


def _played_hours(full: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Rounded and smoothed readings of every window hour, with the forecasts made at its issue hours."""
    w = Window.partitionBy("scenario", "damcode").orderBy("step").rowsBetween(-2, 0)
    pos = F.when(F.col("inflow") > 0, F.col("inflow"))
    full = full.select(
        "scenario", "damcode", "step", "ts", "peak_ts",
        F.round("level_m", 2).alias("L"), F.round("storage", 3).alias("S"),
        F.round(F.avg(pos).over(w), 1).alias("I"), F.round(F.avg("outflow").over(w), 1).alias("O"),
        F.round("rain_mm", 1).alias("R"))
    fc = forecasts.groupBy("damcode", "ts", "model_fold").pivot("horizon", [3, 6, 9, 12]).agg(F.first("pred"))
    fc = fc.select("damcode", "ts", "model_fold", *[F.round(F.col(str(h)), 1).alias(f"P{h}") for h in (3, 6, 9, 12)])
    full = full.withColumn("model_fold", fold_for_peak(F.col("peak_ts")))
    out = full.join(fc, ["damcode", "ts", "model_fold"], "left")
    issue = F.col("step") < ISSUE_STEPS
    return out.select("scenario", "damcode", "step", "ts", "L", "S", "I", "O", "R",
                      *[F.when(issue, F.col(f"P{h}")).alias(f"P{h}") for h in (3, 6, 9, 12)])


def storm_windows(storms: DataFrame, banded: DataFrame, s3: DataFrame, max_null: float = 0.3) -> DataFrame:
    """The 85 hours around the rain peak of every storm, for storms whose readings suffice.

    ``storms`` are those of :func:`~hydrospark.operators.storms.storm_events`.
    A storm is the ``scenario`` of its site alone, named by its peak's hour
    index.  Windows may overlap; each gets hours of its own, NULL where the
    site has none.
    """
    hours = storms.select("damcode", F.col("peak_hidx").cast("string").alias("scenario"), "peak_hidx", "total_mm",
                          F.explode(F.sequence(F.lit(0), F.lit(WINDOW_STEPS - 1))).alias("step"))
    at = lambda hidx: F.timestamp_add("HOUR", hidx, F.lit(EPOCH).cast("timestamp_ntz"))
    hours = hours.select("*", at(F.col("peak_hidx")).alias("peak_ts"), at(F.col("peak_hidx") - BEFORE + F.col("step")).alias("ts"))
    readings = banded.select("damcode", "ts", "level_m", "storage", "inflow", "outflow", "rain_mm").join(s3, ["damcode", "ts"], "left")
    window = Window.partitionBy("scenario", "damcode")
    known = lambda name, steps: F.count_if(F.col(name).isNotNull() & (F.col("step") < steps)).over(window) >= (1 - max_null) * steps
    return (hours.join(readings, ["damcode", "ts"], "left")
            .withColumn("_enough", known("s3", ISSUE_STEPS) & known("level_m", WINDOW_STEPS)).where("_enough").drop("_enough"))


def replay_storms(windows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """:func:`storm_windows` as a replay, with the shape of :func:`build_replay`."""
    return _played_hours(windows, forecasts)


def storm_alerts(windows: DataFrame, rows: DataFrame, replay: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per replayed storm: when the operator raised the release, and how long before that an alert came."""
    storms = windows.where(F.col("step") == 0).select("scenario", "damcode", "peak_ts", "total_mm")
    leads = warning_lead_time(rows, replay, thresholds)
    return storms.join(leads, ["scenario", "damcode"], "left").select(
        "damcode", "peak_ts", "total_mm", "action_step", F.coalesce("judged", F.lit(False)).alias("judged"), "lead", "lead_danger")


def storm_alert_summary(alerts: DataFrame) -> DataFrame:
    """One row: storms, those with an operator action, judged and warned ahead, and the median lead in hours."""
    return alerts.agg(F.count(F.lit(1)).alias("storms"), F.count("action_step").alias("actions"), F.count_if("judged").alias("judged"),
                      F.count("lead").alias("warned"), F.percentile("lead", F.lit(0.5)).alias("median_lead"))


def release_advice_check(picks: DataFrame, state: DataFrame, outcomes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Advised release as a share of what operators released, with the inflow that came (act) and with forecasts (fc).

    Cases are issue hours at which the advice is to increase the release and
    the next twelve outflows are known and not zero.  Per scenario, and in a
    row without one over all cases: their number and the median share.
    """
    hours = state.join(outcomes.select("scenario", "damcode", "step", "_o", "_i"), ["scenario", "damcode", "step"])
    whole = lambda name: F.forall(name, lambda value: value.isNotNull())
    known = F.col("L0").isNotNull() & F.col("S0").isNotNull() & F.col("O0").isNotNull()
    actual = hours.withColumn("path", F.when(whole("_i"), F.col("_i"))).withColumn("valid", known & whole("_i"))
    both = hours.withColumn("inputs", F.lit("fc")).unionByName(actual.withColumn("inputs", F.lit("act")))
    released = F.aggregate("_o", F.lit(0.0), lambda total, one: total + one) / TRUTH
    advised = R.assess(both.where(whole("_o")).withColumn("released", released), R.with_curve_arrays(thresholds))
    cases = advised.where((F.col("advice") == "increase") & (F.col("released") > 0)).select(
        "scenario", "inputs", (F.col("out") / F.col("released")).alias("ratio"))
    # One empty row per scenario keeps those without a case, and the pooled row is there even without scenarios.
    every = picks.select("scenario").unionByName(picks.sparkSession.createDataFrame([(POOLED,)], "scenario string"))
    rows = _with_pooled(cases).unionByName(every.withColumn("_sc", F.col("scenario")), allowMissingColumns=True)
    of = lambda inputs: F.when(F.col("inputs") == inputs, F.col("ratio"))
    return rows.groupBy("_sc").agg(
        F.count(of("act")).alias("act_cases"), F.percentile(of("act"), F.lit(0.5)).alias("act_ratio"),
        F.count(of("fc")).alias("fc_cases"), F.percentile(of("fc"), F.lit(0.5)).alias("fc_ratio"),
    ).select(F.when(F.col("_sc") != POOLED, F.col("_sc")).alias("scenario"), "act_cases", "act_ratio", "fc_cases", "fc_ratio")


def _run_floods(site: pd.DataFrame) -> pd.DataFrame:
    """One site's floods, hour by hour: as operated, and with advice from the inflow that came or from forecasts.

    A row is a flood with its first storage and level, outflows ``_o`` and
    inflows ``_i``, and the path forecast an hour before each step.
    """
    cs, cl = (np.asarray(site[name].iloc[0], dtype=float) for name in ("cs", "cl"))
    start, plan = site["S0"].to_numpy(dtype=float), site["plan"].to_numpy(dtype=float)
    off = site["L0"].to_numpy(dtype=float) - R._interp_np(cs, cl, start)
    full = R._interp_np(cl, cs, plan - off)
    inflow, outflow = (np.stack(site[name]).astype(float) for name in ("_i", "_o"))
    ahead = np.lib.stride_tricks.sliding_window_view(inflow[:, 1:], R.HORIZON, axis=1)
    forecast = np.stack([np.stack(paths) for paths in site["_paths"]]).astype(float)
    hours = np.arange(1, R.HORIZON + 1) * R.C
    result = site[["scenario", "damcode"]].copy()
    for run, paths in (("operator", None), ("foresight", ahead), ("advised", forecast)):
        stored, levels, released = start, [], []
        for k in range(outflow.shape[1]):
            release = outflow[:, k]
            if paths is not None:
                surplus = stored[:, None] + np.cumsum(paths[:, k], axis=1) * R.C - np.maximum(full, stored)[:, None]
                release = np.maximum(release, np.maximum((surplus / hours).max(axis=1), 0.0))
            stored = stored + R.C * (inflow[:, k + 1] - release)
            levels.append(R._interp_np(cs, cl, stored) + off)
            released.append(release)
        result[f"{run}_peak"] = np.max(levels, axis=0)
        result[f"{run}_over"] = (np.stack(levels) > plan + 0.001).sum(axis=0)
        result[f"{run}_release"] = np.max(released, axis=0)
    return result


def advised_operation(replay: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per scenario and judgeable site: highest level, hours over the design level and largest release of three runs.

    ``operator`` releases what was released.  ``foresight`` and ``advised``
    release more wherever the minimum safe release asks for it: the first
    knows the inflow of the next twelve hours, the second has the forecast of
    the hour before (and no advice where there is none).  Each run carries its
    own storage from hour to hour.  Floods with a missing reading among those
    needed have no row.
    """
    ship_package(replay.sparkSession)
    path = R.inflow_path(F.col("I"), [F.col(f"P{h}") for h in (3, 6, 9, 12)])
    # Without inflow nothing has to be released, which is what no advice means.
    path = F.coalesce(path, F.array_repeat(F.lit(0.0), R.HORIZON))
    at_start = lambda name: F.max(F.when(F.col("step") == 0, F.col(name)))
    floods = replay.groupBy("scenario", "damcode").agg(
        at_start("L").alias("L0"), at_start("S").alias("S0"),
        F.array_sort(F.collect_list(F.struct("step", "I", "O", path.alias("path")))).alias("_h"))
    last = ISSUE_STEPS - 1
    floods = floods.select("scenario", "damcode", "L0", "S0", F.slice("_h.I", 1, last + TRUTH).alias("_i"),
                           F.slice("_h.O", 2, last).alias("_o"), F.slice("_h.path", 1, last).alias("_paths"))
    whole = lambda name: F.forall(name, lambda value: value.isNotNull())
    known = F.col("L0").isNotNull() & F.col("S0").isNotNull() & whole("_i") & whole("_o")
    judged = R.with_curve_arrays(thresholds.where(F.col("kind").isin("dam", "regulating"))).select("damcode", "plan", "cs", "cl")
    runs = ", ".join(f"{run}_peak double, {run}_over int, {run}_release double" for run in ("operator", "foresight", "advised"))
    return floods.where(known).join(judged, "damcode").groupBy("damcode").applyInPandas(_run_floods, f"scenario string, damcode string, {runs}")


def scenario_catalog(picks: DataFrame, replay: DataFrame, flags: DataFrame, sites: DataFrame,
                     top: int = 3, near: int = 12) -> DataFrame:
    """Per scenario: id, peak, start, hours, sites replayed, model fold and the busiest rivers."""
    n_sites = replay.groupBy("scenario").agg(F.count_distinct("damcode").alias("sites"))
    near_steps = picks.select("scenario", "peak_ts", F.explode(F.sequence(F.lit(-near), F.lit(near))).alias("d")) \
        .withColumn("ts", F.timestamp_add("HOUR", F.col("d"), F.col("peak_ts")))
    hot = near_steps.join(flags.where("hot"), "ts").join(
        sites.where(F.col("river").isNotNull()).select("damcode", "river"), "damcode")
    counts = hot.groupBy("scenario", "river").agg(F.count("*").alias("n"))
    rank = Window.partitionBy("scenario").orderBy(F.col("n").desc(), F.col("river"))
    best = (counts.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= top)
            .groupBy("scenario").agg(F.array_sort(F.collect_list(F.struct("_r", "river"))).alias("_rv")))
    out = picks.join(n_sites, "scenario", "left").join(best, "scenario", "left")
    return out.select(
        F.col("scenario").alias("id"), F.col("peak_ts").alias("peak"),
        F.timestamp_add("HOUR", F.lit(-BEFORE), F.col("peak_ts")).alias("start"),
        F.lit(ISSUE_STEPS).alias("hours"), F.coalesce("sites", F.lit(0).cast("bigint")).alias("sites"),
        fold_for_peak(F.col("peak_ts")).alias("model_fold"),
        F.coalesce(F.transform("_rv", lambda x: x["river"]), F.array().cast("array<string>")).alias("rivers"))


def observed_outcomes(replay: DataFrame) -> DataFrame:
    """For each issue hour: the next 12 levels, their maximum, the mean outflow and completeness."""
    w = Window.partitionBy("scenario", "damcode").orderBy("step")
    levels = F.array(*[F.lead("L", k).over(w) for k in range(1, TRUTH + 1)])
    outs = F.array(*[F.lead("O", k).over(w) for k in range(1, TRUTH + 1)])
    ins = F.array(*[F.lead("I", k).over(w) for k in range(1, TRUTH + 1)])
    df = replay.select("scenario", "damcode", "step", levels.alias("actual_levels"), outs.alias("_o"),
                       ins.alias("_i"))
    df = df.where(F.col("step") < ISSUE_STEPS)
    present_o = F.filter("_o", lambda v: v.isNotNull())
    return df.select(
        "scenario", "damcode", "step", "actual_levels",
        F.array_max("actual_levels").alias("actual_max"),
        F.when(F.size(present_o) > 0, F.aggregate(present_o, F.lit(0.0), lambda a, b: a + b) / F.size(present_o))
        .alias("actual_out_mean"),
        F.forall("actual_levels", lambda v: v.isNotNull()).alias("complete"),
        "_o", "_i")


def replay_state(replay: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Assessment state per issue hour of judgeable replayed sites, from the replay's own series."""
    th = thresholds.where(F.col("kind").isin("dam", "regulating"))
    rows = replay.where(F.col("step") < ISSUE_STEPS).join(th, "damcode")
    p = [F.col(f"P{h}") for h in (3, 6, 9, 12)]
    valid = F.col("L").isNotNull() & F.col("S").isNotNull() & F.col("O").isNotNull() & F.col("I").isNotNull()
    for c in p:
        valid = valid & c.isNotNull()
    return rows.select(
        "scenario", "damcode", "step", "ts", F.col("L").alias("L0"), F.col("S").alias("S0"), F.col("O").alias("O0"),
        F.col("I").alias("I0"), R.inflow_path(F.col("I"), p).alias("path"), valid.alias("valid"),
        "plan", "limit_level", "normal", "low", "omax", "kind")


def _site_peaks(site: pd.DataFrame) -> pd.DataFrame:
    """Highest level of one site's issue hours under the actual outflow, with actual and with forecast inflow."""
    cs, cl = (np.asarray(site[name].iloc[0], dtype=float) for name in ("cs", "cl"))
    outflow = np.stack(site["_o"]).astype(float)
    peaks = site[["scenario", "damcode", "step"]].copy()
    for name, inflow in (("eng_peak", "_i"), ("fc_peak", "path")):
        gained = np.cumsum((np.stack(site[inflow]).astype(float) - outflow) * R.C, axis=1)
        levels = R._interp_np(cs, cl, site["S0"].to_numpy()[:, None] + gained)
        peaks[name] = (levels + site["off"].to_numpy()[:, None]).max(axis=1)
    return peaks


def backtest_rows(state: DataFrame, outcomes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Assessed issue hours joined to what happened next."""
    curves = R.with_curve_arrays(thresholds).select("damcode", "cs", "cl")
    a = R.assess(state, curves).join(curves, "damcode")
    return a.join(outcomes, ["scenario", "damcode", "step"], "left")


def _and_scenarios(rows: DataFrame, picks: DataFrame | None) -> DataFrame:
    """The rows, marked ``_hour``, and for each picked scenario one more row that is empty but for its name."""
    rows = rows.withColumn("_hour", F.lit(True))
    return rows if picks is None else rows.unionByName(picks.select("scenario", F.lit(False).alias("_hour")), allowMissingColumns=True)


def alert_confusion(rows: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Per scenario: gap, already, confusion counts of danger against reaching the design level, actions.

    With ``picks``, scenarios without an assessed hour have a row of zeros.
    """
    gap = F.col("status").isNull() | ~F.coalesce(F.col("complete"), F.lit(False))
    already = ~gap & (F.col("L0") >= F.col("plan"))
    scored = ~gap & ~already
    real = F.col("actual_max") >= F.col("plan")
    danger = F.col("status") == "danger"
    acted = real | F.coalesce(F.col("actual_out_mean") >= 1.2 * F.col("O0") + 10, F.lit(False))

    def n(c: Column) -> Column:
        return F.count_if(F.coalesce(c, F.lit(False)))

    hour = F.col("_hour")
    gap, scored = hour & gap, hour & scored
    return _and_scenarios(rows, picks).groupBy("scenario").agg(
        n(gap).alias("gap"), n(hour & already).alias("already"),
        n(scored & danger & real).alias("tp"), n(scored & danger & ~real).alias("fp"),
        n(scored & ~danger & real).alias("fn"), n(scored & ~danger & ~real).alias("tn"),
        n(scored & danger & acted).alias("acted_danger"), n(scored & (F.col("status") == "ok") & acted).alias("acted_ok"),
        n(scored & danger & ~real & (F.col("kind") == "regulating")).alias("fp_regulating"),
        n(scored & danger & ~real & (F.col("kind") != "regulating")).alias("fp_dam"),
        n(scored & danger & ~real & (F.col("kind") != "regulating") & acted).alias("fp_dam_acted"))


def level_error_attribution(rows: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Per scenario: pooled peak-level errors using actual inflow (eng) and forecast inflow (fc).

    With ``picks``, scenarios without a scored hour have a row of zeros.
    """
    gap = F.col("status").isNull() | ~F.coalesce(F.col("complete"), F.lit(False))
    scored = ~gap & (F.col("L0") < F.col("plan"))
    full = F.forall("_o", lambda v: v.isNotNull()) & F.forall("_i", lambda v: v.isNotNull())
    ship_package(rows.sparkSession)
    cand = rows.where(scored & full).select("scenario", "damcode", "step", "S0", "off", "cs", "cl", "_o", "_i",
                                            "path", "actual_max", "I0")
    peaks = cand.groupBy("damcode").applyInPandas(
        _site_peaks, "scenario string, damcode string, step int, eng_peak double, fc_peak double")
    j = cand.select("scenario", "damcode", "step", "actual_max", "I0", "_i").join(
        peaks, ["scenario", "damcode", "step"])
    big = (F.array_max("_i") >= 2 * F.greatest(F.coalesce("I0", F.lit(0.0)), F.lit(1.0))) & \
        (F.array_max("_i") >= F.coalesce("I0", F.lit(0.0)) + 50)
    eng = F.abs(F.col("actual_max") - F.col("eng_peak"))
    fc = F.abs(F.col("actual_max") - F.col("fc_peak"))
    per = j.groupBy("scenario").agg(
        F.sum(eng).alias("eng_sum"), F.count(eng).alias("eng_n"), F.sum(fc).alias("fc_sum"),
        F.count(fc).alias("fc_n"), F.sum(F.when(big, fc)).alias("fc_big_sum"),
        F.count(F.when(big, fc)).alias("fc_big_n"))
    scen = _and_scenarios(rows.select("scenario"), picks).select("scenario").distinct()
    out = scen.join(per, "scenario", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("scenario", F.coalesce("eng_sum", F.lit(0.0)).alias("eng_sum"),
                      F.coalesce("eng_n", zero).alias("eng_n"), F.coalesce("fc_sum", F.lit(0.0)).alias("fc_sum"),
                      F.coalesce("fc_n", zero).alias("fc_n"), F.coalesce("fc_big_sum", F.lit(0.0)).alias("fc_big_sum"),
                      F.coalesce("fc_big_n", zero).alias("fc_big_n"))


def warning_lead_time(rows: DataFrame, replay: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per scenario and judgeable site with an operator action: whether judged, and warning lead hours."""
    judge = thresholds.where(F.col("kind").isin("dam", "regulating")).select("damcode")
    o = replay.join(judge, "damcode", "left_semi")
    o0 = o.where(F.col("step") == 0).select("scenario", "damcode", F.col("O").alias("_o0"))
    act = o.join(o0, ["scenario", "damcode"]).where(
        (F.col("step") >= 1) & (F.col("step") < ISSUE_STEPS) & F.col("O").isNotNull() & F.col("_o0").isNotNull()
        & (F.col("O") >= 1.2 * F.col("_o0") + 10)).groupBy("scenario", "damcode").agg(
        F.min("step").alias("action_step"))
    status = F.when(F.col("L0") < F.col("plan"), F.col("status"))
    st = rows.select("scenario", "damcode", "step", status.alias("st"))
    j = st.join(act, ["scenario", "damcode"])
    alert = F.col("st").isin("warn", "danger")
    before = (F.col("step") >= 1) & (F.col("step") <= F.col("action_step"))
    per = j.groupBy("scenario", "damcode", "action_step").agg(
        F.max(F.when(F.col("step") == 0, F.coalesce(F.col("st").isin("warn", "danger"), F.lit(False))))
        .alias("_start_alert"),
        F.min(F.when(before & alert, F.col("step"))).alias("_w"),
        F.min(F.when(before & (F.col("st") == "danger"), F.col("step"))).alias("_d"))
    judged = ~F.coalesce(F.col("_start_alert"), F.lit(False))
    full = act.join(per.drop("action_step"), ["scenario", "damcode"], "left")
    return full.select(
        "scenario", "damcode", F.col("action_step").cast("int").alias("action_step"), judged.alias("judged"),
        F.when(judged, F.col("action_step") - F.col("_w")).cast("int").alias("lead"),
        F.when(judged, F.col("action_step") - F.col("_d")).cast("int").alias("lead_danger"))


POOLED = "\u0000pooled"


def _with_pooled(df: DataFrame) -> DataFrame:
    """Each row once under its scenario and once under the pooled key, so one aggregate yields both."""
    return df.withColumn("_sc", F.explode(F.array(F.col("scenario"), F.lit(POOLED))))


def backtest_scorecard(confusion: DataFrame, errors: DataFrame, leads: DataFrame) -> DataFrame:
    """Per scenario and pooled: precision, recall, level errors, share warned and median leads.

    The pooled row sums counts and errors and takes the median over all leads;
    it never averages the per-scenario ratios.
    """
    cc = _with_pooled(confusion).groupBy("_sc").agg(*[F.sum(x).alias(x) for x in ("tp", "fp", "fn")])
    ee = _with_pooled(errors).groupBy("_sc").agg(*[F.sum(x).alias(x) for x in
                                                   ("eng_sum", "eng_n", "fc_sum", "fc_n", "fc_big_sum", "fc_big_n")])
    ll = _with_pooled(leads.where("judged")).groupBy("_sc").agg(
        F.count("*").alias("_j"), F.count("lead").alias("_wl"),
        F.percentile("lead", F.lit(0.5)).alias("median_lead"),
        F.percentile("lead_danger", F.lit(0.5)).alias("median_lead_danger"))
    both = cc.join(ee, "_sc", "full").join(ll, "_sc", "left")

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b)

    return both.select(
        F.when(F.col("_sc") != POOLED, F.col("_sc")).alias("scenario"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio(F.col("eng_sum"), F.col("eng_n")).alias("mae_eng"),
        ratio(F.col("fc_sum"), F.col("fc_n")).alias("mae_fc"),
        ratio(F.col("fc_big_sum"), F.col("fc_big_n")).alias("mae_fc_big"),
        ratio(F.col("_wl").cast("double"), F.col("_j")).alias("warned"),
        "median_lead", "median_lead_danger")


def site_report(sites: DataFrame, summary: DataFrame, quality: DataFrame, skill: DataFrame,
                anomalies: DataFrame, trace: DataFrame, weak_below: int = 10) -> DataFrame:
    """One record per site joining kind, lags, quality, skill, anomalies and its representative storm."""
    tr = trace.groupBy("damcode").agg(F.array_sort(F.collect_list(F.struct(
        F.col("hidx").cast("int").alias("hidx"), "rain_mm", "inflow"))).alias("trace"))
    sk = skill.where(F.col("horizon") == 6).select("damcode", "skill", "skill_high")
    out = (sites.select("damcode", "name", "kind", "basin")
           .join(summary.where(F.col("damcode").isNotNull()).select("damcode", "events", "lag_median", "lag_q25",
                                                                    "lag_q75"), "damcode", "left")
           .join(quality.select("damcode", "gap_pct", "le0_pct"), "damcode", "left")
           .join(sk, "damcode", "left")
           .join(anomalies.select("damcode", "flagged"), "damcode", "left")
           .join(tr, "damcode", "left"))
    weak = F.coalesce(F.col("events") < weak_below, F.lit(True))
    return out.select("damcode", "name", "kind", "basin", "events", "lag_median", "lag_q25", "lag_q75", "gap_pct",
                      "le0_pct", "skill", "skill_high", "flagged", "trace", weak.alias("weak"))
