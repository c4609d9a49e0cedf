"""Scenario replay and backtest queries, and the per-site report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import features as Fe
from hydrospark.operators import models as M
from hydrospark.operators import quality as Q
from hydrospark.operators import replay as B
from hydrospark.operators import reservoir as R
from hydrospark.operators import storms as S
from hydrospark.plans import forecasting
from hydrospark.plans.reservoir import SiteTables, site_tables
from hydrospark.session import materialize
from hydrospark.sources import layouts as L


@dataclass
class Replay:
    st: SiteTables
    flags: DataFrame
    index: DataFrame
    picks: DataFrame
    replay: DataFrame | None = None


def surge(spark: SparkSession, root: str, long: bool = False) -> Replay:
    st = site_tables(spark, root, long)
    flags = materialize(B.surge_flags(st.banded, st.thresholds))
    index = materialize(B.surge_index(flags))
    return Replay(st, flags, index, None)


def surge_index(spark: SparkSession, root: str) -> DataFrame:
    """Fleet surge index per hour."""
    return surge(spark, root).index


def hot_hours(spark: SparkSession, root: str) -> DataFrame:
    """Surge and hot flags per site-hour."""
    return surge(spark, root).flags


def pick_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Six flood scenarios picked greedily from the surge index."""
    r = surge(spark, root)
    return B.pick_scenarios(spark, r.index)


def fold_forecasts(mart: DataFrame, models: DataFrame, wanted: DataFrame, features: list[str] = Fe.BASE_FEATURES) -> DataFrame:
    """Forecasts for the wanted (damcode, ts, model_fold), each by the models of its own fold."""
    return M.score_horizons(mart.join(wanted, ["damcode", "ts"]), models, features)


def replay_tables(spark: SparkSession, root: str, long: bool = False) -> Replay:
    """Surge flags, index, scenario picks and replay windows with out-of-fold forecasts.

    With ``long``, over the sites with long records.
    """
    r = surge(spark, root, long)
    r.picks = materialize(B.pick_scenarios(spark, r.index))
    mart = materialize(forecasting.feature_mart_frame(spark, root, upstream=False, long=long, grid=r.st.grid))
    models = materialize(M.crossfit_forecasts(mart)[0])
    steps = B.window_steps(r.picks).select("ts", B.fold_for_peak(F.col("peak_ts")).alias("model_fold"))
    wanted = mart.select("damcode", "ts").join(steps, "ts").distinct()
    s3 = mart.select("damcode", "ts", "s3")
    r.replay = materialize(B.build_replay(r.picks, r.st.banded, s3, r.st.thresholds, fold_forecasts(mart, models, wanted)))
    return r


def build_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario and site: 85 hours of smoothed observations and forecasts."""
    return replay_tables(spark, root).replay


def scenario_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: peak, window, sites, model fold and busiest rivers."""
    r = replay_tables(spark, root)
    return B.scenario_catalog(r.picks, r.replay, r.flags, r.st.sites)


def observed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For each replay issue hour: what the next twelve hours held."""
    return B.observed_outcomes(replay_tables(spark, root).replay).drop("_o", "_i")


def _backtest(spark: SparkSession, root: str):
    r = replay_tables(spark, root)
    outcomes = B.observed_outcomes(r.replay)
    state = B.replay_state(r.replay, r.st.thresholds)
    rows = materialize(B.backtest_rows(state, outcomes, r.st.thresholds))
    return r, rows


def alert_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: confusion counts of danger alerts and operator actions."""
    r, rows = _backtest(spark, root)
    return B.alert_confusion(rows, r.picks)


def level_error_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: pooled peak-level errors with actual and forecast inflow."""
    r, rows = _backtest(spark, root)
    return B.level_error_attribution(rows, r.picks)


def warning_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario and site: hours of warning before the operator's release increase."""
    r, rows = _backtest(spark, root)
    return B.warning_lead_time(rows, r.replay, r.st.thresholds)


def backtest_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario and pooled: precision, recall, level errors and warning leads."""
    r, rows = _backtest(spark, root)
    return B.backtest_scorecard(B.alert_confusion(rows, r.picks), B.level_error_attribution(rows, r.picks),
                                B.warning_lead_time(rows, r.replay, r.st.thresholds))


def storm_alert_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every storm on record replayed: did an alert come before the operator raised the release?

    The storms and a summary of them are written under ``out`` (by default a
    fresh folder under the warehouse location).
    """
    out = out or L.run_folder(spark, "storm_alerts")
    st = site_tables(spark, root, long=True)
    mart = materialize(forecasting.feature_mart_frame(spark, root, upstream=False, long=True, grid=st.grid))
    windows = storm_hours(st, mart)
    models = materialize(M.crossfit_forecasts(mart)[0])
    alerts = play_storms(st, windows, fold_forecasts(mart, models, issue_hours(windows)))
    alerts.write.mode("overwrite").parquet(f"{out}/storms")
    saved = spark.read.schema(alerts.schema).parquet(f"{out}/storms")
    B.storm_alert_summary(saved).write.mode("overwrite").parquet(f"{out}/summary")
    return saved


def storm_hours(st: SiteTables, mart: DataFrame) -> DataFrame:
    """The replay windows of all storms of judgeable sites."""
    judged = st.thresholds.where(F.col("kind").isin("dam", "regulating")).select("damcode")
    storms = S.storm_events(st.grid).join(judged, "damcode", "left_semi")
    return materialize(B.storm_windows(storms, st.banded, mart.select("damcode", "ts", "s3")))


def issue_hours(windows: DataFrame) -> DataFrame:
    """(damcode, ts, model_fold) of the hours at which a replayed storm needs forecasts."""
    return windows.where(F.col("step") < B.ISSUE_STEPS).select(
        "damcode", "ts", B.fold_for_peak(F.col("peak_ts")).alias("model_fold")).distinct()


def play_storms(st: SiteTables, windows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Alerts and operator actions in each window, from the given forecasts at its issue hours."""
    played = materialize(B.replay_storms(windows, forecasts))
    rows = R.assess(B.replay_state(played, st.thresholds), R.with_curve_arrays(st.thresholds))
    return B.storm_alerts(windows, rows, played, st.thresholds)


def alert_lead_by_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Do better forecast inputs bring more alerts ahead of the operators?  One row per group of inputs.

    All storms on record are replayed with the forecasts of each stage: none
    (inflow stays as it is), the site's own readings, its gauges, a month of
    rain, and the rain to come.  Only the last knows anything from after the
    hour of the forecast.  The storms of each stage are written under ``out``
    (by default a fresh folder under the warehouse location).
    """
    out = out or L.run_folder(spark, "alert_inputs")
    st = site_tables(spark, root, long=True)
    mart = materialize(M.with_rain_sums(forecasting.feature_mart_frame(spark, root, long=True, grid=st.grid), M.CROSSFIT_HORIZONS))
    windows = storm_hours(st, mart)
    wanted = materialize(issue_hours(windows))
    forecasts = {"persistence": M.persistence(mart.join(wanted, ["damcode", "ts"]))}
    for stage, features in M.LADDER.items():
        models = materialize(M.crossfit_forecasts(mart, features)[0])
        forecasts[stage] = fold_forecasts(mart, models, wanted, features)
    report = None
    for stage, made in forecasts.items():
        play_storms(st, windows, made).write.mode("overwrite").parquet(f"{out}/storms/{stage}")
        row = B.storm_alert_summary(spark.read.parquet(f"{out}/storms/{stage}")).select(F.lit(stage).alias("stage"), "*")
        report = row if report is None else report.unionByName(row)
    return report.select("stage", "storms", "actions", "judged", "warned", "median_lead")


def advised_operation(spark: SparkSession, root: str) -> DataFrame:
    """Past floods as they would have gone had operators followed the release advice, over the sites with long records."""
    r = replay_tables(spark, root, long=True)
    return B.advised_operation(r.replay, r.st.thresholds)


def release_advice_check(spark: SparkSession, root: str) -> DataFrame:
    """Advised against actual release in past floods, over the sites with long records."""
    r = replay_tables(spark, root, long=True)
    return B.release_advice_check(r.picks, B.replay_state(r.replay, r.st.thresholds), B.observed_outcomes(r.replay), r.st.thresholds)


def site_report(spark: SparkSession, root: str) -> DataFrame:
    """One record per site: kind, lags, data quality, forecast skill, anomalies and representative storm."""
    st = site_tables(spark, root)
    grid = st.grid
    lags = materialize(S.response_lags(grid, S.storm_events(grid)))
    summary = S.lag_summary(lags)
    from hydrospark.operators.clean import repair_timestamps
    from hydrospark.sources.raw import RawTables

    raw = RawTables(spark, root).dam_hourly
    quality = Q.site_quality(grid, repair_timestamps(raw, "site"))
    _, preds, train_y = forecasting.predictions(spark, root, grid)
    skill = M.forecast_skill(preds, train_y)
    anomalies = M.residual_anomalies(M.flag_residuals(preds))
    trace = S.representative_event(lags, summary, grid)
    return B.site_report(st.sites, summary, quality, skill, anomalies, trace)
