"""Batch jobs that compose the operators end to end and write their tables.

Each job writes under one output folder (by default a fresh folder under the
session's warehouse location) and returns its headline rows.  Intermediate
tables are written and read back rather than recomputed, which also cuts the
lineage of long compositions.  Rerunning a job into the same folder replaces
its outputs and leaves one copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import audit as A
from hydrospark.operators import baseline as Bl
from hydrospark.operators import clean as C
from hydrospark.operators import features as Fe
from hydrospark.operators import models as M
from hydrospark.operators import quality as Q
from hydrospark.operators import refresh as Rf
from hydrospark.operators import replay as B
from hydrospark.operators import storms as S
from hydrospark.operators import trends as T
from hydrospark.plans import forecasting, replay
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import FEEDS, RAW_COLUMNS, RawTables


def _save(df: DataFrame, path: str, by: str | None = "year") -> DataFrame:
    """Overwrite ``path`` with ``df`` (partitioned by ``by`` when given) and read it back."""
    spark = df.sparkSession
    writer = df.hint("rebalance", F.col(by)).write.mode("overwrite").partitionBy(by) if by else df.write.mode("overwrite")
    writer.parquet(path)
    return spark.read.parquet(path)


def warehouse_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw feeds to clean hourly, daily, rain, river and weather tables by year, plus quality tables."""
    out = out or L.run_folder(spark, "warehouse")
    t = RawTables(spark, root)
    grid = _save(C.clean_site_hourly(t.dam_hourly), f"{out}/site_hourly")
    daily = _save(C.clean_site_daily(t.dam_daily), f"{out}/site_daily")
    gauges = C.clean_gauges(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)
    rain = _save(gauges.where(F.col("kind") == "rain").drop("level_m", "flow"), f"{out}/rain_hourly")
    river = _save(gauges.where(F.col("kind") == "river").drop("rain_mm", "cum_mm"), f"{out}/river_hourly")
    weather = _save(C.clean_weather(t.asos_hourly), f"{out}/weather_hourly")
    _save(Q.site_quality(grid, C.repair_timestamps(t.dam_hourly, "site")), f"{out}/site_quality", None)
    kept = C.exclude_test_stations(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)
    clean = {"site_hourly": grid, "site_daily": daily, "weather": weather,
             "gauges": rain.unionByName(river, allowMissingColumns=True)}
    summary = Q.rule_summary({f: t[f] for f in FEEDS}, clean, kept)
    return _save(summary, f"{out}/rule_summary", None)


def warehouse_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean hourly, daily, rain and river tables brought up to date year by year, as each feed delivers.

    After each delivery the tables equal a full rebuild from all rows delivered
    so far.  Returns, per table and delivered year, the rows of the table and
    how many were added and changed.  Deliveries build on each other, so they
    are taken in turn; ``out`` may hold the tables of an earlier run.
    """
    out = out or L.run_folder(spark, "warehouse_refresh")
    t = RawTables(spark, root)

    def gauges(rain: DataFrame, river: DataFrame, other: list[str]) -> DataFrame:
        return C.clean_gauges(rain, river, t.stations_rain, t.stations_level).drop(*other)

    feeds = {
        "site_hourly": (t.dam_hourly, C.clean_site_hourly),
        "site_daily": (t.dam_daily, C.clean_site_daily),
        "rain": (t.rain_hourly, lambda rows: gauges(rows, t.level_hourly.limit(0), ["level_m", "flow"])),
        "river": (t.level_hourly, lambda rows: gauges(t.rain_hourly.limit(0), rows, ["rain_mm", "cum_mm"])),
    }
    report = []
    for table, (raw, clean) in feeds.items():
        year = F.substring("q_from", 1, 4)
        for (delivery,) in raw.select(year).distinct().orderBy(year).collect():
            # The prefix alone would do, but for tags shorter than a year; it is what Parquet can skip by.
            part = F.col("q_from").isNull() if delivery is None else F.startswith("q_from", F.lit(delivery)) & (year == delivery)
            report.append((table, delivery, *Rf.take_delivery(table, clean(raw.where(part)), out)))
    return spark.createDataFrame(report, "table_name string, delivery string, rows bigint, added bigint, changed bigint")


def folder_feed(spark: SparkSession, raw: str, feed: str) -> DataFrame:
    """A raw feed that lies as JSON Lines in ``damcode=/[station=/]year=`` folders, with its keys as request tags."""
    columns = [name for name in RAW_COLUMNS[feed] if not name.startswith("q_")]
    keys = ["damcode", "station", "year"] if "q_stn" in RAW_COLUMNS[feed] else ["damcode", "year"]
    rows = L.read_keyed_folders(spark, f"{raw}/{feed}", columns, keys).withColumn("q_to", F.col("year"))
    return rows.withColumnsRenamed({"damcode": "q_damcode", "station": "q_stn", "year": "q_from"})


def folder_warehouse(spark: SparkSession, raw: str, stations_rain: DataFrame, stations_level: DataFrame,
                     out: str | None = None) -> DataFrame:
    """Raw JSON Lines in site, station and year folders to the clean hourly, daily, rain and river tables.

    Keys exist only in the folder names.  Returns, per feed and folder, its
    lines, those with a valid stamp and the distinct times among them.
    """
    out = out or L.run_folder(spark, "folder_warehouse")
    feeds = {feed: folder_feed(spark, raw, feed) for feed in ("dam_hourly", "dam_daily", "rain_hourly", "level_hourly")}
    _save(C.clean_site_hourly(feeds["dam_hourly"]), f"{out}/site_hourly")
    _save(C.clean_site_daily(feeds["dam_daily"]), f"{out}/site_daily")
    gauges = C.clean_gauges(feeds["rain_hourly"], feeds["level_hourly"], stations_rain, stations_level)
    _save(gauges.where(F.col("kind") == "rain").drop("level_m", "flow"), f"{out}/rain_hourly")
    _save(gauges.where(F.col("kind") == "river").drop("rain_mm", "cum_mm"), f"{out}/river_hourly")
    report = None
    for feed, rows in feeds.items():
        station = F.col("q_stn") if "q_stn" in rows.columns else F.lit(None).cast("string")
        folder = [F.lit(feed).alias("feed"), F.col("q_damcode").alias("damcode"), station.alias("station"), F.col("q_from").alias("year")]
        valid = (rows.withColumn("ts", C.daily_stamp()).where(F.col("ts").isNotNull()) if feed == "dam_daily"
                 else C.repair_timestamps(rows, "site" if feed == "dam_hourly" else "gauge"))
        # Every line counts once as such and, with a valid stamp, once more with its time.
        lines = rows.select(*folder, F.lit(None).cast("string").alias("time")).unionByName(valid.select(*folder, F.col("ts").cast("string").alias("time")))
        part = lines.groupBy("feed", "damcode", "station", "year").agg(
            F.count_if(F.col("time").isNull()).alias("raw_rows"), F.count("time").alias("valid_rows"), F.count_distinct("time").alias("readings"))
        report = part if report is None else report.unionByName(part)
    return _save(report, f"{out}/folders", None)


def warehouse_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean hourly table to a stored mart of persistence and 3-hour-mean errors per site."""
    out = out or L.run_folder(spark, "warehouse_forecast")
    t = RawTables(spark, root)
    grid = _save(C.clean_site_hourly(t.dam_hourly), f"{out}/site_hourly")
    scores = Bl.baseline_backtest(grid, 6).where(F.col("scope").isin("all", "high_water"))
    mart = scores.select("damcode", "horizon_h", "scope", "n", "mae_persist", "mae_mean3", "improve_pct")
    return _save(mart, f"{out}/baseline_scores", None)


def feature_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per site-hour feature mart (base, upstream, targets), written by year."""
    out = out or L.run_folder(spark, "feature_mart")
    mart = forecasting.feature_mart_frame(spark, root, upstream=True).withColumn("year", F.year("ts"))
    saved = _save(mart, f"{out}/features_hourly")
    return saved.select(*forecasting.MART_COLUMNS)


def storm_lag_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw site hours to per-site storm response lags; keeps the grid, events and lags."""
    out = out or L.run_folder(spark, "storm_lag")
    t = RawTables(spark, root)
    grid = _save(C.clean_site_hourly(t.dam_hourly), f"{out}/site_hourly")
    events = _save(S.storm_events(grid), f"{out}/storm_events", None)
    lags = _save(S.response_lags(grid, events), f"{out}/response_lags", None)
    return _save(S.lag_summary(lags), f"{out}/lag_summary", None)


def trend_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw site days to annual statistics, flood index, Kendall trends and Theil-Sen slopes."""
    out = out or L.run_folder(spark, "trends")
    t = RawTables(spark, root)
    annual = _save(T.annual_stats(C.clean_site_daily(t.dam_daily)), f"{out}/annual_stats", None)
    index = _save(T.flood_index(annual), f"{out}/flood_index", None)
    series = T.annual_series(annual, index)
    kendall = T.kendall_trend(series)
    slope = T.theil_sen_slope(series).drop("n")
    return _save(kendall.join(slope, "series", "left"), f"{out}/trends", None)


def forecast_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features, split, per-site models, skill, ablation and anomalies; returns skill per horizon."""
    out = out or L.run_folder(spark, "forecast_study")
    mart = _save(forecasting.feature_mart_frame(spark, root, upstream=True).withColumn("year", F.year("ts")),
                 f"{out}/features_hourly")
    split = M.temporal_split(mart, keep=True)
    _save(split.select("damcode", "ts", "horizon", "split"), f"{out}/split", None)
    rows = M.with_target(split, Fe.BASE_FEATURES)
    models = _save(M.fit_models(rows.where(F.col("split") == "train"), Fe.BASE_FEATURES), f"{out}/models", None)
    held = rows.where(F.col("split") != "train")
    preds = _save(M.score(held, models, Fe.BASE_FEATURES, ["damcode", "horizon"], M.SCORED), f"{out}/predictions", None)
    train_y = rows.where(F.col("split") == "train").select("damcode", "horizon", "y")
    skill = _save(M.forecast_skill(preds, train_y), f"{out}/skill", None)
    up_feats = Fe.BASE_FEATURES + Fe.UPSTREAM_FEATURES
    up_rows = M.with_target(split, up_feats)
    up_models = _save(M.fit_models(up_rows.where(F.col("split") == "train"), up_feats, tag="upstream"),
                      f"{out}/models_upstream", None)
    up_held = up_rows.where(F.col("split") != "train")
    up_preds = M.score(up_held, up_models, up_feats, ["damcode", "horizon"], M.SCORED)
    _save(M.feature_ablation(skill, M.forecast_skill(up_preds, train_y)), f"{out}/ablation", None)
    flags = M.flag_residuals(preds)
    _save(flags.where("flagged"), f"{out}/flagged_rows", None)
    episodes = _save(M.anomaly_episodes(flags), f"{out}/anomaly_episodes", None)
    _save(M.worst_episode_trace(flags, episodes, preds), f"{out}/worst_episode_trace", None)
    summary = M.skill_summary(skill)
    horizons = spark.createDataFrame([(h,) for h in M.SPLIT_HORIZONS], "horizon int")
    out_df = horizons.join(summary, "horizon", "left").select(
        "horizon", F.coalesce("sites", F.lit(0).cast("bigint")).alias("sites"), "median_skill",
        "median_skill_high", F.coalesce("sites_pos", F.lit(0).cast("bigint")).alias("sites_pos"),
        F.coalesce("sites_high_pos", F.lit(0).cast("bigint")).alias("sites_high_pos"))
    return _save(out_df, f"{out}/skill_summary", None)


def input_ladder_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each further group of inputs adds to inflow forecasts, over the sites with long records.

    Stages run from persistence over the site's own readings, its gauges and a
    month of rain to a ceiling that knows the coming rain.  All are scored on
    the same rows.  Skill per site, stage and horizon is written as well.
    """
    out = out or L.run_folder(spark, "input_ladder")
    mart = _save(M.with_rain_sums(forecasting.feature_mart_frame(spark, root, long=True)), f"{out}/features", None)
    split = M.temporal_split(mart, keep=True)
    _save(split.select("damcode", "ts", "horizon", "split"), f"{out}/split", None)
    rows = _save(M.ladder_rows(split), f"{out}/rows", None)
    skills = None
    for stage, features in M.LADDER.items():
        models = _save(M.fit_models(rows.where(F.col("split") == "train"), features, tag=stage), f"{out}/models/{stage}", None)
        skill = M.ladder_skill(rows, models, features).withColumn("stage", F.lit(stage))
        skills = skill if skills is None else skills.unionByName(skill)
    return _save(M.input_ladder(_save(M.with_persistence(skills), f"{out}/skill", None)), f"{out}/comparison", None)


def cleaning_effect(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Storm lags and forecast error with all cleaning rules, and with one left out at a time.

    Without ``comma``, numbers with commas are lost; without ``hour24``, the
    readings of that hour; without ``spikes``, none is masked; without
    ``nonpositive``, the smoothed inflow also counts values of 0 and less.
    """
    out = out or L.run_folder(spark, "cleaning_effect")
    raw = RawTables(spark, root).dam_hourly
    plain = {name: F.when(~F.contains(name, F.lit(",")), F.col(name)) for name in C.SITE_MEASURES}
    grid = _save(C.clean_site_hourly(raw), f"{out}/none")
    grids = {"none": grid, "spikes": grid.withColumn("inflow", F.col("inflow_raw")), "nonpositive": grid,
             "comma": _save(C.clean_site_hourly(raw.withColumns(plain)), f"{out}/comma"),
             "hour24": _save(C.clean_site_hourly(raw.where(~F.trim("obsrdt").endswith("24시"))), f"{out}/hour24")}
    report = None
    for name, hours in grids.items():
        lags = S.response_lags(hours, S.storm_events(hours), positive=name != "nonpositive")
        fleet = S.lag_summary(lags).where(F.col("damcode").isNull()).select(F.lit(name).alias("left_out"), "sites", "events", "lag_median")
        errors = Bl.forecast_pairs(hours).agg(F.lit(name).alias("left_out"), F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("mae_persist"))
        known = hours.agg(F.lit(name).alias("left_out"), F.count("inflow").alias("hours"))
        row = known.join(fleet, "left_out").join(errors, "left_out")
        report = row if report is None else report.unionByName(row)
    return _save(report.select("left_out", "hours", "sites", "events", "lag_median", "mae_persist"), f"{out}/effect", None)


def replay_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scenario picks, replay windows, assessment and the backtest scorecard."""
    out = out or L.run_folder(spark, "replay")
    r = replay.replay_tables(spark, root)
    _save(B.scenario_catalog(r.picks, r.replay, r.flags, r.st.sites), f"{out}/scenario_catalog", None)
    rep = _save(r.replay, f"{out}/replay", None)
    rows = B.backtest_rows(B.replay_state(rep, r.st.thresholds), B.observed_outcomes(rep), r.st.thresholds)
    rows = _save(rows, f"{out}/assessed", None)
    card = B.backtest_scorecard(B.alert_confusion(rows, r.picks), B.level_error_attribution(rows, r.picks),
                                B.warning_lead_time(rows, rep, r.st.thresholds))
    return _save(card, f"{out}/scorecard", None)


def site_web_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Site records and nested per-site series as JSON Lines for serving."""
    out = out or L.run_folder(spark, "web")
    report = replay.site_report(spark, root)
    report.write.mode("overwrite").json(f"{out}/sites")
    L.export_nested(C.clean_site_hourly(RawTables(spark, root).dam_hourly), f"{out}/series")
    back = spark.read.schema(report.schema).json(f"{out}/sites")
    return back.select("damcode", "name", "kind", "events", "lag_median", "skill", "weak")


def collection_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing units, per-feed file audit, call statistics and progress with days left."""
    out = out or L.run_folder(spark, "status")
    t = RawTables(spark, root)
    _save(A.missing_partitions(t.dam_codes, t.stations_rain, t.stations_level, t.manifest),
          f"{out}/missing_units", None)
    feeds = {d: t[d] for d in A.DATASETS}
    _save(A.audit_raw_files(feeds, t.manifest, t.dam_codes, t.stations_rain, t.stations_level),
          f"{out}/file_audit", None)
    calls = A.call_log_stats(t.calls).select("feed", "calls", "retries")
    progress = A.ingest_progress(t.manifest, t.dam_codes, t.stations_rain, t.stations_level)
    status = progress.join(calls, "feed", "left").select(
        "feed", "have", "expected", "rows", "incomplete", "missing", "days_left", "calls", "retries")
    status.coalesce(1).write.mode("overwrite").json(f"{out}/status")
    return spark.read.schema(status.schema).json(f"{out}/status")
