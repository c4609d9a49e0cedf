"""Per-site inflow forecasting models: split, fit, score, skill and anomalies.

Many small models (one per site, horizon and fold or feature set) are fitted
in parallel, one grouped pandas task each (``applyInPandas``), and stored as
rows of a model table.  Scoring pairs each group of rows with its model by
``cogroup``, so models never pass through the driver.  Everything around
them (labels, thresholds, skill, episodes) is native Spark.

A model group is one site's hourly rows for a few years, so its size is
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrospark.functions import boosting
from hydrospark.functions.stats import moving_sum
from hydrospark.operators.features import BASE_FEATURES, UPSTREAM_FEATURES
from hydrospark.session import ship_package

SPLIT_HORIZONS = (3, 6, 12)
CROSSFIT_HORIZONS = (3, 6, 9, 12)
FOLDS = {"2020-2022": (2020, 2022), "2023-2025": (2023, 2025)}
# Inputs of each stage of the ladder, every one with those of the stage before.
WET_HOURS = (72, 168, 720)
LADDER = {"site": BASE_FEATURES}
LADDER["gauges"] = LADDER["site"] + UPSTREAM_FEATURES
LADDER["wetness"] = LADDER["gauges"] + [f"rain_sum{n}" for n in WET_HOURS]
LADDER["future_rain"] = LADDER["wetness"] + ["coming_rain"]
# What skill and anomalies need of a scored row, besides its key and forecast.
SCORED = ("split", "s3", "y")
MODEL_SCHEMA = "damcode string, horizon int, tag string, n_train bigint, model binary"


def inputs_at(features: list[str], horizon: int) -> list[str]:
    """The columns of ``features`` for one horizon: ``coming_rain`` reaches as far ahead as the forecast."""
    return [f"coming{horizon}" if name == "coming_rain" else name for name in features]


def temporal_split(mart: DataFrame, horizons: tuple[int, ...] = SPLIT_HORIZONS, train_until: int = 2022,
                   validation_year: int = 2023, min_train: int = 5000, min_test: int = 2000, keep: bool = False) -> DataFrame:
    """(damcode, ts, horizon, split) for rows with ``s3`` and the target, site-horizons with enough rows.

    With ``keep``, all columns of ``mart`` come along, which saves joining them
    again.  ``mart`` is read twice, so it should be a stored table: rows are
    counted first, and only the counts, one row per site and horizon, are
    brought to the rows.
    """
    year = F.year("ts")
    split = F.when(year <= train_until, "train").when(year == validation_year, "validation").otherwise("test")
    usable = {h: F.col("s3").isNotNull() & F.col(f"y{h}").isNotNull() for h in horizons}
    per_site = mart.groupBy("damcode").agg(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.count_if(ok & (split == "train")).alias("train"), F.count_if(ok & (split == "test")).alias("test"))
        for h, ok in usable.items()]).alias("_n"))
    enough = per_site.select("damcode", F.transform(F.filter("_n", lambda n: (n.train >= min_train) & (n.test >= min_test)), lambda n: n.horizon).alias("_enough"))
    enough = enough.where(F.size("_enough") > 0)  # so that the rows of other sites go in the join
    rows = mart.join(F.broadcast(enough), "damcode").withColumn("horizon", F.explode(F.array_compact(F.array(*[
        F.when(ok & F.array_contains("_enough", h), F.lit(h)) for h, ok in usable.items()]))))
    return rows.select("damcode", "ts", "horizon", split.alias("split"), *[c for c in mart.columns if keep and c not in ("damcode", "ts")])


def labelled_rows(mart: DataFrame, split: DataFrame, features: list[str]) -> DataFrame:
    """Split rows with their features, ``s3`` and target ``y`` for the row's horizon."""
    return with_target(split.join(mart, ["damcode", "ts"]), features)


def with_target(rows: DataFrame, features: list[str]) -> DataFrame:
    """:func:`labelled_rows` of a split that kept the columns of its mart."""
    target = F.element_at(F.create_map(*[x for h in CROSSFIT_HORIZONS for x in (F.lit(h), F.col(f"y{h}"))]), F.col("horizon"))
    return rows.select("damcode", "ts", "horizon", "split", *[c for c in features if c != "s3"], "s3", target.alias("y"))


def _fit_group(features: list[str], rounds: int, rate: float, tag: str):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in shuffle order; sorting makes the fit independent of it.
        pdf = pdf.sort_values("ts", kind="stable")
        X = pdf[features].to_numpy(dtype=float)
        y = (pdf["y"] - pdf["s3"]).to_numpy(dtype=float)
        model = boosting.fit(X, y, rounds=rounds, rate=rate, seed=0)
        return pd.DataFrame({"damcode": [pdf["damcode"].iloc[0]], "horizon": [int(pdf["horizon"].iloc[0])],
                             "tag": [tag], "n_train": [len(pdf)], "model": [model.to_bytes()]})
    return fit


def fit_models(train: DataFrame, features: list[str], rounds: int = 300, rate: float = 0.05,
               tag: str = "base") -> DataFrame:
    """Model table: one boosted model of ``y - s3`` per (damcode, horizon) of ``train`` rows."""
    ship_package(train.sparkSession)
    cols = ["damcode", "ts", "horizon", "s3", "y", *[c for c in features if c != "s3"]]
    return train.select(*cols).groupBy("damcode", "horizon").applyInPandas(
        _fit_group(features, rounds, rate, tag), MODEL_SCHEMA)


def _score_group(features: list[str], columns: list[str]):
    def score(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows.assign(pred=pd.Series(dtype=float))[[*columns, "pred"]]
        if models.empty:
            pred = np.full(len(rows), np.nan)
        else:
            model = boosting.Booster.from_bytes(models["model"].iloc[0])
            pred = rows["s3"].to_numpy(dtype=float) + model.predict(rows[features].to_numpy(dtype=float))
        pred = np.where(rows["s3"].isna().to_numpy(), np.nan, pred)
        return rows[columns].assign(pred=pred)
    return score


def score(rows: DataFrame, models: DataFrame, features: list[str], keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``pred = s3 + model(features)`` per row, pairing rows and models by ``keys`` with ``cogroup``.

    Returns damcode, ts, horizon, any further keys, the columns to ``keep``, and pred.
    """
    ship_package(rows.sparkSession)
    cols = list(dict.fromkeys(["damcode", "ts", "horizon", *keys, *keep, "s3", *features]))
    r = rows.select(*cols)
    out = list(dict.fromkeys(["damcode", "ts", "horizon", *keys, *keep]))
    schema = ", ".join(f"{name} {r.schema[name].dataType.simpleString()}" for name in out)
    return r.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(_score_group(features, out), f"{schema}, pred double")


def score_horizons(rows: DataFrame, models: DataFrame, features: list[str], horizons: tuple[int, ...] = CROSSFIT_HORIZONS) -> DataFrame:
    """(damcode, ts, model_fold, horizon, pred): every row forecast at all horizons by the models of its ``model_fold``.

    A row goes to Python once, where it meets all models of its site and fold.
    Forecasts are at least 0, and NULL without ``s3`` or a model.
    """
    ship_package(rows.sparkSession)
    keys = ["damcode", "model_fold"]
    columns = list(dict.fromkeys(c for h in horizons for c in inputs_at(features, h)))

    def forecast(part: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        base = part["s3"].to_numpy(dtype=float)
        known = {int(horizon): boosting.Booster.from_bytes(model) for horizon, model in zip(stored["horizon"], stored["model"], strict=True)}
        found = [part[["damcode", "ts", "model_fold"]].assign(
            horizon=h, pred=np.maximum(base + known[h].predict(part[inputs_at(features, h)].to_numpy(dtype=float)), 0.0)
            if h in known and len(part) else np.nan) for h in horizons]
        return pd.concat(found)

    rows = rows.select(*keys, "ts", "s3", *[c for c in columns if c != "s3"])
    return rows.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(
        forecast, "damcode string, ts timestamp_ntz, model_fold string, horizon int, pred double")


def fit_predict(mart: DataFrame, split: DataFrame, features: list[str], rounds: int = 300, rate: float = 0.05,
                tag: str = "base") -> tuple[DataFrame, DataFrame]:
    """(models, predictions): fit on train rows, predict validation and test rows."""
    rows = labelled_rows(mart, split, features)
    models = fit_models(rows.where(F.col("split") == "train"), features, rounds, rate, tag)
    held = rows.where(F.col("split") != "train")
    return models, score(held, models, features, ["damcode", "horizon"], SCORED)


def _rounded_skill(model_mae: str, base_mae: str) -> F.Column:
    base = F.round(F.col(base_mae), 2)
    return F.when(base >= 0.5, 1 - F.round(F.col(model_mae), 2) / base)


def forecast_skill(preds: DataFrame, train_targets: DataFrame, high_q: float = 0.95) -> DataFrame:
    """Test MAE of model and persistence per site and horizon, overall and at high flow."""
    cut = train_targets.groupBy("damcode", "horizon").agg(F.percentile("y", F.lit(high_q)).alias("_cut"))
    test = preds.where(F.col("split") == "test").join(cut, ["damcode", "horizon"], "left")
    high = F.col("y") >= F.col("_cut")
    err_m = F.abs(F.col("y") - F.col("pred"))
    err_p = F.abs(F.col("y") - F.col("s3"))
    out = test.groupBy("damcode", "horizon").agg(
        F.count("*").alias("n_test"), F.avg(err_m).alias("mae_model"), F.avg(err_p).alias("mae_persist"),
        F.count_if(F.coalesce(high, F.lit(False))).alias("n_high"),
        F.avg(F.when(high, err_m)).alias("mae_model_high"), F.avg(F.when(high, err_p)).alias("mae_persist_high"))
    return out.select(
        "damcode", "horizon", "n_test", "mae_model", "mae_persist",
        _rounded_skill("mae_model", "mae_persist").alias("skill"),
        "n_high", "mae_model_high", "mae_persist_high",
        _rounded_skill("mae_model_high", "mae_persist_high").alias("skill_high"))


def skill_summary(skill: DataFrame) -> DataFrame:
    """Per horizon: median skills across sites and how many sites beat persistence."""
    return skill.groupBy("horizon").agg(
        F.count("*").alias("sites"),
        F.percentile("skill", F.lit(0.5)).alias("median_skill"),
        F.percentile("skill_high", F.lit(0.5)).alias("median_skill_high"),
        F.count_if(F.col("skill") > 0).alias("sites_pos"),
        F.count_if(F.col("skill_high") > 0).alias("sites_high_pos"))


def feature_ablation(skill_base: DataFrame, skill_up: DataFrame) -> DataFrame:
    """Skill with base features against base plus upstream features, per site and horizon."""
    b = skill_base.select("damcode", "horizon", F.col("skill").alias("skill_base"),
                          F.col("skill_high").alias("skill_high_base"))
    u = skill_up.select("damcode", "horizon", F.col("skill").alias("skill_up"),
                        F.col("skill_high").alias("skill_high_up"))
    j = b.join(u, ["damcode", "horizon"])
    return j.select("damcode", "horizon", "skill_base", "skill_up", "skill_high_base", "skill_high_up",
                    (F.col("skill_high_up") - F.col("skill_high_base")).alias("gain_high"))


def median_gain(ablation: DataFrame, horizon: int = 6) -> DataFrame:
    """One row: median skill gain from upstream features at one horizon, at high flow and overall, with site counts."""
    gain = F.col("skill_up") - F.col("skill_base")
    return ablation.where(F.col("horizon") == horizon).agg(
        F.count("gain_high").alias("sites_high"), F.percentile("gain_high", F.lit(0.5)).alias("median_gain_high"),
        F.count(gain).alias("sites"), F.percentile(gain, F.lit(0.5)).alias("median_gain"))


def flag_residuals(preds: DataFrame, horizon: int = 6, q: float = 0.995) -> DataFrame:
    """Test rows at ``horizon`` with residual, the site's validation threshold and a ``flagged`` mark."""
    h = preds.where(F.col("horizon") == horizon).withColumn("residual", F.col("y") - F.col("pred"))
    thr = h.where(F.col("split") == "validation").groupBy("damcode").agg(
        F.percentile(F.abs("residual"), F.lit(q)).alias("threshold"))
    thr = thr.where(F.col("threshold").isNotNull() & (F.col("threshold") != 0))
    test = h.where(F.col("split") == "test").join(thr, "damcode")
    return test.withColumn("flagged", F.abs("residual") > F.col("threshold"))


def residual_anomalies(flags: DataFrame) -> DataFrame:
    """Per site: threshold, flagged test hours and test hours."""
    return flags.groupBy("damcode").agg(
        F.first("threshold").alias("threshold"), F.count_if("flagged").alias("flagged"),
        F.count("*").alias("test_hours"))


def anomaly_episodes(flags: DataFrame) -> DataFrame:
    """Runs of consecutive flagged scored rows per site: start, end, rows and worst signed residual."""
    w = Window.partitionBy("damcode").orderBy("ts")
    marked = flags.withColumn("_i", F.row_number().over(w))
    hit = marked.where("flagged").withColumn("_run", F.col("_i") - F.row_number().over(w))
    ep = hit.groupBy("damcode", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"),
        F.max(F.struct(F.abs("residual").alias("a"), (-F.unix_micros(F.col("ts").cast("timestamp"))).alias("t"),
                       F.col("residual").alias("r"), F.col("ts").alias("ts"))).alias("_w"))
    return ep.select("damcode", "start_ts", "end_ts", "hours", F.col("_w.r").alias("worst"),
                     F.col("_w.ts").alias("worst_ts"))


def worst_episode_trace(flags: DataFrame, episodes: DataFrame, preds: DataFrame, horizon: int = 6,
                        span: int = 36) -> DataFrame:
    """Actual and predicted values within ``span`` hours of each site's worst row, at target time."""
    w = Window.partitionBy("damcode").orderBy(F.abs("worst").desc(), F.col("worst_ts"))
    worst = episodes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "damcode", F.col("worst_ts").alias("_c"))
    h = preds.where(F.col("horizon") == horizon).join(worst, "damcode")
    near = h.where((F.col("ts") >= F.col("_c") - F.expr(f"INTERVAL {span} HOURS"))
                   & (F.col("ts") <= F.col("_c") + F.expr(f"INTERVAL {span} HOURS")))
    return near.select("damcode", F.timestamp_add("HOUR", F.lit(horizon), F.col("ts")).alias("target_ts"),
                       F.col("y").alias("actual"), F.col("pred").alias("predicted"))


def fold_of(year: F.Column) -> F.Column:
    lo, hi = FOLDS["2020-2022"]
    return F.when(year.between(lo, hi), "2020-2022").otherwise(
        F.when(year.between(*FOLDS["2023-2025"]), "2023-2025"))


def other_fold(year: F.Column) -> F.Column:
    """The fold whose model predicts a row of ``year``: the half of the years it is not in."""
    lo, hi = FOLDS["2020-2022"]
    return F.when(year.between(lo, hi), "2023-2025").otherwise("2020-2022")


def crossfit_forecasts(mart: DataFrame, features: list[str] = BASE_FEATURES,
                       horizons: tuple[int, ...] = CROSSFIT_HORIZONS, min_rows: int = 3000,
                       rounds: int = 200, rate: float = 0.06) -> tuple[DataFrame, DataFrame]:
    """(models, forecasts): out-of-fold forecasts for every grid row and horizon.

    With ``coming_rain`` among the features, ``mart`` holds the rain of the
    ``h`` hours to come as ``coming{h}`` (:func:`with_rain_sums`).
    """
    ship_package(mart.sparkSession)
    year = F.year("ts")
    inputs = [c for c in dict.fromkeys(c for h in horizons for c in inputs_at(features, h)) if c != "s3"]
    rows = mart.select("damcode", "ts", *inputs, "s3", *[f"y{h}" for h in horizons],
                       fold_of(year).alias("fold"), other_fold(year).alias("model_fold"))
    # The models of a site and fold are fitted together, so its rows are sent to Python once for all horizons.
    train = rows.where(F.col("fold").isNotNull() & F.col("s3").isNotNull())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in shuffle order; sorting makes the fit independent of it.
        pdf, made = pdf.sort_values("ts", kind="stable"), []
        for h in horizons:
            known = pdf[pdf[f"y{h}"].notna()]
            if len(known) and len(known) >= min_rows:
                model = boosting.fit(known[inputs_at(features, h)].to_numpy(dtype=float), (known[f"y{h}"] - known["s3"]).to_numpy(dtype=float),
                                     rounds=rounds, rate=rate, seed=0)
                made.append((known["damcode"].iloc[0], h, known["fold"].iloc[0], len(known), model.to_bytes()))
        return pd.DataFrame(made, columns=["damcode", "horizon", "tag", "n_train", "model"])

    models = train.drop("model_fold").groupBy("damcode", "fold").applyInPandas(fit, MODEL_SCHEMA)
    models = models.withColumnRenamed("tag", "model_fold")
    return models, score_horizons(rows, models, features, horizons).select("damcode", "ts", "horizon", "model_fold", "pred")


def surge_underforecast(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """How far forecasts fall short of inflow that more than doubles, per site and horizon and over all sites.

    ``forecasts`` are those of :func:`crossfit_forecasts`; ``targets`` hold
    ``s3`` and the inflow ``y3`` to ``y12``.  The rows over all sites have no
    ``damcode``.
    """
    later = F.element_at(F.create_map(*[x for h in CROSSFIT_HORIZONS for x in (F.lit(h), F.col(f"y{h}"))]), F.col("horizon"))
    surge = F.col("pred").isNotNull() & (F.col("y") > 2 * F.col("s3"))
    hours = forecasts.join(targets, ["damcode", "ts"]).withColumn("y", later)
    return hours.groupingSets([["damcode", "horizon"], ["horizon"]], "damcode", "horizon").agg(
        F.count_if(surge).alias("surge_hours"),
        F.percentile(F.when(surge, F.try_divide("pred", "y")), F.lit(0.5)).alias("median_ratio"),
        F.avg(F.when(surge, (F.col("pred") < F.col("y")).cast("int"))).alias("under"))


def with_rain_sums(mart: DataFrame, horizons: tuple[int, ...] = SPLIT_HORIZONS) -> DataFrame:
    """Adds the site's rain of the last days and weeks, and of the ``h`` hours to come as ``coming{h}``.

    A window would add up all hours of its frame again for every row, 720 at
    most; here each site's series is added to itself once per hour of the frame.
    """
    ship_package(mart.sparkSession)
    frames = {f"rain_sum{n}": (1 - n, 0) for n in WET_HOURS} | {f"coming{h}": (1, h) for h in horizons}

    def add_sums(site: pa.Table) -> pa.Table:
        site = site.sort_by("ts")
        rain = site["rain_mm"].to_numpy()
        known = site["rain_mm"].is_valid().to_numpy()
        for name, (first, last) in frames.items():
            sums, missing = moving_sum(rain, known, first, last)
            site = site.append_column(name, pa.array(sums, pa.float64(), mask=missing))
        return site

    schema = T.StructType([*mart.schema.fields, *(T.StructField(name, T.DoubleType()) for name in frames)])
    return mart.groupBy("damcode").applyInArrow(add_sums, schema)


def persistence(rows: DataFrame, horizons: tuple[int, ...] = CROSSFIT_HORIZONS) -> DataFrame:
    """The forecast that inflow stays at ``s3``, at every horizon, shaped like :func:`score_horizons`."""
    return rows.select("damcode", "ts", "model_fold", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"), F.col("s3").alias("pred"))


def ladder_rows(split: DataFrame, horizons: tuple[int, ...] = SPLIT_HORIZONS) -> DataFrame:
    """:func:`with_target` with the inputs of all stages; ``coming_rain`` reaches as far as the row's horizon."""
    coming = F.element_at(F.create_map(*[x for h in horizons for x in (F.lit(h), F.col(f"coming{h}"))]), F.col("horizon"))
    rows = with_target(split, LADDER["wetness"] + [f"coming{h}" for h in horizons])
    return rows.withColumn("coming_rain", coming).drop(*(f"coming{h}" for h in horizons))


def ladder_skill(rows: DataFrame, models: DataFrame, features: list[str]) -> DataFrame:
    """:func:`forecast_skill` of one stage's models on the test rows."""
    test = rows.where(F.col("split") == "test")
    preds = score(test, models, features, ["damcode", "horizon"], SCORED)
    return forecast_skill(preds, rows.where(F.col("split") == "train").select("damcode", "horizon", "y"))


def with_persistence(skills: DataFrame) -> DataFrame:
    """Adds a stage ``persistence``, whose skill is 0 wherever the other stages have one."""
    none = lambda name: F.when(F.col(name).isNotNull(), F.lit(0.0)).alias(name)
    return skills.unionByName(skills.where(F.col("stage") == "site").select(
        *(none(c) if c in ("skill", "skill_high") else F.lit("persistence").alias(c) if c == "stage" else F.col(c) for c in skills.columns)))


def input_ladder(skills: DataFrame, horizons: tuple[int, ...] = SPLIT_HORIZONS) -> DataFrame:
    """One row per stage and horizon: sites with a skill, high-flow hours and the median skills."""
    every = skills.sparkSession.createDataFrame([(stage, h) for stage in ("persistence", *LADDER) for h in horizons], "stage string, horizon int")
    return skills.unionByName(every, allowMissingColumns=True).groupBy("stage", "horizon").agg(
        F.count("skill").alias("sites"), F.coalesce(F.sum("n_high"), F.lit(0)).alias("high_hours"),
        F.percentile("skill", F.lit(0.5)).alias("median_skill"), F.percentile("skill_high", F.lit(0.5)).alias("median_skill_high"))
