"""Forecasting queries: feature mart, temporal split, per-site models, skill and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import clean as C
from hydrospark.operators import features as Fe
from hydrospark.operators import models as M
from hydrospark.session import materialize
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import RawTables

MART_COLUMNS = (["damcode", "ts"] + Fe.BASE_FEATURES + Fe.UPSTREAM_FEATURES + ["y3", "y6", "y9", "y12"])


def build_mart(grid: DataFrame, gauges: DataFrame, stations_rain: DataFrame, stations_level: DataFrame,
               upstream: bool = True) -> DataFrame:
    """One row per grid row: base features, upstream features (optional) and targets.

    All three parts are windows over the same (site, time) order of the grid.
    Each part is added to the rows of the one before, so the grid is computed
    and sorted once, and nothing is joined but the gauges.  Rows without a site
    are left out.
    """
    rows, more = grid.where(F.col("damcode").isNotNull()), ()
    if upstream:
        rows, more = Fe.upstream_features(rows, gauges, stations_rain, stations_level, ("inflow", "outflow", "storage_pct", "rain_mm")), tuple(Fe.UPSTREAM_FEATURES)
    rows = Fe.forecast_targets(rows, keep=("outflow", "storage_pct", "rain_mm", *more))
    return Fe.hourly_features(rows, keep=tuple(f"y{h}" for h in Fe.HORIZONS) + more)


def feature_mart_frame(spark: SparkSession, root: str, upstream: bool = True, long: bool = False, grid: DataFrame | None = None) -> DataFrame:
    """The mart of all sites, or of those with ``long`` records, which cover every year.

    A caller that has stored the clean hourly ``grid`` of these sites passes it on, so that it is not made again.
    """
    t = RawTables(spark, root)
    site, rain, river = (t[f"long_{feed}" if long else feed] for feed in ("dam_hourly", "rain_hourly", "level_hourly"))
    grid = C.clean_site_hourly(site) if grid is None else grid
    gauges = C.clean_gauges(rain, river, t.stations_rain, t.stations_level)
    return build_mart(grid, gauges, t.stations_rain, t.stations_level, upstream)


def _mart(spark: SparkSession, root: str, upstream: bool = False, grid: DataFrame | None = None) -> DataFrame:
    return materialize(feature_mart_frame(spark, root, upstream, grid=grid))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows labelled train, validation or test per horizon."""
    mart = feature_mart_frame(spark, root, upstream=False)
    return M.temporal_split(materialize(mart.select("damcode", "ts", "s3", *(f"y{h}" for h in Fe.HORIZONS))))


def predictions(spark: SparkSession, root: str, grid: DataFrame | None = None):
    """(models, held-out predictions, training targets) of the models with base features."""
    return _fit_and_score(M.temporal_split(_mart(spark, root, grid=grid), keep=True), Fe.BASE_FEATURES)


def _fit_and_score(split: DataFrame, feats: list[str], tag: str = "base"):
    """(models, held-out predictions, training targets) for one feature set of split rows that kept their columns."""
    rows = M.with_target(split, feats)
    models = materialize(M.fit_models(rows.where(F.col("split") == "train"), feats, tag=tag))
    preds = M.score(rows.where(F.col("split") != "train"), models, feats, ["damcode", "horizon"], M.SCORED)
    train_y = rows.where(F.col("split") == "train").select("damcode", "horizon", "y")
    return models, materialize(preds), train_y


def fit_predict_inflow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation and test predictions of one boosted model per site and horizon.

    The models are stored in the table ``models`` under ``out``, by default a
    fresh folder under the warehouse location.
    """
    models, preds, _ = predictions(spark, root)
    models.write.mode("overwrite").parquet(f"{out or L.run_folder(spark, 'forecast_models')}/models")
    return preds.select("damcode", "ts", "horizon", "split", "s3", "y", "pred")


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored models: one row per site and horizon."""
    return predictions(spark, root)[0]


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Test-period skill of the models against persistence per site and horizon."""
    _, preds, train_y = predictions(spark, root)
    return M.forecast_skill(preds, train_y)


def skill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per horizon: median skill and sites beating persistence."""
    return M.skill_summary(forecast_skill(spark, root))


def _ablation(split: DataFrame) -> DataFrame:
    _, p_base, ty = _fit_and_score(split, Fe.BASE_FEATURES)
    _, p_up, _ = _fit_and_score(split, Fe.BASE_FEATURES + Fe.UPSTREAM_FEATURES, tag="upstream")
    return M.feature_ablation(M.forecast_skill(p_base, ty), M.forecast_skill(p_up, ty))


def median_gain(spark: SparkSession, root: str) -> DataFrame:
    """Median gain in 6-hour skill from upstream gauges, over the sites with long records."""
    mart = materialize(feature_mart_frame(spark, root, long=True))
    return M.median_gain(_ablation(M.temporal_split(mart, horizons=(6,), keep=True)))


def surge_underforecast(spark: SparkSession, root: str) -> DataFrame:
    """How far cross-fitted forecasts fall short of surging inflow, over the sites with long records."""
    mart = materialize(feature_mart_frame(spark, root, upstream=False, long=True))
    return M.surge_underforecast(M.crossfit_forecasts(mart)[1], mart.select("damcode", "ts", "s3", *(f"y{h}" for h in M.CROSSFIT_HORIZONS)))


def feature_ablation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Skill with base features against base plus upstream features on the same split.

    The median gain at high flow, 6 hours ahead, is written to ``out`` (by
    default a fresh folder under the warehouse location) as ``median_gain``.
    """
    mart = _mart(spark, root, upstream=True)
    ablation = materialize(_ablation(M.temporal_split(mart, keep=True)))
    M.median_gain(ablation).write.mode("overwrite").parquet(f"{out or L.run_folder(spark, 'ablation')}/median_gain")
    return ablation


def residual_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per site: validation threshold of the 6-hour residual and flagged test hours."""
    _, preds, _ = predictions(spark, root)
    return M.residual_anomalies(M.flag_residuals(preds))


def anomaly_episodes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs of consecutive flagged forecast hours with their worst residual.

    The trace around each site's worst episode is written to ``out`` (by
    default a fresh folder under the warehouse location) as ``worst_episode_trace``.
    """
    _, preds, _ = predictions(spark, root)
    flags = M.flag_residuals(preds)
    episodes = materialize(M.anomaly_episodes(flags))
    trace = M.worst_episode_trace(flags, episodes, preds)
    trace.write.mode("overwrite").parquet(f"{out or L.run_folder(spark, 'anomalies')}/worst_episode_trace")
    return episodes.drop("worst_ts")


def worst_episode_trace(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted 6-hour inflow around each site's worst anomaly, at target time."""
    _, preds, _ = predictions(spark, root)
    flags = M.flag_residuals(preds)
    return M.worst_episode_trace(flags, M.anomaly_episodes(flags), preds)


def crossfit_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold forecasts for every site-hour at 3, 6, 9 and 12 hours."""
    mart = _mart(spark, root, upstream=False)
    return M.crossfit_forecasts(mart)[1]
