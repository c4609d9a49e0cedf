"""Storm events and how long inflow takes to respond.

Storms are sessions of wet hours per site (gaps-and-islands with a running
sum), so they come from one window pass.  Each storm's response window is a
bounded hour range, which is exploded and equi-joined to the grid on
(site, hour): a range join without any keyless nested loop.  All statistics
are grouped aggregates; nothing is looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.features import interpolate_gaps


def storm_events(grid: DataFrame, gap: int = 6, min_total: float = 30.0) -> DataFrame:
    """Sessions of wet hours split by dry spells longer than ``gap`` hours, totals >= ``min_total``."""
    wet = grid.where(F.col("rain_mm") > 0).select("damcode", "hidx", "rain_mm")
    w = Window.partitionBy("damcode").orderBy("hidx")
    prev = F.lag("hidx").over(w)
    starts = wet.withColumn("_new", F.when(prev.isNull() | (F.col("hidx") - prev > gap), 1).otherwise(0))
    sessions = starts.withColumn("_event", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ev = sessions.groupBy("damcode", "_event").agg(
        F.min("hidx").alias("start_hidx"),
        F.max("hidx").alias("end_hidx"),
        F.sum("rain_mm").alias("total_mm"),
        F.max(F.struct(F.col("rain_mm"), (-F.col("hidx")).alias("neg"))).alias("_peak"),
        F.sum(F.col("rain_mm") * F.col("hidx")).alias("_moment"),
    )
    return ev.where(F.col("total_mm") >= min_total).select(
        "damcode", "start_hidx", "end_hidx", "total_mm",
        (-F.col("_peak.neg")).cast("int").alias("peak_hidx"),
        (F.col("_moment") / F.col("total_mm")).alias("centroid"),
    )


def smoothed_inflow(grid: DataFrame, positive: bool = True) -> DataFrame:
    """Centred 3-hour mean of positive inflow, or of all, (``sm``) per grid row."""
    w = Window.partitionBy("damcode").orderBy("hidx").rowsBetween(-1, 1)
    pos = F.when(F.col("inflow") > 0, F.col("inflow")) if positive else F.col("inflow")
    return grid.select("damcode", "hidx", F.avg(pos).over(w).alias("sm"))


def response_lags(grid: DataFrame, events: DataFrame, before: int = 24, after: int = 72,
                  ratio: float = 1.5, rise: float = 5.0, positive: bool = True) -> DataFrame:
    """Per storm: hours from rain peak and centroid to the smoothed inflow peak.

    Peak = first hour of the largest ``sm`` in ``[start, end + after]``; base =
    exact median of ``sm`` over ``[start - before, start - 1]``.  Storms without
    a clear response (no base, peak below ``ratio`` x base or ``rise`` above it,
    or a negative lag) are dropped.
    """
    sm = smoothed_inflow(grid, positive)
    hours = events.select(
        "damcode", "start_hidx", "end_hidx", "peak_hidx", "centroid", "total_mm",
        F.explode(F.sequence(F.col("start_hidx") - before, F.col("end_hidx") + after)).alias("hidx"),
    )
    j = hours.join(sm, ["damcode", "hidx"])
    in_peak = F.col("hidx") >= F.col("start_hidx")
    agg = j.groupBy("damcode", "start_hidx", "end_hidx", "peak_hidx", "centroid", "total_mm").agg(
        F.max(F.when(in_peak & F.col("sm").isNotNull(),
                     F.struct(F.col("sm"), (-F.col("hidx")).alias("neg")))).alias("_pk"),
        F.percentile(F.when(~in_peak, F.col("sm")), F.lit(0.5)).alias("base_inflow"),
    )
    peak = F.col("_pk.sm")
    ipeak = (-F.col("_pk.neg")).cast("int")
    out = agg.select(
        "damcode",
        F.col("peak_hidx").alias("rain_peak"),
        ipeak.alias("inflow_peak"),
        (ipeak - F.col("peak_hidx")).cast("int").alias("lag_h"),
        (ipeak - F.col("centroid")).alias("lag_centroid_h"),
        F.col("total_mm").alias("rain_total"),
        peak.alias("peak_inflow"),
        "base_inflow",
        "start_hidx",
    )
    keep = (F.col("base_inflow").isNotNull() & F.col("peak_inflow").isNotNull()
            & (F.col("peak_inflow") >= ratio * F.col("base_inflow"))
            & (F.col("peak_inflow") - F.col("base_inflow") >= rise) & (F.col("lag_h") >= 0))
    return out.where(keep)


LAG_COLUMNS = ["damcode", "rain_peak", "inflow_peak", "lag_h", "lag_centroid_h", "rain_total", "peak_inflow",
               "base_inflow"]


def _pct(c: str, p: float) -> Column:
    return F.percentile(F.col(c), F.lit(p))


def lag_summary(lags: DataFrame, min_events: int = 5) -> DataFrame:
    """Per site with >= ``min_events`` storms: lag median and quartiles; plus one fleet row."""
    sites = lags.groupBy("damcode").agg(
        F.count("*").alias("events"),
        _pct("lag_h", 0.5).alias("lag_median"),
        _pct("lag_h", 0.25).alias("lag_q25"),
        _pct("lag_h", 0.75).alias("lag_q75"),
        _pct("lag_centroid_h", 0.5).alias("centroid_median"),
    ).where(F.col("events") >= min_events).withColumn("sites", F.lit(1).cast("bigint"))
    fleet = sites.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        _pct("lag_median", 0.5).alias("lag_median"),
        F.count("*").alias("sites"),
    ).select(
        F.lit(None).cast("string").alias("damcode"), "events", "lag_median",
        F.lit(None).cast("double").alias("lag_q25"), F.lit(None).cast("double").alias("lag_q75"),
        F.lit(None).cast("double").alias("centroid_median"), "sites",
    )
    cols = ["damcode", "events", "lag_median", "lag_q25", "lag_q75", "centroid_median", "sites"]
    return sites.select(*cols).unionByName(fleet.select(*cols))


def representative_event(lags: DataFrame, summary: DataFrame, grid: DataFrame) -> DataFrame:
    """For each well-observed site, the trace of its typical large storm.

    Candidates have peak inflow at or above the site's p75 of peaks; the one
    with lag nearest the site median wins (larger peak, then earlier storm, on
    ties).  Its trace covers grid hours ``[start - 12, inflow_peak + 36)``.
    """
    sites = summary.where(F.col("damcode").isNotNull()).select("damcode", "lag_median")
    cand = lags.join(sites, "damcode")
    by_site = Window.partitionBy("damcode")
    cand = cand.withColumn("_p75", F.percentile("peak_inflow", F.lit(0.75)).over(by_site)) \
        .where(F.col("peak_inflow") >= F.col("_p75"))
    rank = Window.partitionBy("damcode").orderBy(
        F.abs(F.col("lag_h") - F.col("lag_median")), F.col("peak_inflow").desc(), F.col("rain_peak"))
    best = cand.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1).select(
        "damcode", "start_hidx", "rain_peak", "inflow_peak")
    span = best.select(
        "damcode", "start_hidx", "rain_peak", "inflow_peak",
        F.explode(F.sequence(F.col("start_hidx") - 12, F.col("inflow_peak") + 35)).alias("hidx"))
    trace = span.join(grid.select("damcode", "hidx", "rain_mm", "inflow"), ["damcode", "hidx"])
    base = F.col("start_hidx") - 12
    return trace.select(
        "damcode", "hidx", "rain_mm", "inflow",
        (F.col("rain_peak") - base).cast("int").alias("rain_peak_off"),
        (F.col("inflow_peak") - base).cast("int").alias("inflow_peak_off"),
    )


def cross_correlation_lag(grid: DataFrame, summary: DataFrame, max_lag: int = 48,
                          months: tuple[int, int] = (6, 9)) -> DataFrame:
    """Per site, the lag k in 0..max_lag maximising corr(rain(i), inflow(i + k)) over summer rows.

    Summer rows of all years form one sequence.  One window pass builds an
    array of the next ``max_lag + 1`` inflows per row; exploding it gives
    (site, k, rain, inflow) pairs that a grouped aggregate turns into
    population covariances and deviations, with partial aggregation.
    """
    sites = summary.where(F.col("damcode").isNotNull()).select("damcode")
    summer = grid.where(F.month("ts").between(*months)).join(sites, "damcode", "left_semi")
    summer = summer.select(
        "damcode", "ts", F.coalesce(F.col("rain_mm"), F.lit(0.0)).alias("x"),
        F.when(F.col("inflow") > 0, F.col("inflow")).alias("_inf"))
    summer = interpolate_gaps(summer, "_inf", 6, out="_f")
    summer = summer.withColumn("y", F.coalesce(F.col("_f"), F.lit(0.0)))
    w = Window.partitionBy("damcode").orderBy("ts")
    ahead = F.array(*[F.lead("y", k).over(w) for k in range(max_lag + 1)])
    pairs = (summer.select("damcode", "x", ahead.alias("_ahead"))
             .select("damcode", "x", F.posexplode("_ahead").alias("k", "yk"))
             .where(F.col("yk").isNotNull()))
    stats = pairs.groupBy("damcode", "k").agg(
        F.covar_pop("x", "yk").alias("cov"), F.stddev_pop("x").alias("sx"), F.stddev_pop("yk").alias("sy"))
    r = F.when((F.col("sx") == 0) | (F.col("sy") == 0), F.lit(-1.0)).otherwise(
        F.col("cov") / (F.col("sx") * F.col("sy")))
    best = stats.withColumn("r", r).groupBy("damcode").agg(
        F.max(F.struct(F.col("r"), (-F.col("k")).alias("neg"))).alias("_b"))
    return best.select("damcode", (-F.col("_b.neg")).cast("int").alias("xcorr_lag"), F.col("_b.r").alias("xcorr"))


def lag_agreement(summary: DataFrame, xcorr: DataFrame, tol: int = 3) -> DataFrame:
    """Sites whose median response lag and correlation lag differ by at most ``tol`` hours."""
    j = summary.where(F.col("damcode").isNotNull()).join(xcorr, "damcode")
    return j.agg(
        F.count("*").alias("compared"),
        F.count_if(F.abs(F.col("lag_median") - F.col("xcorr_lag")) <= tol).alias("agree"),
    ).select("compared", "agree", F.lit(tol).alias("tol"))


def largest_events(lags: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` responding storms with the highest peak inflow, fleet-wide.

    ``orderBy().limit()`` is a bounded top-k: each task keeps ``k`` rows.
    """
    top = lags.orderBy(F.col("peak_inflow").desc(), F.col("damcode"), F.col("rain_peak")).limit(k)
    w = Window.orderBy(F.col("peak_inflow").desc(), F.col("damcode"), F.col("rain_peak"))
    return top.select(
        F.row_number().over(w).alias("rank"), "damcode", "rain_peak", "inflow_peak", "lag_h", "peak_inflow",
        "base_inflow", "rain_total")


def hidden_rain(gauges: DataFrame) -> DataFrame:
    """Rain of the hours in which a gauge has no reading, from its running yearly total.

    For neighbouring totals of one year, one row if hours between them lack
    their rain: the first and last such hour, their number, and what the totals
    gained beyond the known rain.  Midnight on 1 January ends the old year.
    """
    order = Window.partitionBy("damcode", "stn").orderBy("hidx")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("cum_mm").isNotNull()
    year = lambda ts: F.year(F.timestamp_add("HOUR", F.lit(-1), F.col(ts)))
    # All windows share one order, so a gauge's readings are sorted once.
    rows = gauges.where(F.col("kind") == "rain").select(
        "damcode", "stn", "hidx", "ts", "rain_mm", "cum_mm", F.lag("hidx").over(order).alias("previous"), F.lag(total).over(order).alias("after_total"),
        F.count("cum_mm").over(earlier).alias("stretch"), F.last("cum_mm", ignorenulls=True).over(earlier).alias("from_mm"),
        F.last(F.when(total, year("ts")), ignorenulls=True).over(earlier).alias("from_year"))
    silent, gap = F.col("rain_mm").isNull(), F.col("hidx") - F.col("previous") > 1
    rows = rows.withColumns({
        "first_open": F.when(gap, F.col("previous") + 1).when(silent, F.col("hidx")), "last_open": F.when(silent, F.col("hidx")).when(gap, F.col("hidx") - 1),
        "open": F.coalesce(F.col("hidx") - F.col("previous") - 1, F.lit(0)) + silent.cast("int")})
    # A stretch holds the readings after one total up to the next; most are a single known hour, which hides nothing.
    stretches = rows.where(F.col("first_open").isNotNull() | ~total | ~F.col("after_total")).groupBy("damcode", "stn", "stretch").agg(
        *(F.max(name).alias(name) for name in ("hidx", "ts", "cum_mm", "from_mm", "from_year", "last_open")), F.min("first_open").alias("first_open"),
        F.sum("open").alias("hours"), F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("known"))
    at = lambda hidx: F.timestamp_add("HOUR", F.col(hidx) - F.col("hidx"), F.col("ts"))
    return stretches.where((F.col("hours") > 0) & total & (F.col("from_year") == year("ts"))).select(
        "damcode", "stn", at("first_open").alias("from_ts"), at("last_open").alias("to_ts"), "hours",
        F.round(F.col("cum_mm") - F.col("from_mm") - F.col("known"), 3).alias("rain_mm"))
