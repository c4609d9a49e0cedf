"""Quality reports and descriptive queries over raw and clean tables.

Every report is one aggregate per table (never one action per counter), and
the per-site reports aggregate each side before joining, so a join only ever
sees one row per site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions import is_plain_decimal, parse_number
from hydrospark.sources.raw import FEEDS, MEASURE_COLUMNS, STAMP_COLUMN


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def latest_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Latest non-patch entry per (dataset, name): greatest t, complete first, then more rows."""
    entries = manifest.where(F.col("edge_added").isNull())
    best = F.max(F.struct("t", F.coalesce("complete", F.lit(False)).alias("complete"), "rows", "total",
                          "pages", "k"))
    return entries.groupBy("dataset", "name").agg(best.alias("e")).select("dataset", "name", "e.*")


def profile_raw(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Per raw feed: rows, stamp and key counts, expected rows and dirt counts."""
    expected = latest_manifest_entries(manifest).groupBy("dataset").agg(
        F.sum("rows").cast("bigint").alias("expected_rows"))
    parts = []
    for feed in FEEDS:
        df = feeds[feed]
        stamp = F.col(STAMP_COLUMN[feed])
        key = F.col("q_stn") if feed == "asos_hourly" else F.col("q_damcode")
        commas = sum((F.coalesce(F.instr(F.col(c), ",") > 0, F.lit(False)).cast("int")
                      for c in MEASURE_COLUMNS[feed]), F.lit(0))
        hour24 = stamp.contains("24시") | stamp.contains(" 24:00")
        le0 = (_count_if(parse_number("inflowqy") <= 0) if feed.startswith("dam_")
               else F.lit(None).cast("bigint"))
        parts.append(df.agg(
            F.count("*").alias("rows"),
            F.count(stamp).alias("stamp_rows"),
            F.count(key).alias("key_rows"),
            F.sum(commas).cast("bigint").alias("comma_values"),
            _count_if(hour24).alias("hour24_rows"),
            le0.cast("bigint").alias("le0_rows"),
        ).withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(expected, out["feed"] == expected["dataset"], "left")
    return out.select(
        "feed", "rows", "stamp_rows", "key_rows",
        F.when(F.col("feed") != "asos_hourly", F.coalesce("expected_rows", F.lit(0).cast("bigint")))
        .alias("expected_rows"),
        F.coalesce("comma_values", F.lit(0).cast("bigint")).alias("comma_values"),
        "hour24_rows", "le0_rows",
    )


def cast_loss(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, column): non-null texts, those a plain numeric reading loses, and comma counts."""
    parts = []
    for feed in FEEDS:
        cols = MEASURE_COLUMNS[feed]
        aggs = []
        for c in cols:
            v = F.col(c)
            aggs += [F.count(v).alias(f"{c}__n"),
                     _count_if(v.isNotNull() & ~is_plain_decimal(v)).alias(f"{c}__lost"),
                     _count_if(F.instr(v, ",") > 0).alias(f"{c}__comma")]
        wide = feeds[feed].agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__n`, `{c}__lost`, `{c}__comma`" for c in cols)
        long = wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column, non_null, lost, with_comma)")
        parts.append(long.withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "column", *[F.col(c).cast("bigint").alias(c) for c in
                                          ["non_null", "lost", "with_comma"]])


def site_quality(grid: DataFrame, stamped_raw: DataFrame) -> DataFrame:
    """Per site: real span, grid and gap hours, duplicates removed, repair counts."""
    real = ~F.col("is_gap")
    g = grid.groupBy("damcode").agg(
        F.min(F.when(real, F.col("ts"))).alias("first_ts"),
        F.max(F.when(real, F.col("ts"))).alias("last_ts"),
        F.count("*").alias("grid_hours"),
        _count_if(F.col("is_gap")).alias("gap_hours"),
        _count_if(real).alias("real_rows"),
        _count_if(real & F.col("fix_comma")).alias("comma_rows"),
        _count_if(real & F.col("fix_hour24")).alias("hour24_rows"),
        _count_if(real & F.col("inflow_outlier")).alias("outlier_rows"),
        _count_if(real & F.col("inflow_le0")).alias("le0_rows"),
    )
    r = stamped_raw.groupBy(F.col("q_damcode").alias("damcode")).agg(F.count("*").alias("raw_rows"))
    out = g.join(r, "damcode", "left")
    return out.select(
        "damcode", "first_ts", "last_ts", "grid_hours", "gap_hours",
        (F.col("gap_hours") * 100.0 / F.col("grid_hours")).alias("gap_pct"),
        (F.coalesce("raw_rows", F.lit(0)) - F.col("real_rows")).cast("bigint").alias("dup_removed"),
        "comma_rows", "hour24_rows", "outlier_rows",
        F.try_divide(F.col("le0_rows") * 100.0, F.col("real_rows")).alias("le0_pct"),
    )


# Counters of the rule summary for each clean table.
_GAUGE_ITEMS = ("raw_rows", "test_station_rows", "clean_rows", "fix_comma", "fix_hour24")
RULE_ITEMS = {
    "site_hourly": ("raw_rows", "clean_rows", "fix_comma", "fix_hour24", "inflow_le0", "inflow_outlier", "is_gap"),
    "site_daily": ("raw_rows", "clean_rows", "fix_comma", "inflow_le0"), "rain": _GAUGE_ITEMS, "river": _GAUGE_ITEMS,
    "weather": ("raw_rows", "clean_rows", "rain_missing", "rain_blank_zero"),
}


def _long(dataset: str, agg_df: DataFrame, items: list[str]) -> DataFrame:
    stack = ", ".join(f"'{i}', CAST(`{i}` AS BIGINT)" for i in items)
    return agg_df.selectExpr(f"'{dataset}' AS dataset", f"stack({len(items)}, {stack}) AS (item, n)")


def rule_summary(raw: dict[str, DataFrame], clean: dict[str, DataFrame], kept_gauges: DataFrame) -> DataFrame:
    """Long table (dataset, item, n) of raw rows, clean rows and rows touched per rule.

    One aggregate per table; the counters are unpivoted and unioned, so the
    raw and clean sides never need to be joined.
    """
    real = ~F.col("is_gap")
    site = clean["site_hourly"].agg(
        _count_if(real).alias("clean_rows"),
        *[_count_if(real & F.col(f)).alias(f) for f in ["fix_comma", "fix_hour24", "inflow_le0", "inflow_outlier"]],
        _count_if(F.col("is_gap")).alias("is_gap"),
    )
    daily = clean["site_daily"].agg(
        F.count("*").alias("clean_rows"), _count_if(F.col("fix_comma")).alias("fix_comma"),
        _count_if(F.col("inflow_le0")).alias("inflow_le0"),
    )
    weather = clean["weather"].agg(
        F.count("*").alias("clean_rows"), _count_if(F.col("rain_missing")).alias("rain_missing"),
        _count_if(F.col("rain_blank_zero")).alias("rain_blank_zero"),
    )
    raw_counts = None
    for dataset, feed in [("site_hourly", "dam_hourly"), ("site_daily", "dam_daily"), ("rain", "rain_hourly"),
                          ("river", "level_hourly"), ("weather", "asos_hourly")]:
        part = raw[feed].agg(F.count("*").alias("n")).select(
            F.lit(dataset).alias("dataset"), F.lit("raw_rows").alias("item"), "n")
        raw_counts = part if raw_counts is None else raw_counts.unionByName(part)
    gauge_raw = (raw["rain_hourly"].select(F.lit("rain").alias("kind"))
                 .unionByName(raw["level_hourly"].select(F.lit("river").alias("kind"))))
    # Rows dropped as test gauges: +1 for each raw row, -1 for each kept row.
    dropped = (gauge_raw.select("kind", F.lit(1).alias("d"))
               .unionByName(kept_gauges.select("kind", F.lit(-1).alias("d")))
               .groupBy("kind").agg(F.sum("d").alias("n"))
               .select(F.col("kind").alias("dataset"), F.lit("test_station_rows").alias("item"), "n"))
    gauges = clean["gauges"].groupBy("kind").agg(
        F.count("*").alias("clean_rows"), _count_if(F.col("fix_comma")).alias("fix_comma"),
        _count_if(F.col("fix_hour24")).alias("fix_hour24"))
    stack = ", ".join(f"'{i}', CAST(`{i}` AS BIGINT)" for i in ["clean_rows", "fix_comma", "fix_hour24"])
    gauge_long = gauges.selectExpr("kind AS dataset", f"stack(3, {stack}) AS (item, n)")
    out = (
        raw_counts
        .unionByName(_long("site_hourly", site, ["clean_rows", "fix_comma", "fix_hour24", "inflow_le0",
                                                 "inflow_outlier", "is_gap"]))
        .unionByName(_long("site_daily", daily, ["clean_rows", "fix_comma", "inflow_le0"]))
        .unionByName(dropped)
        .unionByName(gauge_long)
        .unionByName(_long("weather", weather, ["clean_rows", "rain_missing", "rain_blank_zero"]))
    )
    # A zero for each counter keeps those of tables without rows.
    zeros = out.sparkSession.createDataFrame([(dataset, item, 0) for dataset, items in RULE_ITEMS.items() for item in items],
                                             "dataset string, item string, n bigint")
    return out.unionByName(zeros).groupBy("dataset", "item").agg(F.sum("n").alias("n"))


def coverage_report(grid: DataFrame, start: str = "2020-01-01 00:00:00",
                    end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Per site: observed rows against a fixed period and null or non-positive shares."""
    period = int((dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)).total_seconds() // 3600)
    real = grid.where(~F.col("is_gap"))
    out = real.groupBy("damcode").agg(
        F.count("*").alias("rows"),
        _count_if(F.col("inflow").isNull()).alias("_null_inflow"),
        _count_if(F.col("inflow_le0")).alias("_le0"),
        _count_if(F.col("rain_mm").isNull()).alias("_null_rain"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )

    def pct(c: str) -> Column:
        return (F.col(c) * 100.0 / F.col("rows")).alias(c.lstrip("_") + "_pct")

    return out.select(
        "damcode", "rows", (F.col("rows") * 100.0 / period).alias("obs_pct"),
        pct("_null_inflow"), pct("_le0"), pct("_null_rain"), "first_ts", "last_ts",
    )


def cleaning_digest(grid: DataFrame, k: int = 20) -> DataFrame:
    """Table totals over real grid rows and the ``k`` largest rejected inflows.

    The top list is a bounded top-k (each task keeps ``k`` candidates), so no
    unbounded list of outliers is ever gathered in one place.
    """
    real = grid.where(~F.col("is_gap"))
    totals = real.agg(
        F.count("*").alias("rows"), F.count_distinct("damcode").alias("sites"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        _count_if(F.col("fix_comma")).alias("comma_rows"),
        _count_if(F.col("fix_hour24")).alias("hour24_rows"),
        _count_if(F.col("inflow_le0")).alias("le0_rows"),
        _count_if(F.col("inflow_outlier")).alias("outlier_rows"),
        _count_if(F.col("inflow").isNull()).alias("null_inflow_rows"),
    )
    top = (real.where(F.col("inflow_outlier")).select("inflow_raw")
           .orderBy(F.col("inflow_raw").desc_nulls_last()).limit(k))
    # Totals (one row) and the bounded top list (at most k rows) meet in one
    # global aggregate instead of a join.
    both = (totals.select(F.struct(*totals.columns).alias("t"), F.lit(None).cast("double").alias("v"))
            .unionByName(top.select(F.lit(None).cast(totals.select(F.struct(*totals.columns)).schema[0].dataType)
                                    .alias("t"), F.col("inflow_raw").alias("v"))))
    out = both.agg(F.max("t").alias("t"), F.sort_array(F.collect_list("v"), asc=False).alias("top_rejected"))
    return out.select("t.*", "top_rejected")


def series_slice(grid: DataFrame, site: str = "2900010", start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """One site's grid rows with start <= ts < end, in time order.

    A bound that is not given is that of the calendar year of the site's last reading.
    The site predicate is applied before cleaning, so it reaches the scan.
    """
    one = grid.where(F.col("damcode") == site)
    last_year = F.year(F.max(F.when(~F.col("is_gap"), F.col("ts"))).over(Window.partitionBy("damcode")))
    bounds = {name: F.lit(given).cast("timestamp_ntz") if given is not None
              else F.make_timestamp_ntz(last_year + after, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
              for name, given, after in (("_lo", start, 0), ("_hi", end, 1))}
    one = one.withColumns(bounds)
    out = one.where((F.col("ts") >= F.col("_lo")) & (F.col("ts") < F.col("_hi")))
    return out.select("damcode", "ts", "inflow", "outflow", "storage", "level_m", "rain_mm", "is_gap").orderBy("ts")


def inflow_rollup(grid: DataFrame, by: str = "site_year", month: str | None = None) -> DataFrame:
    """Count, mean and maximum inflow of real hours by site and year, site, year or one month."""
    real = grid.where(~F.col("is_gap"))
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    if by == "site_year":
        keys = [F.col("damcode"), F.col("year")]
    elif by == "site":
        keys = [F.col("damcode"), null_i.alias("year")]
    elif by == "year":
        keys = [null_s.alias("damcode"), F.col("year")]
    elif by == "month":
        if month is None:
            raise ValueError("by='month' needs month='yyyy-MM'")
        real = real.where(F.date_format("ts", "yyyy-MM") == month)
        keys = [F.col("damcode"), null_i.alias("year")]
    else:
        raise ValueError(f"unknown grouping {by!r}")
    out = real.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg("inflow").alias("mean_inflow"), F.max("inflow").alias("max_inflow"))
    return out.select("damcode", "year", "n", "mean_inflow", "max_inflow")
