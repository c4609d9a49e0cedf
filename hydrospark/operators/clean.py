"""Cleaning: raw text feeds to typed, deduplicated, gap-marked series.

The rules, in the order the site cleaner applies them:

1. stamps: yearless site stamps take the request year; hour 24 is next midnight;
2. numbers: trimmed, commas stripped, junk to NULL (``fix_comma`` flags commas);
3. inflow at or below zero is a real reading and is only flagged (``inflow_le0``);
4. duplicates: one reading per key and hour, the greatest inflow winning;
5. spikes: an inflow ten times above both the site's p99.9 and its larger
   neighbouring reading is masked, keeping the raw value;
6. gaps: every hour between a site's first and last reading gets a row.

Plan shape of :func:`clean_site_hourly`: one aggregate for the deduplication
(partial aggregation before the shuffle collapses repeats early, keyed by site
and hour so a hot site is spread out), then one shuffle by site feeding a
single window stage that computes the site percentile, both neighbours and the
next reading; gap hours are then generated in that same stage by exploding the
distance to the next reading.  No join against a calendar is needed, so no
spine is shuffled.  A site's grid holds at most one row per hour of its
history, which bounds every window partition regardless of data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions import parse_number
from hydrospark.functions.time import with_hour_stamp
from hydrospark.functions.numbers import comma_in

# Raw site measure columns and their typed names.
SITE_MEASURES = {
    "inflowqy": "inflow",
    "totdcwtrqy": "outflow",
    "rsvwtqy": "storage",
    "rsvwtrt": "storage_pct",
    "lowlevel": "level_m",
    "rf": "rain_mm",
}
DAILY_MEASURES = {**{k: v for k, v in SITE_MEASURES.items() if k != "rf"}, "prcptqy": "rain_mm"}
MEASURE_NAMES = ["inflow", "outflow", "storage", "storage_pct", "level_m", "rain_mm"]

# Station names containing this word ("test") are test gauges.
TEST_STATION_WORD = "시험"


def normalize_measures(df: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """Typed measures next to the tags; ``fix_comma`` and ``inflow_le0`` flags.

    ``measures`` maps raw column names to typed names (site hourly by default).
    One output row per input row.
    """
    measures = measures or SITE_MEASURES
    keep = [c for c in df.columns if c not in measures]
    typed = [parse_number(raw).alias(name) for raw, name in measures.items()]
    comma = F.lit(False)
    for raw in measures:
        comma = comma | comma_in(raw)
    out = df.select(*keep, *typed, comma.alias("fix_comma"))
    if "inflow" in measures.values():
        out = out.withColumn("inflow_le0", F.coalesce(F.col("inflow") <= 0, F.lit(False)))
    return out


def repair_timestamps(df: DataFrame, style: str = "site", stamp_col: str = "obsrdt") -> DataFrame:
    """Real hours from source stamps; drops rows whose stamp is not a real hour.

    ``style`` is ``site`` (``MM-dd HH시`` plus the year of ``q_from``),
    ``gauge`` (``yyyy-MM-dd HH:mm``, hours 00-24) or ``weather`` (hours
    00-23).  Adds ``ts``, ``hidx``, ``fix_hour24`` and ``year``.
    """
    if style not in ("site", "gauge", "weather"):
        raise ValueError(f"unknown stamp style {style!r}")
    return with_hour_stamp(df, style, stamp_col)


def _winner(order: list[str], carry: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order + carry]))


def dedupe_readings(
    df: DataFrame,
    keys: list[str],
    prefer: list[str],
    carry: list[str] | None = None,
    flags: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest ``prefer`` tuple wins, NULL last.

    Struct ordering puts NULL below any value, so ``max(struct(prefer...))``
    picks the greatest first measure, then the next, with NULLs losing.  The
    winner's ``carry`` columns come along.  Each flag is taken from the winning
    measure tuple and is true if any row tied on every measure carries it.
    This is a plain aggregate, so repeats collapse in the partial aggregation
    before any shuffle.
    """
    carry = carry or []
    flags = flags or []
    aggs = [_winner(prefer, carry).alias("_w")]
    for f in flags:
        aggs.append(F.max(F.struct(*[F.col(c) for c in prefer], F.col(f).alias("flag"))).alias(f"_f_{f}"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in prefer + carry]
    cols += [F.col(f"_f_{f}.flag").alias(f) for f in flags]
    return out.select(*cols)


def dedupe_site_hours(df: DataFrame) -> DataFrame:
    """Site hourly rows after stamps and numbers, one per (damcode, ts)."""
    out = dedupe_readings(
        df.withColumnRenamed("q_damcode", "damcode"),
        keys=["damcode", "ts"],
        prefer=MEASURE_NAMES,
        carry=["hidx"],
        flags=["fix_hour24", "fix_comma"],
    )
    return out.select(
        "damcode", "ts", "hidx", *MEASURE_NAMES,
        F.coalesce(F.col("inflow") <= 0, F.lit(False)).alias("inflow_le0"),
        "fix_hour24", "fix_comma",
    )


def mask_spikes(df: DataFrame, col: str = "inflow", q: float = 0.999, factor: float = 10.0,
                key: str = "damcode", floor: float = 0.0) -> DataFrame:
    """Null isolated spikes of ``col``, keeping the raw value and a flag.

    A value is a spike when it exceeds ``factor`` times both the key's exact
    ``q`` percentile of positive values and the larger of its neighbouring
    rows (adjacent rows in time order; a missing neighbour counts as 0, and the larger one as
    ``floor`` at least).
    Both windows are partitioned by the key, so they share one exchange; the
    one in time order comes first, since its sort also serves the other.
    """
    by_site = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy("ts")
    value = F.col(col)
    prev_v = F.coalesce(F.lag(value).over(ordered), F.lit(0.0))
    next_v = F.coalesce(F.lead(value).over(ordered), F.lit(0.0))
    pct = F.col("_pct")
    spike = pct.isNotNull() & (value > factor * pct) & (value > factor * F.col("_near"))
    return (
        df.withColumn("_near", F.greatest(prev_v, next_v, F.lit(floor)))
        .withColumn("_pct", F.percentile(F.when(value > 0, value), F.lit(q)).over(by_site))
        .withColumn(f"{col}_raw", value)
        .withColumn(f"{col}_outlier", F.coalesce(spike, F.lit(False)))
        .withColumn(col, F.when(~F.col(f"{col}_outlier"), value))
        .drop("_pct", "_near")
    )


GRID_COLUMNS = [
    "damcode", "ts", "hidx", "inflow", "inflow_raw", "outflow", "storage", "storage_pct", "level_m",
    "rain_mm", "inflow_le0", "inflow_outlier", "is_gap", "fix_hour24", "fix_comma", "year",
]
GRID_FLAGS = ["inflow_le0", "inflow_outlier", "fix_hour24", "fix_comma"]


def fill_hourly_grid(df: DataFrame, key: str = "damcode", flags: list[str] | None = None) -> DataFrame:
    """Every hour from each key's first to last reading; added rows are gaps.

    Each reading emits itself plus the missing hours up to the next reading
    (``posexplode`` of the distance), so the grid is produced inside the
    window stage with no calendar join.  Added rows carry NULL measures,
    false flags and ``is_gap`` true.
    """
    flags = GRID_FLAGS if flags is None else flags
    ordered = Window.partitionBy(key).orderBy("ts")
    nxt = F.lead("hidx").over(ordered)
    base = df.withColumn("_span", F.coalesce(nxt - F.col("hidx") - 1, F.lit(0)))
    exploded = base.select("*", F.posexplode(F.sequence(F.lit(0), F.col("_span"))).alias("_pos", "_x"))
    is_gap = F.col("_pos") > 0
    keep_same = {key}
    out_cols = []
    for c in df.columns:
        if c in keep_same:
            out_cols.append(F.col(c))
        elif c == "ts":
            out_cols.append(F.timestamp_add("HOUR", F.col("_pos"), F.col("ts")).alias("ts"))
        elif c == "hidx":
            out_cols.append((F.col("hidx") + F.col("_pos")).alias("hidx"))
        elif c == "year":
            out_cols.append(F.year(F.timestamp_add("HOUR", F.col("_pos"), F.col("ts"))).alias("year"))
        elif c in flags:
            out_cols.append((F.col(c) & ~is_gap).alias(c))
        else:
            out_cols.append(F.when(~is_gap, F.col(c)).alias(c))
    out_cols.append(is_gap.alias("is_gap"))
    return exploded.select(*out_cols)


def clean_site_hourly(raw: DataFrame, spike_q: float = 0.999, spike_factor: float = 10.0,
                      skew_safe: bool = True) -> DataFrame:
    """Raw site hours to the complete hourly grid (stamps, numbers, dedupe, spikes, gaps).

    With ``skew_safe`` (the default) repeats are collapsed by an aggregate on
    (site, hour) with map-side partial aggregation, so a site holding a large
    share of the raw rows is spread over many tasks; only the deduplicated
    rows, at most one per site-hour, are then exchanged by site for the
    windows.  Without it, raw rows are exchanged once by site and that single
    exchange also serves every window (fewer shuffles, but all raw rows of a
    site meet in one task).
    """
    stamped = repair_timestamps(raw, "site")
    typed = normalize_measures(stamped)
    if not skew_safe:
        typed = typed.repartition("q_damcode")
    return site_grid(dedupe_site_hours(typed), spike_q, spike_factor)


def site_grid(readings: DataFrame, spike_q: float = 0.999, spike_factor: float = 10.0) -> DataFrame:
    """The complete hourly grid of site readings that hold one row per (damcode, ts)."""
    masked = mask_spikes(readings, "inflow", spike_q, spike_factor)
    masked = masked.withColumn("inflow_le0", F.coalesce(F.col("inflow_raw") <= 0, F.lit(False)))
    masked = masked.withColumn("year", F.year("ts"))
    grid = fill_hourly_grid(masked)
    return grid.select(*GRID_COLUMNS)


def grid_readings(grid: DataFrame) -> DataFrame:
    """The readings that :func:`site_grid` made ``grid`` of."""
    return grid.where(~F.col("is_gap")).withColumn("inflow", F.col("inflow_raw")).select(
        "damcode", "ts", "hidx", *MEASURE_NAMES, "inflow_le0", "fix_hour24", "fix_comma")


def mask_out_of_band(grid: DataFrame, cols: tuple[str, ...] = ("level_m", "storage"),
                     lo_q: float = 0.001, hi_q: float = 0.999, key: str = "damcode") -> DataFrame:
    """Null values far outside each site's central band, flagging removals.

    Band per site and column: ``[lo - m, hi + m]`` with ``lo``/``hi`` the exact
    percentiles and ``m = 0.2 * (hi - lo) + 1``.  Returns the grid with the
    columns masked and a ``<name>_removed`` flag per column (``level_removed``
    for ``level_m``).
    """
    by_site = Window.partitionBy(key)
    out = grid
    for c in cols:
        lo = F.percentile(F.col(c), F.lit(lo_q)).over(by_site)
        hi = F.percentile(F.col(c), F.lit(hi_q)).over(by_site)
        out = out.withColumn(f"_lo_{c}", lo).withColumn(f"_hi_{c}", hi)
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        m = (hi - lo) * 0.2 + 1
        bad = F.coalesce((F.col(c) < lo - m) | (F.col(c) > hi + m), F.lit(False))
        flag = "level_removed" if c == "level_m" else f"{c}_removed"
        out = out.withColumn(flag, bad).withColumn(c, F.when(~bad, F.col(c)))
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def daily_stamp(stamp: str = "obsryymtde") -> Column:
    """The date that a daily stamp names; NULL for any other text."""
    text = F.trim(F.col(stamp))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def clean_site_daily(raw: DataFrame) -> DataFrame:
    """Typed daily measures, one row per site and day; no spike rule, no grid."""
    typed = normalize_measures(raw.withColumn("day", daily_stamp()).where(F.col("day").isNotNull()), DAILY_MEASURES)
    out = dedupe_readings(
        typed.withColumnRenamed("q_damcode", "damcode"),
        keys=["damcode", "day"],
        prefer=MEASURE_NAMES,
        flags=["fix_comma"],
    )
    return out.select(
        "damcode", "day", *MEASURE_NAMES,
        F.coalesce(F.col("inflow") <= 0, F.lit(False)).alias("inflow_le0"),
        "fix_comma",
        F.year("day").alias("year"),
    )


def test_station_codes(stations_rain: DataFrame, stations_level: DataFrame) -> DataFrame:
    """(kind, code) of test gauges: any listed name containing the test word."""
    rain = stations_rain.select(F.lit("rain").alias("kind"), F.trim("excllncobsrvtcode").alias("code"),
                                F.col("obsrvtNm").alias("name"))
    river = stations_level.select(F.lit("river").alias("kind"), F.trim("walobsrvtcode").alias("code"),
                                  F.col("obsrvtNm").alias("name"))
    both = rain.unionByName(river)
    return both.where(F.coalesce(F.col("name").contains(TEST_STATION_WORD), F.lit(False))) \
        .select("kind", "code").distinct()


def gauge_rows(rain_hourly: DataFrame, level_hourly: DataFrame) -> DataFrame:
    """Rain and river gauge rows in one shape: kind, tags, stamp, v1, v2, no."""
    cols = ["q_damcode", "q_stn", "q_from", "q_to", "obsrdt"]
    rain = rain_hourly.select(F.lit("rain").alias("kind"), *cols, F.col("hourrf").alias("v1"),
                              F.col("acmtlrf").alias("v2"), "no")
    river = level_hourly.select(F.lit("river").alias("kind"), *cols, F.col("hourwal").alias("v1"),
                                F.col("flux").alias("v2"), "no")
    return rain.unionByName(river)


def exclude_test_stations(rain_hourly: DataFrame, level_hourly: DataFrame,
                          stations_rain: DataFrame, stations_level: DataFrame) -> DataFrame:
    """Gauge rows of both kinds whose station is not a test gauge of that kind.

    The test list is a left-anti join; the station lists are tiny, so Spark's
    size-checked join selection broadcasts them, and falls back to a shuffle
    join if a list ever outgrows the threshold.
    """
    tests = test_station_codes(stations_rain, stations_level)
    rows = gauge_rows(rain_hourly, level_hourly)
    cond = (rows["kind"] == tests["kind"]) & (F.trim(rows["q_stn"]) == tests["code"])
    return rows.join(tests, cond, "left_anti")


GAUGE_COLUMNS = ["kind", "damcode", "stn", "ts", "hidx", "rain_mm", "cum_mm", "level_m", "flow",
                 "fix_hour24", "fix_comma", "year"]


def clean_gauges(rain_hourly: DataFrame, level_hourly: DataFrame,
                 stations_rain: DataFrame, stations_level: DataFrame) -> DataFrame:
    """Clean rain and river gauges: one row per (kind, damcode, stn, ts), no grid."""
    kept = exclude_test_stations(rain_hourly, level_hourly, stations_rain, stations_level)
    stamped = repair_timestamps(kept, "gauge")
    typed = stamped.select(
        "kind", F.col("q_damcode").alias("damcode"), F.col("q_stn").alias("stn"), "ts", "hidx",
        "fix_hour24", parse_number("v1").alias("m1"), parse_number("v2").alias("m2"),
        (comma_in("v1") | comma_in("v2")).alias("fix_comma"),
    )
    # One exchange by gauge serves the deduplication and any per-gauge window
    # downstream; a site with many gauges is spread over them.
    typed = typed.repartition("damcode", "stn")
    out = dedupe_readings(typed, keys=["kind", "damcode", "stn", "ts"], prefer=["m1", "m2"],
                          carry=["hidx"], flags=["fix_hour24", "fix_comma"])
    rain = F.col("kind") == "rain"
    return out.select(
        "kind", "damcode", "stn", "ts", "hidx",
        F.when(rain, F.col("m1")).alias("rain_mm"),
        F.when(rain, F.col("m2")).alias("cum_mm"),
        F.when(~rain, F.col("m1")).alias("level_m"),
        F.when(~rain, F.col("m2")).alias("flow"),
        "fix_hour24", "fix_comma",
        F.year("ts").alias("year"),
    )


WEATHER_COLUMNS = ["stn", "ts", "hidx", "rain_mm", "temp_c", "humidity", "wind_ms", "snow_cm",
                   "ground_temp_c", "rain_missing", "rain_blank_zero", "year"]


def clean_weather(raw: DataFrame) -> DataFrame:
    """Weather hours: rain by its QC flag, other measures typed.

    Rain, in order: flag ``9`` is withheld (NULL, ``rain_missing``); value and
    flag both blank is a dry hour (0, ``rain_blank_zero``); otherwise the
    parsed value.
    """
    # The source's ground temperature column is named ``ts``, which the stamp
    # repair also produces; move it aside first.
    renamed = raw.withColumnRenamed("ts", "ground_ts")
    stamped = repair_timestamps(renamed, "weather", stamp_col="tm")
    flag = F.coalesce(F.trim("rnQcflg"), F.lit(""))
    rn = F.coalesce(F.trim("rn"), F.lit(""))
    missing = flag == "9"
    blank = ~missing & (rn == "") & (flag == "")
    rain = F.when(missing, F.lit(None).cast("double")).when(blank, F.lit(0.0)).otherwise(parse_number("rn"))
    return stamped.select(
        F.col("q_stn").alias("stn"), "ts", "hidx",
        rain.alias("rain_mm"),
        parse_number("ta").alias("temp_c"),
        parse_number("hm").alias("humidity"),
        parse_number("ws").alias("wind_ms"),
        parse_number("dsnw").alias("snow_cm"),
        parse_number("ground_ts").alias("ground_temp_c"),
        missing.alias("rain_missing"),
        blank.alias("rain_blank_zero"),
        "year",
    )


# Basin names by the first digit of the site code.
BASINS = {"1": "한강", "2": "낙동강", "3": "금강", "4": "섬진강", "5": "영산강"}
OTHER_BASIN = "기타"

SPEC_COLUMNS = {
    "damdgr": "river", "dgrar": "basin_km2", "hg": "height_m", "totRsvwtcpcty": "capacity",
    "planFwal": "plan", "floodseLmttWal": "limit_level", "ordtmFwal": "normal", "nrmltAl": "crest",
    "lowlevel": "low",
}


def name_key(c: Column) -> Column:
    """Site name with every '(...)' insert, every '댐' and all white space removed."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, r"\([^)]*\)", ""), "댐", ""), r"\s", "")


def site_kind(name: Column) -> Column:
    # Name endings: '보' weir, '조정지' regulating reservoir, '하굿둑' estuary barrage.
    return (F.when(name.endswith("보"), "weir")
            .when(name.contains("조정지"), "regulating")
            .when(name.contains("하굿둑"), "barrage")
            .otherwise("dam"))


def basin_of(code: Column) -> Column:
    expr = F.lit(OTHER_BASIN)
    first = F.substring(code, 1, 1)
    for digit, name in reversed(list(BASINS.items())):
        expr = F.when(first == digit, name).otherwise(expr)
    return expr


def site_dimension(codes: DataFrame, specs: DataFrame, spec_flag: bool = False) -> DataFrame:
    """One row per site: name, kind, basin, judgeability and typed specifications.

    ``spec_flag`` adds ``has_spec``: whether a specification row matched.
    """
    typed = specs.select(
        name_key(F.col("damnm")).alias("key"),
        F.struct(
            F.col("damdgr").alias("river"),
            *[parse_number(raw).alias(name) for raw, name in SPEC_COLUMNS.items() if raw != "damdgr"],
        ).alias("spec"),
    )
    # One specification row per key; all values come from the same row.
    one = typed.groupBy("key").agg(F.max("spec").alias("spec"))
    sites = codes.select(F.col("damcode"), F.col("damnm").alias("name"),
                         name_key(F.col("damnm")).alias("key"))
    joined = sites.join(one, "key", "left")
    kind = site_kind(F.col("name"))
    return joined.select(
        "damcode", "name",
        kind.alias("kind"),
        basin_of(F.col("damcode")).alias("basin"),
        kind.isin("dam", "regulating").alias("judgeable"),
        *[F.col(f"spec.{name}").alias(name) for name in SPEC_COLUMNS.values()],
        *([F.col("spec").isNotNull().alias("has_spec")] if spec_flag else []),
    )
