"""Timestamp repair and the hour index.

Stamps are Korean wall-clock time and are kept as ``TIMESTAMP_NTZ``, so no
session time zone or daylight-saving rule can shift them.  The source writes
hours 01-24, where hour 24 is midnight of the next day; every parser below
builds the date at midnight and then adds the hour, which carries hour 24
across month and year ends.

``hidx`` counts whole hours since 2006-01-01 00:00 and is computed with integer
day arithmetic, never through epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First hour of the hour index.
EPOCH = "2006-01-01"

SITE_STAMP = r"^([0-9]{2})-([0-9]{2}) ([0-9]{2})시$"
GAUGE_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):00$"
WEATHER_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):[0-5][0-9]$"
YEAR4 = r"^([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stamp(year: Column, month: Column, day: Column, hour: Column, max_hour: int) -> Column:
    """struct(ts, hidx, fix_hour24) or NULL when the parts are not a real hour."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    ok = midnight.isNotNull() & hour.between(0, max_hour)
    ts = F.timestamp_add("HOUR", hour, midnight)
    hidx = (F.datediff(F.to_date(midnight), F.lit(EPOCH).cast("date")) * 24 + hour).cast("int")
    return F.when(
        ok,
        F.struct(ts.alias("ts"), hidx.alias("hidx"), (hour == 24).alias("fix_hour24")),
    )


def _digits(text: Column, matched: Column, pos: int, length: int) -> Column:
    """Fixed-position digits of a validated stamp (the pattern fixes every offset)."""
    return F.when(matched, F.substring(text, pos, length).cast("int"))


def with_hour_stamp(df: DataFrame, style: str, stamp_col: str = "obsrdt", year_col: str = "q_from") -> DataFrame:
    """Keeps rows whose stamp is a real hour and adds ``ts``, ``hidx``, ``fix_hour24`` and ``year``.

    ``style`` is ``site`` (``MM-dd HH시`` plus the year of ``year_col``),
    ``gauge`` (``yyyy-MM-dd HH:mm``, hours 00-24) or ``weather`` (hours 00-23,
    any minute).
    """
    max_hour = 23 if style == "weather" else 24
    # Texts are matched once, here: Spark repeats the parts' expressions in the filter below, where matching costs most.
    text = F.trim(F.col(stamp_col))
    matching = text.rlike({"site": SITE_STAMP, "weather": WEATHER_STAMP}.get(style, GAUGE_STAMP))
    # A missing tag matches no more than an empty one, without a check for nulls in the scan.
    tag = F.coalesce(F.col(year_col), F.lit(""))
    if style == "site":
        matching = matching & tag.rlike(YEAR4)
    number = lambda pos, length, of=text: F.substring(of, pos, length).try_cast("int")
    year, month = (number(1, 4, tag), 1) if style == "site" else (number(1, 4), 6)
    parts = df.where(matching).select(
        "*", year.alias("_y"), number(month, 2).alias("_m"), number(month + 3, 2).alias("_d"), number(month + 6, 2).alias("_h"),
        (F.lit(0) if style == "site" else number(15, 2)).alias("_minute"))
    mid = F.try_make_timestamp_ntz(F.col("_y"), F.col("_m"), F.col("_d"), F.lit(0), F.lit(0), F.lit(0))
    staged = parts.withColumn("_mid", mid)
    kept = staged.where(F.col("_mid").isNotNull() & F.col("_h").between(0, max_hour))
    out = (kept.withColumn("ts", F.timestamp_add("MINUTE", F.col("_h") * 60 + F.col("_minute"), F.col("_mid")))
           .withColumn("hidx", (F.datediff(F.to_date("_mid"), F.lit(EPOCH).cast("date")) * 24 + F.col("_h"))
                       .cast("int"))
           .withColumn("fix_hour24", F.col("_h") == 24))
    return out.withColumn("year", F.year("ts")).drop("_y", "_m", "_d", "_h", "_minute", "_mid")


def gauge_stamp(obsrdt: Column | str) -> Column:
    """Gauge stamp ``yyyy-MM-dd HH:mm`` with hours 00-24 and minutes 00."""
    text = F.trim(_col(obsrdt))
    matched = text.rlike(GAUGE_STAMP)
    return _stamp(_digits(text, matched, 1, 4), _digits(text, matched, 6, 2), _digits(text, matched, 9, 2),
                  _digits(text, matched, 12, 2), 24)


def hour_index(ts: Column | str) -> Column:
    """Whole hours from 2006-01-01 00:00 to an hour-aligned ``ts``."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), F.lit(EPOCH).cast("date")) * 24 + F.hour(t)).cast("int")


def in_flood_season(ts: Column | str) -> Column:
    """21 June to 20 September inclusive, by month and day of ``ts``."""
    t = _col(ts)
    md = F.month(t) * 100 + F.dayofmonth(t)
    return md.between(621, 920)
