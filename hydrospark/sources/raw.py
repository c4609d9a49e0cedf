"""Raw feeds and dimension lists, read with declared schemas.

Every raw column is declared as text: the source sends numbers as strings or
JSON numbers, with commas, blanks and words mixed in, so nothing is inferred
or cast at read time.  Column names are declared in their exact source case
(``stnId``, ``taQcflg``), which makes a lower-cased lookup impossible to miss.

Tables live under one root folder, one Parquet dataset (or JSON Lines folder)
per table, named after the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw column lists, in source order and source case.
RAW_COLUMNS: dict[str, list[str]] = {
    "dam_hourly": ["q_damcode", "q_from", "q_to", "obsrdt", "inflowqy", "totdcwtrqy", "rsvwtqy",
                   "rsvwtrt", "lowlevel", "rf"],
    "dam_daily": ["q_damcode", "q_from", "q_to", "obsryymtde", "inflowqy", "totdcwtrqy", "rsvwtqy",
                  "rsvwtrt", "lowlevel", "prcptqy"],
    "rain_hourly": ["q_damcode", "q_stn", "q_from", "q_to", "obsrdt", "hourrf", "acmtlrf", "no"],
    "level_hourly": ["q_damcode", "q_stn", "q_from", "q_to", "obsrdt", "hourwal", "flux", "no"],
    "asos_hourly": ["q_stn", "q_from", "q_to", "tm", "rnum", "stnId", "stnNm", "ta", "taQcflg", "rn",
                    "rnQcflg", "ws", "wsQcflg", "hm", "hmQcflg", "dsnw", "ts", "tsQcflg"],
    "dam_codes": ["damcode", "damnm"],
    "dam_specs": ["damnm", "damdgr", "dgrar", "hg", "totRsvwtcpcty", "planFwal", "floodseLmttWal",
                  "ordtmFwal", "nrmltAl", "lowlevel"],
    "stations_rain": ["q_damcode", "excllncobsrvtcode", "obsrvtNm"],
    "stations_level": ["q_damcode", "obsrvtNm", "walobsrvtcode"],
}

FEEDS = ("dam_hourly", "dam_daily", "rain_hourly", "level_hourly", "asos_hourly")

# Stamp column of each feed.
STAMP_COLUMN = {
    "dam_hourly": "obsrdt",
    "dam_daily": "obsryymtde",
    "rain_hourly": "obsrdt",
    "level_hourly": "obsrdt",
    "asos_hourly": "tm",
}

# Measure columns of each feed, as the source names them.
MEASURE_COLUMNS = {
    "dam_hourly": ["inflowqy", "totdcwtrqy", "rsvwtqy", "rsvwtrt", "lowlevel", "rf"],
    "dam_daily": ["inflowqy", "totdcwtrqy", "rsvwtqy", "rsvwtrt", "lowlevel", "prcptqy"],
    "rain_hourly": ["hourrf", "acmtlrf"],
    "level_hourly": ["hourwal", "flux"],
    "asos_hourly": ["ta", "rn", "ws", "hm", "dsnw", "ts"],
}

_MAP = T.MapType(T.StringType(), T.StringType())

TYPED_SCHEMAS: dict[str, T.StructType] = {
    "calls": T.StructType([
        T.StructField("t", T.StringType()), T.StructField("k", T.IntegerType()),
        T.StructField("op", T.StringType()), T.StructField("params", _MAP),
        T.StructField("status", T.IntegerType()), T.StructField("sec", T.DoubleType()),
        T.StructField("attempt", T.IntegerType()), T.StructField("rows", T.IntegerType()),
        T.StructField("total", T.IntegerType()), T.StructField("problem", T.StringType()),
    ]),
    "manifest": T.StructType([
        T.StructField("t", T.StringType()), T.StructField("dataset", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("rows", T.IntegerType()),
        T.StructField("total", T.IntegerType()), T.StructField("pages", T.IntegerType()),
        T.StructField("k", T.IntegerType()), T.StructField("complete", T.BooleanType()),
        T.StructField("edge_added", T.IntegerType()),
    ]),
    "responses": T.StructType([
        T.StructField("op", T.StringType()), T.StructField("params", _MAP),
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    ]),
}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def schema_of(name: str) -> T.StructType:
    """Schema of a table; full records of a few sites, named ``long_`` and the feed, have that of the feed."""
    name = name.removeprefix("long_")
    if name in RAW_COLUMNS:
        return text_schema(RAW_COLUMNS[name])
    return TYPED_SCHEMAS[name]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw feed, dimension list or log, with its declared schema.

    ``fmt`` is ``parquet`` for ``<root>/<name>.parquet`` or ``json`` for a
    folder ``<root>/<name>`` of (optionally gzip) JSON Lines.
    """
    schema = schema_of(name)
    if fmt == "json":
        return spark.read.schema(schema).json(f"{root.rstrip('/')}/{name}")
    return spark.read.schema(schema).parquet(table_path(root, name))


class RawTables:
    """Lazy access to the tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_COLUMNS or name in TYPED_SCHEMAS:
            return self[name]
        raise AttributeError(name)


def fields_map(columns: list[str]) -> Column:
    """Map of source column name to its text; NULL values are left out."""
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in columns])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def read_raw(spark: SparkSession, root: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """One row per stored row of ``feed``: tags, stamp and the other fields as a map.

    Values are untouched (no trimming or casting) and repeats are kept.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    df = read_table(spark, root, feed, fmt)
    cols = RAW_COLUMNS[feed]
    stamp = STAMP_COLUMN[feed]
    tags = {"q_damcode", "q_stn", "q_from", "q_to", stamp}
    rest = [c for c in cols if c not in tags]
    site = F.col("q_damcode") if "q_damcode" in cols else F.lit(None).cast("string")
    stn = F.col("q_stn") if "q_stn" in cols else F.lit(None).cast("string")
    return df.select(
        F.lit(feed).alias("feed"),
        site.alias("site"),
        stn.alias("stn"),
        F.col("q_from"),
        F.col("q_to"),
        F.col(stamp).alias("stamp"),
        fields_map(rest).alias("fields"),
    )
