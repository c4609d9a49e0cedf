"""Partitioned Parquet, delimited text, layout comparison and nested JSON serving records.

Every writer here takes its destination as an argument.  Partitioned writes
use dynamic partition overwrite, so rewriting a subset of years replaces only
those partitions and rerunning a write leaves exactly one copy of each row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cap on rows per written file; a partition larger than this is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the session's warehouse location."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/hydrospark/{name}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("year",)) -> None:
    """Idempotent Snappy Parquet overwrite of the partitions present in ``df``.

    Rows are clustered by the partition columns before writing, so a small
    partition is one file; a large one is dealt to as many tasks as its size
    asks for.
    """
    (df.hint("rebalance", *map(F.col, by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*by).parquet(path))


def read_slice(spark: SparkSession, path: str, site: str, start: str, end: str) -> DataFrame:
    """One site's rows of a year-partitioned hourly table with start <= ts < end, in time order.

    The year predicate derived from the bounds prunes partitions before any
    file is opened; the site predicate is pushed into the Parquet scan.
    """
    import datetime as dt

    lo, hi = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    last_year = (hi - dt.timedelta(microseconds=1)).year
    df = spark.read.parquet(path)
    return (df.where(F.col("year").between(lo.year, last_year))
            .where((F.col("damcode") == site) & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
                   & (F.col("ts") < F.lit(end).cast("timestamp_ntz")))
            .orderBy("ts"))


def partition_files(spark: SparkSession, path: str, by: str = "year") -> DataFrame:
    """Read back a partitioned table: rows and data files per partition value."""
    df = spark.read.parquet(path)
    return df.groupBy(by).agg(F.count("*").alias("rows"),
                              F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("files"))


def _layout_stats(layout: str, copy: DataFrame, typed: DataFrame, original: DataFrame) -> DataFrame:
    """rows, files, bytes and agreement of one written copy, in a single aggregate.

    Rows, distinct data files and differing rows are tagged and unioned, so
    one global aggregate counts them all without joining single-row results.
    """
    rows = typed.select(F.lit("row").alias("kind"), F.lit(None).cast("bigint").alias("size"))
    files = (copy.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
             .distinct().select(F.lit("file").alias("kind"), "size"))
    diff = original.exceptAll(typed).unionByName(typed.exceptAll(original)).select(
        F.lit("diff").alias("kind"), F.lit(None).cast("bigint").alias("size"))
    events = rows.unionByName(files).unionByName(diff)
    return events.agg(
        F.lit(layout).alias("layout"),
        F.count_if(F.col("kind") == "row").alias("rows"),
        F.count_if(F.col("kind") == "file").cast("int").alias("files"),
        F.coalesce(F.sum(F.when(F.col("kind") == "file", F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
        (F.count_if(F.col("kind") == "diff") == 0).alias("agrees"))


def compare_layouts(spark: SparkSession, df: DataFrame, folder: str, by: str = "year") -> DataFrame:
    """Writes ``df`` as CSV, flat Parquet and partitioned Parquet under ``folder``; compares the copies.

    One row per layout: rows read back, data files, their bytes, and whether
    the copy read back with ``df``'s types equals ``df`` as a multiset.
    """
    schema = df.schema
    csv_path, flat_path, part_path = f"{folder}/csv", f"{folder}/parquet", f"{folder}/parquet_by_{by}"
    df.write.mode("overwrite").option("header", True).csv(csv_path)
    df.write.mode("overwrite").parquet(flat_path)
    df.hint("rebalance", F.col(by)).write.mode("overwrite").partitionBy(by).parquet(part_path)
    copies = {
        "csv": spark.read.schema(schema).option("header", True).csv(csv_path),
        "parquet": spark.read.schema(schema).parquet(flat_path),
        "parquet_by_year": spark.read.parquet(part_path),
    }
    out = None
    for layout, copy in copies.items():
        typed = copy.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        row = _layout_stats(layout, copy, typed, df)
        out = row if out is None else out.unionByName(row)
    return out


NESTED_COLUMNS = ("inflow", "outflow", "storage", "level_m", "rain_mm")


def export_nested(grid: DataFrame, path: str | None = None) -> DataFrame:
    """One record per site and year with time-ordered arrays (NULLs kept); optionally written as JSON Lines.

    A record holds one site-year of hours, so each group is bounded by the
    calendar (at most 8,784 elements per array).
    """
    packed = grid.groupBy("damcode", "year").agg(
        F.array_sort(F.collect_list(F.struct("ts", *NESTED_COLUMNS))).alias("_p"))
    out = packed.select("damcode", "year", F.col("_p.ts").alias("ts"),
                        *[F.col(f"_p.{c}").alias(c) for c in NESTED_COLUMNS])
    if path is not None:
        out.write.mode("overwrite").json(path)
    return out


# Quoted where needed, with quotes doubled: NULL is nothing at all and blank text a pair of quotes.
DELIMITED = {"header": "false", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str) -> None:
    """Replaces ``path`` with comma-delimited UTF-8 text that keeps every value of ``df``.

    Numbers and times are written in full.  A record with line breaks takes
    several lines, so a reader can't start inside a file; files are kept small instead.
    A lone NULL would leave its line blank, which readers skip, so one column alone can't be written.
    """
    if len(df.columns) < 2:
        raise ValueError("delimited text needs two columns or more")
    text = df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])
    text.write.mode("overwrite").options(**DELIMITED).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`write_delimited`, with its types.

    The reader gives nothing at all a name of its own, which no text has, so that blank text stays text.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    options = DELIMITED | {"nullValue": uuid.uuid4().hex, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(text).options(**options).csv(path).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_delimited(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each table as delimited text under ``folder``; per table, the rows read back and whether they are the same."""
    out = spark.createDataFrame([], "table_name string, rows bigint, same boolean")
    for name, table in tables.items():
        write_delimited(table, f"{folder}/{name}")
        back = read_delimited(spark, f"{folder}/{name}", table.schema)
        counts = back.groupBy(*back.columns).agg(F.count(F.lit(1)).alias("_back")).unionByName(
            table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_own")), allowMissingColumns=True)
        # A row of either side is the same when both hold it equally often.
        both = counts.groupBy(*table.columns).agg(F.coalesce(F.sum("_back"), F.lit(0)).alias("_back"), F.coalesce(F.sum("_own"), F.lit(0)).alias("_own"))
        out = out.unionByName(both.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("_back"), F.lit(0)).alias("rows"),
                                       (F.count_if(F.col("_back") != F.col("_own")) == 0).alias("same")))
    return out


def write_keyed_folders(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replaces ``path`` with JSON Lines in ``key=value`` folders; the keys stand in the folder names alone."""
    df.hint("rebalance", *map(F.col, keys)).write.mode("overwrite").partitionBy(*keys).option("ignoreNullFields", "false").json(path)


def read_keyed_folders(spark: SparkSession, path: str, columns: list[str], keys: list[str]) -> DataFrame:
    """JSON Lines in ``key=value`` folders, all as text.

    Declared keys aren't guessed at, so leading zeros, case and padding stay.
    Folder names can't tell a blank key from none; it is read as blank.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*columns, *keys]])
    rows = spark.read.schema(schema).json(path)
    return rows.withColumns({key: F.coalesce(key, F.lit("")) for key in keys})
