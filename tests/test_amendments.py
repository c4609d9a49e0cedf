"""Cases on planted rows for cleaning, trends, storage and the reservoir board."""

import datetime as dt

from pyspark.sql import functions as F
from test_reservoir import state

from hydrospark.operators import clean, quality, reservoir, trends
from hydrospark.sources.layouts import partition_files, write_partitioned


def test_offset_is_known_without_an_inflow_path(spark):
    st = state(spark, [("a", dt.datetime(2023, 7, 15, 12), 600), ("b", dt.datetime(2023, 7, 15, 12), 600)])
    st = st.withColumn("valid", F.col("damcode") == "a").withColumn("path", F.when(F.col("valid"), F.col("path")))
    rows = {r.damcode: r for r in reservoir.assess(st.drop("cs", "cl"), st.select("damcode", "cs", "cl")).collect()}
    assert rows["b"].off == rows["a"].off == 0.0
    assert rows["b"].levels is None and rows["b"].max_level is None and rows["b"].status is None
    no_curve = reservoir.assess(st.drop("cs", "cl"), st.filter("damcode = 'a'").select("damcode", "cs", "cl"))
    assert [r.damcode for r in no_curve.collect()] == ["a"]


def test_fill_is_unknown_where_design_and_low_level_are_equal(spark):
    rows = [(dt.datetime(2023, 1, 1), "a", "danger", 1, None, 5.0, 3.0, 3.0)]
    assessed = spark.createDataFrame(rows, "ts timestamp_ntz, damcode string, status string, to_plan int, to_guide int, L0 double, low double, plan double")
    assert reservoir.alert_board(assessed).first().rank == 1


def test_one_large_year_is_written_by_several_tasks_and_once(spark, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 400_000, 1, 8).select(F.lit(2023).alias("year"), F.xxhash64("id").alias("value"))
    spark.conf.set(size, "256k")
    try:
        for _ in range(2):
            write_partitioned(rows, f"{scratch_dir}/table")
    finally:
        spark.conf.unset(size)
    (year,) = partition_files(spark, f"{scratch_dir}/table").collect()
    assert year.rows == 400_000 and year.files > 3


def test_slice_with_one_bound(spark):
    hours = [dt.datetime(2022, 12, 31, 23), dt.datetime(2023, 2, 1), dt.datetime(2023, 6, 1)]
    grid = spark.createDataFrame([("a", ts, 1.0, False) for ts in hours], "damcode string, ts timestamp_ntz, inflow double, is_gap boolean")
    grid = grid.withColumns({name: F.lit(None).cast("double") for name in ("outflow", "storage", "level_m", "rain_mm")})
    times = lambda **bounds: [r.ts for r in quality.series_slice(grid, "a", **bounds).collect()]
    assert times() == hours[1:]
    assert times(start="2023-03-01") == hours[2:]
    assert times(start="2022-01-01", end="2023-03-01") == hours[:2]
    assert times(end="2023-03-01") == hours[1:2]


def test_weather_minutes_are_read(spark):
    names = ["q_stn", "tm", "rn", "rnQcflg", "ta", "hm", "ws", "dsnw", "ts"]
    raw = spark.createDataFrame([("1", "2023-01-01 05:30", "", "", "1", "2", "3", "4", "5"), ("1", "2023-01-01 24:00", "", "", "1", "2", "3", "4", "5")], names)
    (row,) = clean.clean_weather(raw).collect()
    assert row.ts == dt.datetime(2023, 1, 1, 5, 30) and row.hidx == 17 * 365 * 24 + 4 * 24 + 5


def test_year_without_inflow_counts_for_rain(spark):
    annual = spark.createDataFrame([("a", 2000, 10.0, 100.0, 1), ("a", 2001, None, 300.0, 3)],
                                   "damcode string, year int, max_inflow double, rain_total double, heavy_days long")
    rows = {r.year: r for r in trends.flood_index(annual, min_years=1).collect()}
    assert rows[2001].sites == 1 and rows[2001].median_rain == 300.0 and rows[2001].median_index is None
    assert rows[2000].top and not rows[2001].top
