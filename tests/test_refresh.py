"""Clean tables brought up to date by deliveries equal those made at once."""

import pytest
from pyspark.sql import functions as F

from hydrospark.operators import clean, refresh
from hydrospark.plans import jobs
from hydrospark.sources.raw import RawTables

SITE = ("q_damcode string, q_from string, obsrdt string, inflowqy string, totdcwtrqy string, rsvwtqy string, "
        "rsvwtrt string, lowlevel string, rf string")


def same(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def hours(spark, rows):
    return spark.createDataFrame([(site, f"{year}0101", stamp, inflow, "1", "1", "1", "1", None) for site, year, stamp, inflow in rows], SITE)


def test_a_new_year_changes_hours_of_the_old_one(spark, scratch_dir):
    first = hours(spark, [("a", 2023, "12-31 21시", "5"), ("a", 2023, "12-31 22시", "5"), ("b", 2023, "12-31 22시", "7")])
    # Site a goes on two hours later; its reading of 22:00 comes again with more inflow.
    second = hours(spark, [("a", 2024, "01-01 01시", "6"), ("a", 2023, "12-31 22시", "1,000"), ("a", 2023, "12-31 21시", "4")])
    take = lambda rows: refresh.take_delivery("site_hourly", clean.clean_site_hourly(rows), scratch_dir)
    stored = lambda: spark.read.parquet(f"{scratch_dir}/site_hourly")
    assert take(first) == (3, 3, 0)
    files = lambda year: {row[0] for row in stored().where(F.col("year") == year).select("_metadata.file_path").distinct().collect()}
    assert take(second) == (6, 3, 1)  # 23:00, midnight and 01:00 are new
    assert same(clean.clean_site_hourly(first.unionByName(second)), stored())
    before = files(2023) | files(2024)
    assert take(second) == (6, 0, 0) and take(first) == (6, 0, 0)
    assert files(2023) | files(2024) == before  # nothing was written again
    # One more hour of this year leaves the files of the year before as they are.
    old = files(2023)
    assert take(hours(spark, [("a", 2024, "01-01 02시", "6")])) == (7, 1, 0) and files(2023) == old


def test_a_spike_limit_moves_with_later_readings(spark, scratch_dir):
    quiet = [("a", 2023, f"01-{day:02} {hour:02}시", "1") for day in range(1, 32) for hour in range(1, 24)]
    quiet += [("a", 2023, f"{month:02}-{day:02} {hour:02}시", "1") for month in (2, 3) for day in range(1, 29) for hour in range(1, 24)]
    first = hours(spark, [*quiet, ("a", 2023, "06-01 12시", "500")])
    second = hours(spark, [("a", 2024, f"01-{day:02} 12시", "400") for day in range(1, 32)])
    take = lambda rows: refresh.take_delivery("site_hourly", clean.clean_site_hourly(rows), scratch_dir)
    take(first)
    spikes = lambda: spark.read.parquet(f"{scratch_dir}/site_hourly").where("inflow_outlier").count()
    assert spikes() == 1
    assert take(second)[2] == 1 and spikes() == 0


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refresh"))
    return out, jobs.warehouse_refresh(spark, odd_dir, out).collect()


def test_deliveries_add_up_to_a_full_rebuild(spark, odd_dir, refreshed):
    out, report = refreshed
    t = RawTables(spark, odd_dir)
    gauges = clean.clean_gauges(t.rain_hourly, t.level_hourly, t.stations_rain, t.stations_level)
    whole = {"site_hourly": clean.clean_site_hourly(t.dam_hourly), "site_daily": clean.clean_site_daily(t.dam_daily),
             "rain": gauges.where("kind = 'rain'").drop("level_m", "flow"), "river": gauges.where("kind = 'river'").drop("rain_mm", "cum_mm")}
    for table, rows in whole.items():
        assert same(rows, spark.read.parquet(f"{out}/{table}")), table
        deliveries = [row for row in report if row.table_name == table]
        assert [row.delivery for row in deliveries] == sorted(row.delivery for row in deliveries)
        assert sum(row.added for row in deliveries) == deliveries[-1].rows == rows.count()


def test_a_second_run_changes_nothing(spark, odd_dir, refreshed):
    out, report = refreshed
    last = {row.table_name: row.rows for row in report}
    assert {(row.table_name, row.rows, row.added, row.changed) for row in jobs.warehouse_refresh(spark, odd_dir, out).collect()} == {
        (table, rows, 0, 0) for table, rows in last.items()}
