"""Plan checks: shuffles, pushed predicates, pruned partitions and where Python runs."""

from hydrospark.operators import clean as C
from hydrospark.operators import models as M
from hydrospark.operators import storms as S
from hydrospark.plans import analysis, forecasting
from hydrospark.session import materialize
from hydrospark.sources import layouts as L
from hydrospark.sources.raw import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_grid_exchanges(spark, small_dir):
    raw = RawTables(spark, small_dir).dam_hourly
    safe = physical(C.clean_site_hourly(raw))
    assert safe.count("Exchange") == 2 and "hashpartitioning(damcode" in safe
    single = physical(C.clean_site_hourly(raw, skew_safe=False))
    assert single.count("Exchange") == 1 and "hashpartitioning(q_damcode" in single
    a = C.clean_site_hourly(raw)
    b = C.clean_site_hourly(raw, skew_safe=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_site_rows_are_sorted_once_for_all_windows(spark, small_dir):
    plan = physical(C.clean_site_hourly(RawTables(spark, small_dir).dam_hourly))
    assert plan.count("Sort [") == 3  # two for the deduplication, one for the percentile, neighbours and gaps


def test_rows_of_sites_without_models_go_before_the_split(spark):
    mart = spark.range(1).selectExpr("string(id) damcode", "timestamp_ntz'2022-01-01 00:00:00' ts", "1D s3", "1D y3", "1D y6", "1D y12")
    assert "size(" in physical(M.temporal_split(mart)).split("BroadcastExchange")[1]
    assert M.temporal_split(mart).count() == 0 and M.temporal_split(mart, min_train=1, min_test=0).count() == 3


def test_features_are_built_on_a_stored_grid(spark, small_dir):
    grid = materialize(C.clean_site_hourly(RawTables(spark, small_dir).dam_hourly))
    reused = forecasting.feature_mart_frame(spark, small_dir, upstream=False, grid=grid)
    assert "obsrdt" not in physical(reused)  # the raw readings are not read again
    anew = forecasting.feature_mart_frame(spark, small_dir, upstream=False)
    assert reused.exceptAll(anew).count() == 0 and anew.exceptAll(reused).count() == 0


def test_site_slice_pushes_the_site_into_the_scan(spark, small_dir):
    plan = physical(analysis.series_slice(spark, small_dir, site="2900010"))
    assert "PushedFilters: [IsNotNull(q_damcode), EqualTo(q_damcode,2900010)]" in plan


def test_written_table_slice_prunes_years(spark, small_dir, scratch_dir):
    grid = C.clean_site_hourly(RawTables(spark, small_dir).dam_hourly)
    path = f"{scratch_dir}/site_hourly"
    L.write_partitioned(grid, path)
    L.write_partitioned(grid, path)
    assert spark.read.parquet(path).count() == grid.count()
    df = L.read_slice(spark, path, "2900010", "2023-06-01 00:00:00", "2023-07-01 00:00:00")
    plan = physical(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "EqualTo(damcode,2900010)" in plan
    assert df.count() == 30 * 24
    counts = {r["year"]: r["files"] for r in L.partition_files(spark, path).collect()}
    assert set(counts) == {2023, 2024} and all(1 <= f <= 8 for f in counts.values())
