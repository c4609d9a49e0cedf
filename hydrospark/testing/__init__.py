"""Helpers for checking query results against reference SQL run in DuckDB."""

from hydrospark.testing.compare import compare_frames, duckdb_rows, spark_rows

__all__ = ["compare_frames", "duckdb_rows", "spark_rows"]
