"""Shared assertion: a query equals its reference SQL on a table folder."""

from importlib import import_module
from pathlib import Path

from hydrospark.testing import compare_frames

PLANS = Path(import_module("hydrospark.plans").__file__).parent


def reference_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def assert_matches_sql(spark, module: str, name: str, root: str, digits: int = 6):
    fn = getattr(import_module(f"hydrospark.plans.{module}"), name)
    ok, msg = compare_frames(fn(spark, root), reference_sql(name), root, digits)
    assert ok, f"{name}: {msg}"
