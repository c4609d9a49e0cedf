"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hydrospark.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id of its component (``root``) for every id in columns ``a`` and ``b``.

    Every round contracts each node into its smallest neighbour, so edges run
    out after a number of rounds logarithmic in the longest path.  A node with
    many edges is reduced before the shuffle.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct())
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")))
        from_, to = step.toDF("a", "ra"), step.toDF("b", "rb")
        edges = materialize(edges.join(from_, "a").join(to, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b")).filter("a != b").distinct())
        steps.append(step)
    if not steps:
        return edges.toDF("id", "root")
    roots = steps[0]
    for step in steps[1:]:
        roots = roots.join(step.toDF("root", "next"), "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return materialize(roots)


def extend(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """The result of :func:`components` once ``edges`` are added to its graph; only edges between components are followed."""
    more = components(rooted(rooted(edges, roots, "a", "ra"), roots, "b", "rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")))
    moved = roots.join(more.toDF("root", "next"), "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return materialize(moved.union(more.join(roots, "id", "left_anti")))


def rooted(rows: DataFrame, roots: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the root of ``column`` as ``name``; an id without edges is its own."""
    return rows.join(roots.toDF(column, "_root"), column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")
