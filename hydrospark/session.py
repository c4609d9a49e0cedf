"""Session helpers: where to cut lineage.

Long compositions cut their lineage by checkpointing into the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; a caller without one (a test, a notebook) sets it on the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table under the checkpoint folder and reads it back.

    A written table survives the loss of executors (unlike a cached or locally
    checkpointed copy) and cuts the lineage of long compositions.  Parquet is
    columnar and compressed, so the copy is cheaper to write and to read than a
    serialized RDD checkpoint.  Without a checkpoint folder the plan is
    returned as is and Spark recomputes it where it is used.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder is None:
        return df
    path = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (as ``--py-files`` would).

    Grouped pandas stages run library functions in Python workers; when the
    package is not installed on the executors, a zip of it is added to the
    session once.  The zip is written to the checkpoint folder when one is set.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = checkpoint_dir(spark)
    if folder and folder.startswith("file:"):
        folder = folder[5:]
    target_dir = folder if folder and "://" not in folder else tempfile.mkdtemp(prefix="hydrospark-py-")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"hydrospark-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
