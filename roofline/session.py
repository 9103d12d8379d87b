"""Session helpers: sensible defaults for the jobs and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # stored pages can be large: hand the HTML parser a few hundred pages per batch
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "roofline") -> SparkSession:
    """A local session for tests and single-machine runs."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    If the session names none, its context's folder is used; where that is missing too, a local
    session gets a fresh temporary folder and a cluster one in its warehouse, which
    executors share.
    """
    context = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None):
        context.setCheckpointDir(path)
        return path
    if not context.getCheckpointDir():
        if context.master.startswith("local"):
            own = tempfile.mkdtemp(prefix="roofline-ckpt-")
        else:
            own = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"_checkpoints-{uuid.uuid4().hex}")
        context.setCheckpointDir(own)
    return context.getCheckpointDir()


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Inside, Spark hands Python at most so many rows at once, for rows that can be large such as stored pages."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for intermediates that a plan would otherwise recompute in several
    branches (page parses, model-reply parses, change-only history): the work runs
    once, lineage is cut, and later filters and column pruning still reach the scan.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
