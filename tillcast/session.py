"""Session settings the package relies on, and the shared checkpoint folder."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session running these jobs should carry (pass them to spark-submit or the builder).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # remove a checkpoint once nothing refers to it
}


TASK_ROWS = 1 << 19


def brought_together(rows: DataFrame, keys: tuple[str, ...], n_rows: int | None = None) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one task, and of a large table about ``TASK_ROWS`` in each.

    Left to itself, Spark sizes tasks by compressed bytes.  Sales compress so well that a task would then sort
    millions of rows, and spill them.  A table too small to fill every core that way, or of unknown size, is left to Spark.
    """
    tasks = math.ceil((n_rows or 0) / TASK_ROWS)
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session's configuration.  On a cluster this must be a folder all
    executors share; the package never falls back to a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job writes to cut lineage."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts]])


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once under the shared checkpoint folder and read back, for tables that are read several times.

    Parquet takes a small part of the space of a checkpoint, and later steps read only the columns that they need.
    """
    path = work_path(rows.sparkSession, "tillcast-tables", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for a job's outputs."""
    return work_path(spark, "tillcast-out", f"{name}-{uuid.uuid4().hex}")
