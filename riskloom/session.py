"""Session settings and shared output locations.

All times in the tables are UTC, so every job pins the session time zone.
Jobs that write results put them under one output root:

1. the Spark setting ``riskloom.output.dir`` when the cluster names one,
2. else a ``riskloom`` folder inside ``spark.checkpoint.dir``,
3. else a ``riskloom`` folder inside ``spark.sql.warehouse.dir``.

Each run writes into a fresh folder of its own, so nothing written earlier
is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "riskloom.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC session time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    path = f"{_base_root(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path


def _base_root(spark: SparkSession) -> str:
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/riskloom"
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/riskloom"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the output root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{_base_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` under the output root (for versioned outputs)."""
    return f"{_base_root(spark)}/{job}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
