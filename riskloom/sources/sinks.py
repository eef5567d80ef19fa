"""Sinks: report files, JSON-lines logs and versioned snapshots.

Nothing here deletes or overwrites earlier output. A snapshot is published
by writing a new version folder and then creating a commit marker for it;
readers take the newest committed version, so a reader never sees a
half-written snapshot and a failed write leaves the previous one current.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_dir

COMMIT_DIR = "_committed"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        # Spark's CSV writer trims surrounding spaces unless told otherwise; text is kept exactly.
        w.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        w.format(fmt).save(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the output root and read back.

    Later jobs plan against a plain table: learners that start many jobs do
    not carry the whole preparation in every plan, and a lost executor costs
    a reread and not a recomputation.
    """
    path = f"{run_dir(df.sparkSession, job)}/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append rows as JSON lines; each call adds new files next to the earlier ones."""
    df.write.mode("append").json(path)


def write_summary(row: dict, spark: SparkSession, path: str, fmt: str = "json") -> None:
    """A one-row summary as JSON, CSV or ``key: value`` lines."""
    if fmt == "text":
        lines = spark.createDataFrame([(f"{k}: {v}",) for k, v in row.items()], "value string")
        lines.coalesce(1).write.mode("errorifexists").text(path)
    elif fmt == "csv":
        spark.createDataFrame([row]).coalesce(1).write.mode("errorifexists").option("header", True).option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        spark.createDataFrame([(json.dumps(row, default=str),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str, version: str) -> DataFrame:
    """Write ``df`` as version ``version`` under ``root`` and commit it; returns the committed rows."""
    data = f"{root}/{version}"
    df.write.mode("errorifexists").parquet(data)
    commit_version(spark, root, version)
    return spark.read.parquet(data)


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"v{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make what was written to ``root/version`` visible to readers; the name that sorts last is the newest."""
    fs, _, jvm = _fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMIT_DIR}/{version}"), False).close()


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``; None when there is none."""
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMIT_DIR}")
    if not fs.exists(commits):
        return None
    versions = [m.getPath().getName() for m in fs.listStatus(commits)]
    return f"{root}/{max(versions)}" if versions else None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version under ``root``."""
    newest = newest_version(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(newest)
