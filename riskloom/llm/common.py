"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small
from riskloom.session import checkpoint_dir, run_dir, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared output root and read back.

    This cuts the lineage, so an executor lost later costs a reread of files
    and not a recomputation, and several readers share one computation.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` in tasks. Each Python worker unpacks it once for all its tasks."""
    held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get() -> Any:
        import pickle

        if "value" not in held.value:
            held.value["value"] = pickle.loads(held.value["packed"])
        return held.value["value"]

    return get


def hashed_sample(texts: DataFrame, rows: int, group: str | None = None) -> dict[str | None, list[str]]:
    """At most ``rows`` distinct texts of each ``group`` (or of all, under None): those with the smallest hashes, in their order.

    Only hashes are compared; the texts are fetched once they are chosen.
    """
    name = F.col(group).cast("string") if group else F.lit(None).cast("string")
    keyed = texts.where("text IS NOT NULL").select(F.coalesce(name, F.lit("")).alias("name"), F.xxhash64("text").alias("h"), "text")
    first = Window.partitionBy("name").orderBy("h")
    chosen = keyed.select("name", "h").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= rows).drop("place")
    found = keyed.join(broadcast_if_small(chosen), ["name", "h"]).groupBy("name", "h").agg(F.min("text").alias("text")).collect()
    out: dict[str | None, list[str]] = {} if group else {None: []}
    for r in sorted(found, key=lambda r: r.h):
        out.setdefault(r.name if group else None, []).append(r.text)
    return out
