"""A uniform random order for tables larger than memory, dealt into shards.

First every record is scattered into one of many buckets by a seeded hash of
its place in the input, so copies and hot keys spread like any other record. A
bucket fits into the memory of a task. Then each bucket is put into random
order by a Fisher-Yates shuffle and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.operators.joins import broadcast_if_small

SHARDS = 8
BUCKET_BYTES = 32_000_000


def record_size(text: str = "text"):
    """UTF-8 bytes of a text plus one for its end; a missing text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled(records: DataFrame, shards: int = SHARDS, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``record, shard, slot`` for each row of ``records``, which has a ``text``.

    ``record`` holds all columns of the row, so no name can clash. Shards
    differ by one row at most; ``slot`` counts from 0 within a shard, without
    gaps. All rows stay, repeated ones and those without text too.
    """
    total = records.agg(F.sum(record_size())).first()[0] or 0
    buckets = total // bucket_bytes + 1
    place = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets))
    scattered = records.select(place.alias("bucket"), F.struct(*records.columns).alias("record"))
    ordered = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
    ordered = written(ordered.select("bucket", F.posexplode("records").alias("at", "record")), "shuffled_records")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    position = F.col("start") + F.col("at")
    return ordered.join(broadcast_if_small(starts), "bucket").select("record", (position % shards).cast("int").alias("shard"), F.floor(position / shards).alias("slot"))


def write_shards(records: DataFrame, path: str, shards: int = SHARDS, seed: int = 42) -> None:
    """Write the shuffled records below ``path``, one folder for each shard."""
    shuffled(records, shards, seed).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with size and checksum of its text as it was written."""
    text = F.col("record.text")
    return shuffled(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        F.col("record.doc_id").alias("doc_id"), record_size("record.text").alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
